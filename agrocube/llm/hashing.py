"""Vectorised word hashing over Arrow text columns.

A word is a run of characters other than space and U+0009 to U+000D, with A-Z
lower-cased. All those separators are single bytes in UTF-8, so whole batches
of texts are cut and hashed on their byte buffers, without Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def powers(size: int) -> np.ndarray:
    """The first ``size`` powers of the hash base, modulo 2**64."""
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(max(size, 1) - 1, BASE)]))[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column and the len + 1 row offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def word_spans(texts: pa.Array, outside: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The joined bytes of all rows, and where each word starts and ends in them.

    ``outside`` marks the byte values that separate words, which must be below 128.
    """
    raw, bounds = text_bytes(texts)
    inside = ~outside[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # A word never runs on into the next row.
    edges = bounds[:-1][(bounds[:-1] > 0) & (bounds[:-1] < len(raw))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return raw, np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of stretches of ``values`` (small non-negative integers), equal for equal stretches anywhere.

    All stretches advance together by one value per step; what exceeds 64 values
    is added for each long stretch at once.
    """
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    first, lengths = starts[order], lengths[order]
    hashes = np.zeros(len(order), np.uint64)
    for step, live in enumerate(np.searchsorted(-lengths, -np.arange(64), side="left").tolist()):
        if not live:
            break
        part = hashes[:live]
        part *= BASE
        part += values[first[:live] + step]
        part += np.uint64(1)
    for row in range(int(np.searchsorted(-lengths, -64, side="left"))):
        rest = values[first[row] + 64:first[row] + lengths[row]].astype(np.uint64) + np.uint64(1)
        factors = powers(len(rest) + 1)
        hashes[row] = (np.append(rest[::-1], hashes[row]) * factors).sum(dtype=np.uint64)
    out = np.empty_like(hashes)
    out[order] = mix(hashes)
    return out


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all rows, and the len + 1 offsets of each row's words."""
    raw, starts, ends = word_spans(texts)
    return span_hashes(LOWER[raw], starts, ends), np.searchsorted(starts, text_bytes(texts)[1])


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of a sequence followed by one more item, elementwise."""
    return mix(first * np.uint64(0xD6E8FEB86659FD93) + second)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and their row offsets.

    A row with fewer words (but at least one) has a single shingle of all of them.
    """
    counts = np.diff(bounds)
    total = len(words)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    rows = np.repeat(np.arange(len(counts)), counts)
    last = bounds[1:][rows]
    hashes = words.copy()
    place = np.arange(total)
    for step in range(1, size):
        at = place + step
        live = at < last
        hashes[live] = chain(hashes[live], words[at[live]])
    keep = (place + size <= last) | ((counts[rows] < size) & (place == bounds[:-1][rows]))
    per_row = np.bincount(rows[keep], minlength=len(counts))
    return hashes[keep], np.concatenate([[0], np.cumsum(per_row)])


def text_slices(batch: pa.RecordBatch, text_column: int, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts take about ``max_bytes``; a longer text is a run of its own."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(run)) + 1, [batch.num_rows]])
    for begin, end in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(begin, end - begin)
