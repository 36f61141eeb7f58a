"""Crop catalogue formulas: missing tokens, guarded number parsing, light levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import col

# Texts read as missing, besides NULL and the empty string (the default NA
# tokens of common CSV readers), in the order they are usually listed.
MISSING_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# A usable number: optional sign, decimal digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Light level phrases and their codes.
LIGHT_LEVELS = {"heavy shade": 1, "light shade": 2, "cloudy skies": 3, "very bright": 4, "clear skies": 5}


def is_missing(c: str | Column) -> Column:
    v = col(c)
    return v.isNull() | (v == "") | v.isin(*MISSING_TOKENS)


def present(c: str | Column) -> Column:
    """The text, NULL where it is missing."""
    return F.when(~is_missing(c), col(c))


def is_usable_number(c: str | Column) -> Column:
    return F.trim(col(c)).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """The trimmed text as a double when it is a usable number, else NULL."""
    return F.when(~is_missing(c) & is_usable_number(c), F.trim(col(c)).try_cast("double"))


def light_level(c: str | Column) -> Column:
    """Exact light phrase -> 1..5, anything else NULL."""
    mapping = F.create_map(*[x for k, v in LIGHT_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return F.when(col(c).isNotNull(), F.try_element_at(mapping, col(c)))
