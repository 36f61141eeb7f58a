"""Crop catalogue -> numeric tolerance features.

The catalogue is a dimension table (one row per crop). Category codes are a
dictionary built from the distinct values of eight columns; each column is
encoded by a left join to its slice of the dictionary, which is materialised
once and broadcast when its measured size allows. Codes are assigned before any
crop is dropped, so the codes of the kept crops may have gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.crops import is_missing, is_usable_number, light_level, parse_number, present
from ..operators.grid import small_side
from ..session import table_dir
from ..sources.crops import normalize_headers, scan_crop_csv, scan_crop_parquet
from ..sources.grids import table_path
from ..sources.sinks import stored

NUMERIC_COLUMNS = ["topmn", "topmx", "tmin", "tmax", "ropmn", "ropmx", "rmin", "rmax",
                   "phopmn", "phopmx", "phmin", "phmax", "latopmn", "latopmx", "latmn", "latmx",
                   "altmx", "gmin", "gmax", "ktmp", "ktmpr"]
CATEGORY_COLUMNS = ["lifo", "habi", "lispa", "phys", "cat", "plat", "photo", "cliz"]
LIGHT_COLUMNS = ["liopmn", "liopmx", "limn", "limx"]
REQUIRED_COLUMNS = LIGHT_COLUMNS + ["topmn", "topmx", "tmin", "tmax"]
METADATA_COLUMNS = ["ecoportcode", "auth", "famname", "syno", "comname"]
UNRELATED_COLUMNS = ["text", "textr", "fer", "ferr", "tox", "toxr", "sal", "salr", "abitol", "abisus",
                     "intri", "prosy", "latopmn", "latopmx"]
# Valid ranges; a parsed value outside its range is treated as missing.
VALID_RANGES = {"latmn": (-90.0, 90.0), "latmx": (-90.0, 90.0), "tmin": (-50.0, None), "tmax": (None, 60.0)}
RANGES = {"temp_opt_range": ("topmx", "topmn"), "temp_abs_range": ("tmax", "tmin"),
          "rain_opt_range": ("ropmx", "ropmn"), "rain_abs_range": ("rmax", "rmin"),
          "photo_range": ("phopmx", "phopmn"), "lat_range": ("latmx", "latmn"),
          "light_opt_range": ("liopmx", "liopmn"), "light_abs_range": ("limx", "limn"),
          "growth_duration": ("gmax", "gmin")}
CENTERS = {"temp_opt_center": ("topmn", "topmx"), "rain_opt_center": ("ropmn", "ropmx"),
           "photo_center": ("phopmn", "phopmx"), "light_center": ("liopmn", "liopmx")}


def _in_range(c: str, value: F.Column) -> F.Column:
    lo, hi = VALID_RANGES.get(c, (None, None))
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (value >= lo)
    if hi is not None:
        ok = ok & (value <= hi)
    return ok


def category_codes(crops: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, code): 0-based code-point rank of each present value."""
    cols = [c for c in columns if c in crops.columns]
    long = crops.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), present(c).alias("value")) for c in cols])).alias("_kv")
    ).select("_kv.*").filter(F.col("value").isNotNull()).distinct()
    rank = F.dense_rank().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return long.withColumn("code", rank.cast("int"))


def value_audit(raw: DataFrame) -> DataFrame:
    """Catalogue values that are present but unparseable or out of range."""
    crops = normalize_headers(raw)
    cols = [c for c in NUMERIC_COLUMNS if c in crops.columns]
    long = crops.select(F.col("ecoportcode").alias("ECOPORTCODE"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in cols])).alias("_kv")
    ).select("ECOPORTCODE", "_kv.*")
    value = parse_number("raw")
    out_of_range = F.lit(False)
    for c in VALID_RANGES:
        out_of_range = out_of_range | ((F.col("column_name") == c) & ~_in_range(c, value))
    reason = (F.when(is_missing("raw"), F.lit(None))
              .when(~is_usable_number("raw"), F.lit("unparseable"))
              .when(out_of_range, F.lit("out_of_range")))
    return long.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def crop_features(raw: DataFrame, keep_code: bool = False) -> DataFrame:
    """Clean the catalogue into tolerance features (one row per kept crop)."""
    crops = normalize_headers(raw)
    needed = REQUIRED_COLUMNS + CATEGORY_COLUMNS + [c for pair in [*RANGES.values(), *CENTERS.values()] for c in pair]
    missing = sorted({c for c in needed if c not in crops.columns})
    if missing:
        raise ValueError(f"crop catalogue lacks columns {missing}")
    # The dictionary is bounded by the distinct category texts of the catalogue;
    # it is materialised once and broadcast to all eight joins when small.
    codes = small_side(category_codes(crops))
    parsed = {c: parse_number(c) for c in NUMERIC_COLUMNS if c in crops.columns}
    parsed = {c: F.when(_in_range(c, v), v) for c, v in parsed.items()}
    lights = {c: light_level(present(c)) for c in LIGHT_COLUMNS}
    passthrough = {c: present(c) for c in crops.columns
                   if c not in parsed and c not in lights and c not in CATEGORY_COLUMNS}
    df = crops.withColumns({**passthrough, **parsed, **lights, **{c: present(c) for c in CATEGORY_COLUMNS}})
    for c in CATEGORY_COLUMNS:
        slice_ = codes.filter(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"_code_{c}"))
        df = df.join(slice_, c, "left")
    df = df.withColumns({c: F.coalesce(F.col(f"_code_{c}"), F.lit(-1)) for c in CATEGORY_COLUMNS})
    df = df.dropna(subset=REQUIRED_COLUMNS)
    df = df.withColumns({k: F.col(a).cast("double") - F.col(b).cast("double") for k, (a, b) in RANGES.items()})
    df = df.withColumns({k: (F.col(a).cast("double") + F.col(b).cast("double")) / F.lit(2.0)
                         for k, (a, b) in CENTERS.items()})
    dropped = set(METADATA_COLUMNS + UNRELATED_COLUMNS)
    keep = [c for c in crops.columns if c not in dropped] + list(RANGES) + list(CENTERS)
    if keep_code:
        keep = ["ecoportcode"] + keep
        df = df.withColumn("ecoportcode", F.trim(F.col("ecoportcode")))
    return df.select(*keep)


# --------------------------------------------------------------------------- jobs

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue: the CSV file that ``spark.agrocube.crop_catalogue`` names, or crops_raw.parquet."""
    csv = spark.conf.get("spark.agrocube.crop_catalogue", None)
    return scan_crop_csv(spark, csv) if csv else scan_crop_parquet(spark, table_path(data_dir, "crops_raw"))


def crop_category_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_codes(normalize_headers(_raw(spark, data_dir)))


def crop_value_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_audit(_raw(spark, data_dir))


def crop_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the quarantine report and the crop feature table beside it."""
    out = table_dir(spark, "crop_features")
    raw = _raw(spark, data_dir)
    stored(value_audit(raw), f"{out}/crop_value_audit")
    return stored(crop_features(raw), f"{out}/crop_features")


def crop_features_keyed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = table_dir(spark, "crop_features_keyed")
    return stored(crop_features(_raw(spark, data_dir), keep_code=True), f"{out}/crop_features_keyed")


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw catalogue; used as test oracles. Column names
# are the raw upper-case ones, so they are listed here in lower case as read.

_MISSING_SQL = "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', " \
               "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
_NUMBER_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _present_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN {_MISSING_SQL} THEN NULL ELSE {c} END"


def _number_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} IN {_MISSING_SQL} THEN NULL "
            f"WHEN regexp_matches(trim({c}), {_NUMBER_SQL}) THEN CAST(trim({c}) AS DOUBLE) END")


def _range_sql(c: str, v: str) -> str:
    lo, hi = VALID_RANGES.get(c, (None, None))
    conds = [f"{v} >= {lo}"] if lo is not None else []
    conds += [f"{v} <= {hi}"] if hi is not None else []
    return " AND ".join(conds) or "TRUE"


CROP_CATEGORY_CODES_SQL = "WITH long AS (\n" + "\nUNION\n".join(
    f"  SELECT DISTINCT '{c}' AS column_name, {_present_sql(c)} AS value FROM crops_raw"
    for c in CATEGORY_COLUMNS) + """
)
SELECT column_name, value, CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM long WHERE value IS NOT NULL"""

CROP_VALUE_AUDIT_SQL = "WITH long AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT ECOPORTCODE, '{c}' AS column_name, {c} AS raw FROM crops_raw" for c in NUMERIC_COLUMNS) + f"""
), judged AS (
  SELECT *, CASE WHEN raw IS NULL OR raw IN {_MISSING_SQL} THEN NULL
                 WHEN NOT regexp_matches(trim(raw), {_NUMBER_SQL}) THEN 'unparseable'
                 WHEN column_name IN ('latmn', 'latmx') AND NOT (CAST(trim(raw) AS DOUBLE) BETWEEN -90 AND 90)
                   THEN 'out_of_range'
                 WHEN column_name = 'tmin' AND CAST(trim(raw) AS DOUBLE) < -50 THEN 'out_of_range'
                 WHEN column_name = 'tmax' AND CAST(trim(raw) AS DOUBLE) > 60 THEN 'out_of_range'
            END AS reason
  FROM long
)
SELECT * FROM judged WHERE reason IS NOT NULL"""


def _crop_features_sql(keep_code: bool) -> str:
    light = ("CASE {c} WHEN 'heavy shade' THEN 1 WHEN 'light shade' THEN 2 WHEN 'cloudy skies' THEN 3 "
             "WHEN 'very bright' THEN 4 WHEN 'clear skies' THEN 5 END")
    parsed = ",\n    ".join(
        f"CASE WHEN {_range_sql(c, '(' + _number_sql(c) + ')')} THEN {_number_sql(c)} END AS {c}"
        for c in NUMERIC_COLUMNS if c not in ("latopmn", "latopmx"))
    codes = ",\n    ".join(
        f"coalesce((SELECT code FROM codes k WHERE k.column_name = '{c}' AND k.value = {_present_sql('r.' + c)}), -1) AS {c}"
        for c in CATEGORY_COLUMNS)
    lights = ",\n    ".join(f"{light.format(c=c)} AS {c}" for c in LIGHT_COLUMNS)
    ranges = ",\n  ".join(f"{a} - {b} AS {k}" for k, (a, b) in RANGES.items())
    centers = ",\n  ".join(f"({a} + {b}) / 2.0 AS {k}" for k, (a, b) in CENTERS.items())
    code_col = "trim(ECOPORTCODE) AS ecoportcode,\n    " if keep_code else ""
    out_code = "ecoportcode, " if keep_code else ""
    return f"""WITH codes AS ({CROP_CATEGORY_CODES_SQL}),
parsed AS (
  SELECT {code_col}{codes},
    {parsed},
    {lights},
    {_present_sql('DEP')} AS dep, {_present_sql('DEPR')} AS depr
  FROM crops_raw r
)
SELECT {out_code}lifo, habi, lispa, phys, cat, plat, photo, cliz, topmn, topmx, tmin, tmax, ropmn, ropmx, rmin, rmax,
  phopmn, phopmx, phmin, phmax, latmn, latmx, altmx, gmin, gmax,
  CAST(liopmn AS INTEGER) AS liopmn, CAST(liopmx AS INTEGER) AS liopmx, CAST(limn AS INTEGER) AS limn,
  CAST(limx AS INTEGER) AS limx, ktmp, ktmpr, dep, depr,
  {ranges},
  {centers}
FROM parsed
WHERE liopmn IS NOT NULL AND liopmx IS NOT NULL AND limn IS NOT NULL AND limx IS NOT NULL
  AND topmn IS NOT NULL AND topmx IS NOT NULL AND tmin IS NOT NULL AND tmax IS NOT NULL"""


CROP_FEATURES_SQL = _crop_features_sql(False)
CROP_FEATURES_KEYED_SQL = _crop_features_sql(True)
