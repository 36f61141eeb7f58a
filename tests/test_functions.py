"""Hand-computed cases and properties of the formulas and per-cell operators."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrocube.functions.climate import monthly_gdd
from agrocube.functions.coords import snap
from agrocube.functions.solar import daily_light_integral, daylength_hours, regime_code
from agrocube.operators.grid import coarsen
from agrocube.operators.series import (anomaly, backfill, cell_peak_time, cell_std, rolling_max_sum,
                                       step_gradient)
from agrocube.plans.crops import category_codes
from agrocube.plans.matrix import agro_climate_matrix
from agrocube.plans.climate import CLIMATE_FEATURE_COLUMNS
from agrocube.plans.solar import SOLAR_FEATURE_COLUMNS


def ts(y, m, d):
    return dt.datetime(y, m, d)


def test_daylength_cases(spark):
    rows = [(0.0, ts(2025, 1, 1), 12.0), (47.0, ts(2025, 1, 1), 8.394215), (51.0, ts(2025, 7, 1), 16.235078),
            (80.0, ts(2025, 1, 1), 0.0), (80.0, ts(2025, 7, 1), 24.0)]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "lat double, time timestamp_ntz")
    got = [r[0] for r in df.select(daylength_hours("lat", "time")).collect()]
    for value, (_, _, want) in zip(got, rows):
        assert value == pytest.approx(want, abs=1e-6)


def test_daylength_null_stays_null(spark):
    df = spark.createDataFrame([(None, ts(2025, 1, 1))], "lat double, time timestamp_ntz")
    assert df.select(daylength_hours("lat", "time")).first()[0] is None


def test_dli_and_gdd(spark):
    df = spark.createDataFrame([(500.0, 12.0, 11.0, ts(2025, 1, 31)), (500.0, 12.0, 10.0, ts(2025, 1, 31)),
                                (500.0, 12.0, None, ts(2025, 2, 28))],
                               "par double, hours double, temp double, time timestamp_ntz")
    got = df.select(daily_light_integral("par", "hours"), monthly_gdd("temp", "time")).collect()
    assert got[0][0] == pytest.approx(21.6)
    assert [r[1] for r in got] == [31.0, 0.0, None]


def test_regime_codes(spark):
    df = spark.createDataFrame([(21.0, 0.1), (21.0, 0.2), (12.0, 0.29), (15.0, 0.1), (None, None)],
                               "m double, cv double")
    assert [r[0] for r in df.select(regime_code("m", "cv")).collect()] == [1, 2, 3, 4, 4]


def test_snap_ties_to_even(spark):
    df = spark.createDataFrame([(47.05,), (47.15,), (47.25,)], "x double")
    assert [r[0] for r in df.select(snap("x")).collect()] == [47.0, 47.2, 47.2]


def test_coarsen_block_mean_skips_null(spark):
    df = spark.createDataFrame([(ts(2025, 1, 1), 47.025, 5.025, 1.0), (ts(2025, 1, 1), 47.025, 5.075, 3.0),
                                (ts(2025, 1, 1), 47.075, 5.025, None), (ts(2025, 1, 1), 47.075, 5.075, 5.0)],
                               "time timestamp_ntz, lat double, lon double, PAR double")
    out = coarsen(df, "PAR").collect()
    assert len(out) == 1 and out[0]["PAR"] == 3.0
    assert out[0]["lat"] == pytest.approx(47.05) and out[0]["lon"] == pytest.approx(5.05)


def test_coarsen_trims_trailing_line_and_is_dense(spark):
    rows = [(ts(2025, m, 1), 47.025 + 0.05 * i, 5.025 + 0.05 * j, float(i + j))
            for m in (1, 2) for i in range(3) for j in range(2) if not (m == 2 and i < 2)]
    df = spark.createDataFrame(rows, "time timestamp_ntz, lat double, lon double, PAR double")
    out = coarsen(df, "PAR").collect()
    # three latitudes pair as 0-1 with 2 dropped; month 2 has no row in that block
    assert len(out) == 2
    by_time = {r["time"].month: r["PAR"] for r in out}
    assert by_time[1] == pytest.approx(1.0) and by_time[2] is None


def cell_frame(spark, values):
    rows = [(ts(2025, i + 1, 1), 47.0, 5.0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "time timestamp_ntz, lat double, lon double, v double")


def test_population_std(spark):
    assert cell_frame(spark, [1.0, 3.0]).select(cell_std("v")).first()[0] == 1.0


def test_peak_time_first_max_skips_null(spark):
    df = cell_frame(spark, [None, 5.0, 5.0, 1.0])
    assert df.select(cell_peak_time("v")).first()[0] == ts(2025, 2, 1)


@pytest.mark.parametrize("flags,want", [([0, 0, 0], 0.0), ([1, 0, 1], 1.0), ([1, 1, 1], 2.0), ([1], None)])
def test_drought_persistence(spark, flags, want):
    df = cell_frame(spark, [float(f) for f in flags])
    pairs = df.select(rolling_max_sum(F.col("v").cast("int")).alias("p"))
    assert pairs.agg(F.max("p")).first()[0] == want


def test_gradient_then_backfill(spark):
    df = cell_frame(spark, [1.0, 4.0, 6.0]).withColumn("g", step_gradient("v"))
    got = df.select("time", "g", backfill("g").alias("b")).orderBy("time").collect()
    assert [r["g"] for r in got] == [None, 3.0, 2.0]
    assert [r["b"] for r in got] == [3.0, 3.0, 2.0]


def test_label_codes_in_code_point_order(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("a",), ("é",), ("NA",), ("",)], "lifo string")
    codes = {r["value"]: r["code"] for r in category_codes(df, ["lifo"]).collect()}
    assert codes == {"B": 0, "a": 1, "b": 2, "é": 3}


def test_month_alignment_pairs_january_climate_with_february_light(spark):
    solar_rows, climate_rows = [], []
    for m in range(1, 13):
        solar = {c: None for c in SOLAR_FEATURE_COLUMNS}
        solar.update(time=ts(2025, m, 1), lat=47.05, lon=5.15, DLI_value=float(m))
        solar_rows.append(Row(**solar))
        last = (ts(2025, m + 1, 1) if m < 12 else ts(2026, 1, 1)) - dt.timedelta(days=1)
        clim = {c: None for c in CLIMATE_FEATURE_COLUMNS}
        clim.update(time=last, lat=47.0, lon=5.2, Temp=float(m), Temp_Gradient=None if m == 1 else 1.0)
        climate_rows.append(Row(**clim))
    s_schema = T.StructType([T.StructField(c, T.TimestampNTZType() if c == "time" else
                                           T.StringType() if c == "Solar_Regime" else
                                           T.IntegerType() if c.startswith(("Above", "Is_", "Suitable")) else
                                           T.DoubleType()) for c in SOLAR_FEATURE_COLUMNS])
    c_schema = T.StructType([T.StructField(c, T.TimestampNTZType() if c == "time" else
                                           T.LongType() if c == "Active_GDD_Months" else
                                           T.IntegerType() if c.endswith(("Stress", "Flag")) else
                                           T.DoubleType()) for c in CLIMATE_FEATURE_COLUMNS])
    solar = spark.createDataFrame(solar_rows, s_schema)
    climate = spark.createDataFrame(climate_rows, c_schema)
    m = agro_climate_matrix(solar, climate).orderBy("time").collect()
    assert len(m) == 11
    assert m[0]["time"] == ts(2025, 2, 1) and m[0]["Temp"] == 1.0 and m[0]["DLI_value"] == 2.0
    assert (m[0]["lat"], m[0]["lon"]) == (47.0, 5.2)
    assert m[0]["Temp_Gradient"] == 1.0  # backfilled from the next month


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(-30, 40, allow_nan=False), min_size=2, max_size=12))
def test_series_properties(spark, values):
    df = cell_frame(spark, values).withColumns({"a": anomaly("v"), "g": step_gradient("v")})
    a_sum, g_sum = df.agg(F.sum("a"), F.sum("g")).first()
    assert abs(a_sum) < 1e-9 * max(1.0, max(abs(v) for v in values)) * len(values)
    assert g_sum == pytest.approx(values[-1] - values[0], abs=1e-9)


@settings(max_examples=20, deadline=None)
@given(st.floats(-89.9, 89.9), st.integers(1, 365))
def test_daylength_in_range(spark, lat, doy):
    time = dt.datetime(2025, 1, 1) + dt.timedelta(days=doy - 1)
    df = spark.createDataFrame([(lat, time)], "lat double, time timestamp_ntz")
    h = df.select(daylength_hours("lat", "time")).first()[0]
    assert 0.0 <= h <= 24.0 and not math.isnan(h)


def test_result_ignores_partitioning(spark, sf0001):
    from agrocube.plans import climate as C
    hourly = C._hourly(spark, sf0001)
    a = C.monthly_means(hourly).orderBy("time", "lat", "lon").collect()
    b = C.monthly_means(hourly.repartition(7).sortWithinPartitions(F.rand(3))).orderBy("time", "lat", "lon").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for k in x.asDict():
            if isinstance(x[k], float):
                assert x[k] == pytest.approx(y[k], rel=1e-12)
            else:
                assert x[k] == y[k]




def test_scaled_conf_sizes_partitions():
    from agrocube.session import scaled_conf
    conf = scaled_conf(100 * 2**40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(scaled_conf(1 << 20, 8)["spark.sql.shuffle.partitions"]) == 16


def test_index_keys_give_each_block_its_own_cell(spark):
    solar_rows, climate_rows = [], []
    for lat in (47.05, 47.15, 47.25):
        solar = {c: None for c in SOLAR_FEATURE_COLUMNS}
        solar.update(time=ts(2025, 2, 1), lat=lat, lon=5.05, DLI_value=lat)
        solar_rows.append(Row(**solar))
    for lat in (47.0, 47.1, 47.2, 47.3):
        clim = {c: None for c in CLIMATE_FEATURE_COLUMNS}
        clim.update(time=ts(2025, 1, 31), lat=lat, lon=5.0, Temp=lat)
        climate_rows.append(Row(**clim))
    s_schema = T.StructType([T.StructField(c, T.TimestampNTZType() if c == "time" else
                                           T.StringType() if c == "Solar_Regime" else
                                           T.IntegerType() if c.startswith(("Above", "Is_", "Suitable")) else
                                           T.DoubleType()) for c in SOLAR_FEATURE_COLUMNS])
    c_schema = T.StructType([T.StructField(c, T.TimestampNTZType() if c == "time" else
                                           T.LongType() if c == "Active_GDD_Months" else
                                           T.IntegerType() if c.endswith(("Stress", "Flag")) else
                                           T.DoubleType()) for c in CLIMATE_FEATURE_COLUMNS])
    solar = spark.createDataFrame(solar_rows, s_schema)
    climate = spark.createDataFrame(climate_rows, c_schema)
    by_index = {(r["DLI_value"], r["Temp"]) for r in agro_climate_matrix(solar, climate, keys="index").collect()}
    assert by_index == {(47.05, 47.0), (47.15, 47.1), (47.25, 47.2)}
    by_round = sorted((r["DLI_value"], r["Temp"]) for r in agro_climate_matrix(solar, climate).collect())
    # Rounding half to even on the stored doubles can send two blocks to one cell.
    assert by_round == sorted((lat, round(lat * 10) / 10) for lat in (47.05, 47.15, 47.25))
    assert len({t for _, t in by_round}) < 3


def _brute_clean(rows, times, lats, lons):
    """Dense grid in Python: drop latitudes with any missing value, then longitudes."""
    cell = {(t, a, o): v for t, a, o, v in rows}
    missing = {k: 5 if k not in cell else sum(x is None for x in cell[k])
               for k in [(t, a, o) for t in times for a in lats for o in lons]}
    bad_lat = {a: sum(missing[(t, a, o)] for t in times for o in lons) for a in lats}
    bad_lat = {a: n for a, n in bad_lat.items() if n > 0}
    kept_lats = [a for a in lats if a not in bad_lat]
    bad_lon = {o: sum(missing[(t, a, o)] for t in times for a in kept_lats) for o in lons}
    bad_lon = {o: n for o, n in bad_lon.items() if n > 0}
    kept = {(t, a, o) for t in times for a in kept_lats for o in lons if o not in bad_lon}
    dropped = {("lat", a, n) for a, n in bad_lat.items()} | {("lon", o, n) for o, n in bad_lon.items()}
    return kept, dropped


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2), st.integers(0, 2),
                          st.lists(st.one_of(st.none(), st.floats(0, 1)), min_size=5, max_size=5)),
                min_size=1, max_size=27, unique_by=lambda r: r[:3]))
def test_cleaning_matches_dense_grid(spark, cells):
    from agrocube.plans.climate import clean_grid
    rows = [(ts(2025, t + 1, 28), 47.0 + a / 10, 5.0 + o / 10, tuple(v)) for t, a, o, v in cells]
    times = sorted({r[0] for r in rows})
    lats = sorted({r[1] for r in rows})
    lons = sorted({r[2] for r in rows})
    df = spark.createDataFrame([(t, a, o, *v) for t, a, o, v in rows],
                               "time timestamp_ntz, lat double, lon double, Temp double, SoilTemp_L1 double, "
                               "SoilTemp_L2 double, SWVL1 double, SWVL2 double")
    kept, dropped = clean_grid(df)
    want_kept, want_dropped = _brute_clean(rows, times, lats, lons)
    assert {(r.time, r.lat, r.lon) for r in kept.collect()} == want_kept
    assert {(r.axis, r.coordinate, r.null_values) for r in dropped.collect()} == want_dropped

    cell = {(t, a, o): v for t, a, o, v in rows}
    bad_cells = {(a, o): sum(5 if (t, a, o) not in cell else sum(x is None for x in cell[(t, a, o)])
                             for t in times) for a in lats for o in lons}
    kept_cells, dropped_cells = clean_grid(df, scope="cell")
    assert {(r.time, r.lat, r.lon) for r in kept_cells.collect()} == {
        (t, a, o) for t in times for (a, o), n in bad_cells.items() if n == 0}
    present = {(a, o) for _, a, o, _ in rows}
    assert {(r.lat, r.lon, r.null_values) for r in dropped_cells.collect()} == {
        (a, o, n) for (a, o), n in bad_cells.items() if n > 0 and (a, o) in present}
