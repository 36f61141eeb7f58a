"""Physical plan checks: pushdown, pruning, no Python in the hot path, one exchange per cell window."""

import re

from agrocube.plans import climate as C
from agrocube.plans import solar as S
from agrocube.sources.grids import read_climate_hourly, table_path


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_box_filter_and_pruning_reach_the_scan(spark, sf0001):
    plan = plan_of(C.monthly_means(read_climate_hourly(spark, table_path(sf0001, "climate_hourly"))))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude,47.0)" in plan
    scan = S.scan_par(spark, table_path(sf0001, "par_monthly"))
    assert "ReadSchema: struct<time:timestamp_ntz,lat:double,lon:double,PAR:double>" in plan_of(scan)


def test_no_python_in_plans(spark, sf0001):
    for df in (C.features_from_hourly(C._hourly(spark, sf0001)),
               S.solar_features(S.dli_cube(S._coarse(spark, sf0001)))):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_no_window_gathers_a_whole_line_of_the_grid(spark, sf0001):
    monthly = C.materialized_monthly(C._hourly(spark, sf0001))
    kept, _ = C.clean_grid(monthly)
    plan = plan_of(C.climate_features(kept))
    windows = re.findall(r"windowspecdefinition\((\w+)#\d+, (\w+)#", plan)
    assert windows and all(set(keys) == {"lat", "lon"} for keys in windows), windows


def test_monthly_means_use_hash_aggregation_only(spark, sf0001):
    plan = plan_of(C.monthly_means(read_climate_hourly(spark, table_path(sf0001, "climate_hourly"))))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_monthly_means_shuffle_readings_once(spark, sf0001):
    plan = plan_of(C.monthly_means(read_climate_hourly(spark, table_path(sf0001, "climate_hourly"))))
    # One exchange for the readings, one for the means of each cell and month.
    assert plan.count("Exchange ") == 2 and "Exchange hashpartitioning(valid_time" not in plan


def test_reading_merge_pre_aggregates_before_shuffle(spark, sf0001):
    from agrocube.operators.readings import current_readings
    plan = plan_of(current_readings(read_climate_hourly(spark, table_path(sf0001, "climate_hourly"))))
    lines = plan.splitlines()
    first_exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(valid_time" in line)
    below = "\n".join(lines[first_exchange:])
    assert "partial_sum(t2m" in below and "FileScan" in below


def test_copies_of_one_reading_merge_to_one_row(spark):
    import datetime as dt
    from agrocube.operators.readings import current_readings
    from agrocube.sources.grids import CLIMATE_HOURLY_SCHEMA
    t = dt.datetime(2025, 3, 1, 6)
    late = dt.datetime(2025, 3, 20)
    # Made-up readings for the test: many copies of one reading plus a later correction and a tie.
    rows = [(t, 47.1, 5.2, 0, "0005", t, 280.0, 281.0, 282.0, 0.2, 0.3)] * 500
    rows += [(t, 47.1, 5.2, 0, "0001", late, 279.0, None, 282.0, 0.2, 0.3),
             (t, 47.1, 5.2, 0, "0005", late, 281.0, 283.0, None, 0.4, 0.3)]
    df = spark.createDataFrame(rows, CLIMATE_HOURLY_SCHEMA).repartition(8)
    out = current_readings(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.expver, r.received_at, r.t2m, r.stl1, r.stl2, r.swvl1) == ("0005", late, 280.0, 283.0, 282.0, 0.30000000000000004)


def test_readings_dealt_by_day_merge_without_further_exchange(spark, monkeypatch):
    from pyspark.sql import functions as F

    from agrocube.operators import readings
    from agrocube.sources.grids import CLIMATE_HOURLY_SCHEMA
    monkeypatch.setattr(readings, "ROWS_PER_TASK", 100)
    row = {"valid_time": "timestamp_ntz'2025-03-01' + make_interval(0, 0, 0, int(id % 2))", "latitude": "47 + int(id / 2) / 10", "received_at": "timestamp_ntz'2025-04-01'"}
    rows = spark.range(1000).select(*[F.expr(row.get(f.name, "1")).cast(f.dataType).alias(f.name) for f in CLIMATE_HOURLY_SCHEMA.fields],
                                    F.expr(f"to_date({row['valid_time']})").alias("day"))
    dealt = readings.dealt_by_day(rows)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 500
    merged = readings.current_readings(dealt, key=["day", "part", *readings.READING_KEY])
    assert plan_of(merged).count("Exchange ") == 1 and merged.count() == 1000
    assert readings.dealt_by_day(rows.limit(0)).isEmpty()


def test_periods_before_visits_are_not_broadcast(spark, sf0001):
    from agrocube.plans import weather
    plan = plan_of(weather.survey_weather_before_job(spark, sf0001))
    assert plan.count("SortMergeJoin") >= 2
