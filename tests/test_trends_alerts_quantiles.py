"""Climate trends, frost alerts and temperature quantiles against SQL and plain counts, whatever the split into deliveries."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrocube.plans import climate, trends
from agrocube.streaming import frost_alerts, quantiles

from .oracle import assert_same, check, duck
from .test_streaming import _deliveries, _run_twice


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_trends_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    check(trends.climate_trends_job(spark, data_dir), trends.CLIMATE_TRENDS_SQL, data_dir, rel=1e-6, abs_=1e-9)


def test_a_year_without_all_months_has_no_value(spark):
    # Made-up archive: three years that rise by 2 a year, the last one without December.
    rows = [(1, dt.datetime(2000 + y, m, 1), 50.0, 8.0, 100 + 2 * y) for y in range(3) for m in range(1, 13) if (y, m) != (2, 12)]
    archive = spark.createDataFrame(rows + rows[:5], "file_id long, time timestamp_ntz, latitude double, longitude double, packed short")
    files = spark.createDataFrame([(1, "t2m", 0.5, 7.0, -1)], "file_id long, measure string, scale_factor double, add_offset double, fill_value short")
    found = trends.climate_trends(archive, files).collect()
    assert len(found) == 1 and found[0]["years"] == 2 and abs(found[0]["trend_per_decade"] - 10) < 1e-9
    alone = trends.climate_trends(archive.where("year(time) = 2002"), files).collect()
    assert [(r["years"], r["trend_per_decade"]) for r in alone] == [(0, None)]


def _check_quantiles(got, data_dir, allowed=0.01):
    values = duck(f"""WITH {climate._RAW_HOURLY_CTE}
        SELECT CAST(last_day(valid_time) AS TIMESTAMP) AS time, latitude AS lat, longitude AS lon, count(t2m) AS readings,
               list(t2m - 273.15) FILTER (t2m IS NOT NULL) AS temps
        FROM current_readings WHERE latitude BETWEEN 47 AND 55 AND longitude BETWEEN 5 AND 15 GROUP BY ALL""", data_dir)
    both = got.merge(values, on=["time", "lat", "lon"])
    assert len(both) == len(got) == len(values) and (both["readings_x"] == both["readings_y"]).all()
    for row in both.itertuples():
        n = row.readings_x
        if n == 0:
            assert np.isnan([row.p05, row.p50, row.p95]).all()
            continue
        temps = np.asarray(row.temps)
        assert temps.min() - 1e-9 <= row.p05 <= row.p50 <= row.p95 <= temps.max() + 1e-9
        for share, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (temps <= value + 1e-9).sum() >= (share - allowed) * n - 1
            assert (temps >= value - 1e-9).sum() >= (1 - allowed - share) * n - 1


def test_quantiles_after_every_delivery(spark, sf0001):
    paths = _deliveries(sf0001, "climate_hourly", "received_at", 4)
    table_dir = _run_twice(spark, quantiles.quantiles_stream, paths)
    _check_quantiles(quantiles.read_quantiles(spark, table_dir).toPandas(), sf0001)


def test_quantiles_of_odd_rows(spark, odd):
    _check_quantiles(quantiles.temperature_quantiles_job(spark, odd).toPandas(), odd)


def test_a_cell_with_many_members_keeps_a_short_summary(spark):
    # Made-up readings: 60,000 members over three days, a third of them equal.
    readings = spark.range(60_000).select(
        F.expr("timestamp_ntz'2025-03-01' + make_interval(0, 0, 0, int(id % 3))").alias("valid_time"), F.lit(50.0).alias("latitude"),
        F.lit(8.0).alias("longitude"), F.when(F.col("id") % 9 < 3, 280.0).otherwise(250 + F.rand(1) * 60).alias("t2m")).cache()
    summaries = quantiles.daily_summaries(readings).cache()
    assert summaries.count() < 3 * 210
    row = quantiles.monthly_quantiles(summaries).first()
    temps = np.array([r[0] for r in readings.select("t2m").collect()]) - 273.15
    assert row["readings"] == len(temps)
    for share, value in ((0.05, row["p05"]), (0.5, row["p50"]), (0.95, row["p95"])):
        assert (temps <= value).mean() >= share and (temps < value).mean() <= share + quantiles.PRECISION


def test_alerts_match_sql_for_any_split(spark, sf0001):
    paths = _deliveries(sf0001, "climate_hourly", "received_at", 5)
    table_dir = _run_twice(spark, frost_alerts.frost_alerts_stream, paths)
    expected = duck(frost_alerts.FROST_ALERTS_SQL, sf0001)
    assert len(expected) > 10
    assert_same(frost_alerts.read_alerts(spark, table_dir).toPandas(), expected)


def test_alerts_of_odd_rows(spark, odd):
    check(frost_alerts.frost_alerts_stream_job(spark, odd), frost_alerts.FROST_ALERTS_SQL, odd)


def test_an_alert_is_raised_once_its_start_is_settled(spark, tmp_path):
    # Made-up readings of one cell, each received a day after its hour; the frost begins on 3 March.
    def delivery(days, delay=1):
        rows = [(dt.datetime(2025, 3, d), 50.0, 8.0, 0, "1", dt.datetime(2025, 3, d) + dt.timedelta(days=delay), 280.0 if d < 3 else 270.0)
                for d in days]
        return spark.createDataFrame(rows, "valid_time timestamp_ntz, latitude double, longitude double, number long, expver string, "
                                           "received_at timestamp_ntz, t2m double")

    body = frost_alerts.FrostAlertsBatch(str(tmp_path))
    alerts = lambda: [(r["started_at"].day, round(r["temp"], 2)) for r in frost_alerts.read_alerts(spark, str(tmp_path)).collect()]
    body(delivery(range(1, 9)), 0)
    assert alerts() == []  # received up to 9 March: 3 March is exactly six days old
    for _ in range(2):  # the second time as after a restart
        body(delivery([9]), 1)
        assert alerts() == [(3, -3.15)]
    body(delivery([2, 4], delay=9), 2)  # too late to change anything
    body(delivery(range(13, 20)), 3)
    assert alerts() == [(3, -3.15)]
