"""Connected droughts against a flood fill."""

import datetime as dt

import numpy as np

from agrocube.plans import droughts
from agrocube.plans.climate import climate_monthly_means_job


def flood_fill(rows):
    place = {}
    for time, lat, lon, wet in rows:
        if wet is not None and wet < 0.15:
            place[time.year * 12 + time.month, int(np.floor(lat * 10 + 0.5)), int(np.floor(lon * 10 + 0.5))] = (time, lat, lon, wet)
    out, left = [], set(place)
    while left:
        open_, region = [left.pop()], []
        while open_:
            t, i, j = open_.pop()
            region.append(place[t, i, j])
            for near in ((t - 1, i, j), (t + 1, i, j), (t, i - 1, j), (t, i + 1, j), (t, i, j - 1), (t, i, j + 1)):
                if near in left:
                    left.remove(near)
                    open_.append(near)
        out.append((*min(region)[:3], max(r[0] for r in region), len({r[1:3] for r in region}), len(region), min(r[3] for r in region)))
    return sorted(out)


def test_regions_equal_a_flood_fill(spark):
    rng = np.random.default_rng(8)
    months = [dt.datetime(2024, 11, 30), dt.datetime(2024, 12, 31), dt.datetime(2025, 1, 31), dt.datetime(2025, 2, 28)]
    # Made-up moisture: about half of it dry, some missing, and one long winding row of dry cells.
    rows = [(t, i / 10, j / 10, None if rng.random() < 0.05 else float(rng.choice([0.1, 0.12, 0.15, 0.3], p=[0.2, 0.12, 0.3, 0.38])))
            for t in months for i in range(-5, 7) for j in range(-6, 8)]
    rows += [(months[0], 50 + (k // 30) * 0.2, 5 + (k % 30) / 10, 0.1) for k in range(90)]
    rows += [(months[0], 50.1, 7.9, 0.1), (months[0], 50.3, 5.0, 0.05)]
    table = spark.createDataFrame(rows, "time timestamp_ntz, lat double, lon double, SWVL2 double")
    assert sorted(map(tuple, droughts.drought_regions(table.repartition(5)).collect())) == flood_fill(rows)
    assert droughts.drought_regions(table.where("SWVL2 > 1")).collect() == []


def test_regions_of_the_monthly_means(spark, sf001):
    monthly = climate_monthly_means_job(spark, sf001).select("time", "lat", "lon", "SWVL2").checkpoint()
    assert sorted(map(tuple, droughts.drought_regions(monthly).collect())) == flood_fill(map(tuple, monthly.collect()))
