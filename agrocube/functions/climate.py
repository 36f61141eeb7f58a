"""Climate formulas: unit conversion, degree days and stress flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import col, flag

KELVIN_OFFSET = 273.15
GDD_BASE = 10.0
HEAT_LIMIT = 35.0
COLD_LIMIT = 5.0
OPTIMAL_TEMP = (18.0, 30.0)
DROUGHT_LIMIT = 0.15
OPTIMAL_MOISTURE = (0.20, 0.40)


def kelvin_to_celsius(c: str | Column) -> Column:
    return col(c) - F.lit(KELVIN_OFFSET)


def days_in_month(time: str | Column) -> Column:
    return F.dayofmonth(F.last_day(col(time)))


def monthly_gdd(temp: str | Column, time: str | Column, base: float = GDD_BASE) -> Column:
    """(T - base) * days in the month when T > base, else 0; NULL for a NULL T."""
    t = col(temp)
    return F.when(t > base, (t - F.lit(base)) * days_in_month(time).cast("double")) \
        .when(t.isNotNull(), F.lit(0.0))


def thermal_flags(temp: str | Column) -> dict[str, Column]:
    t = col(temp)
    lo, hi = OPTIMAL_TEMP
    return {"Heat_Stress": flag(t > HEAT_LIMIT), "Cold_Stress": flag(t < COLD_LIMIT),
            "Optimal_Temp_Flag": flag((t >= lo) & (t <= hi))}


def active_month(temp: str | Column) -> Column:
    return flag(col(temp) > GDD_BASE)


def moisture_flags(swvl2: str | Column) -> dict[str, Column]:
    m = col(swvl2)
    lo, hi = OPTIMAL_MOISTURE
    return {"Deep_Drought_Flag": flag(m < DROUGHT_LIMIT),
            "Optimal_Deep_Moisture_Flag": flag((m >= lo) & (m <= hi))}


def joint_suitability(temp_flag: str | Column, moisture_flag: str | Column) -> Column:
    return col(temp_flag).bitwiseAND(col(moisture_flag))
