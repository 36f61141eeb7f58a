"""Solar formulas: day length, daily light integral, light flags and regimes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import col, flag, safe_ratio

# Light thresholds in mol/m2/day for low-, moderate- and high-light crops.
LIGHT_THRESHOLDS = (12.0, 20.0, 30.0)

# Solar regime classes, in code order 1..4.
REGIME_NAMES = ("Bright_Stable", "Bright_Seasonal", "Moderate_Stable", "Low_Unstable")


def daylength_hours(lat: str | Column, time: str | Column) -> Column:
    """Astronomical day length (FAO-56) for the stamp's own day of year.

    Declination d = 0.409 * sin(2*pi*doy/365 - 1.39), with 365 also in leap
    years; hours = 24/pi * acos(clip(-tan(lat) * tan(d), -1, 1)). NULL stays
    NULL through the clip.
    """
    doy = F.dayofyear(col(time))
    decl = F.lit(0.409) * F.sin(F.lit(2 * math.pi) * doy / F.lit(365) - F.lit(1.39))
    arg = -F.tan(F.radians(col(lat))) * F.tan(decl)
    clipped = F.when(arg > 1, F.lit(1.0)).when(arg < -1, F.lit(-1.0)).otherwise(arg)
    return F.lit(24 / math.pi) * F.acos(clipped)


def daily_light_integral(par: str | Column, hours: str | Column) -> Column:
    """PAR in umol/m2/s over the day length in hours, as mol/m2/day."""
    return col(par) * col(hours) * F.lit(0.0036)


def light_flags(dli: str | Column, thresholds=LIGHT_THRESHOLDS) -> dict[str, Column]:
    """Suitable_Low / _Mid / _High: 1 if the light integral reaches the threshold."""
    low, mid, high = thresholds
    d = col(dli)
    return {"Suitable_Low": flag(d >= low), "Suitable_Mid": flag(d >= mid),
            "Suitable_High": flag(d >= high)}


def stability(std: Column, mean: Column) -> Column:
    """Coefficient of variation of the light integral, NULL on a zero or NULL mean."""
    return safe_ratio(std, mean)


def regime_code(mean: str | Column, cv: str | Column, bright: float = 20.0,
                dark: float = 12.0, stable_bright: float = 0.20,
                stable_dark: float = 0.30) -> Column:
    """1 bright and stable, 2 bright and seasonal, 3 dark and stable, else 4.

    Means in (dark, bright] and NULL statistics fall into class 4.
    """
    m, v = col(mean), col(cv)
    return (F.when((m > bright) & (v < stable_bright), F.lit(1))
            .when((m > bright) & (v >= stable_bright), F.lit(2))
            .when((m <= dark) & (v < stable_dark), F.lit(3))
            .otherwise(F.lit(4)))


def regime_name(code: str | Column) -> Column:
    c = col(code)
    out = F.lit(REGIME_NAMES[-1])
    for i, name in reversed(list(enumerate(REGIME_NAMES[:-1], start=1))):
        out = F.when(c == i, F.lit(name)).otherwise(out)
    return out
