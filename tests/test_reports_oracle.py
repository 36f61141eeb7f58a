import pytest

from agrocube.plans import reports as R

from .oracle import check

NAMES = ["dli_summary", "dli_regional_curve", "radiation_seasonality", "seasonal_curve_summary",
         "peak_structure", "light_suitability_summary", "solar_ranges", "photoperiod_profile",
         "photoperiod_summary", "solar_grid_profile", "solar_null_audit", "solar_preview",
         "climate_grid_profile", "temperature_regime", "growing_season_summary", "seasonal_transitions",
         "heat_stress_summary", "cold_stress_summary", "soil_moisture_summary", "drought_summary",
         "soil_temperature_summary", "climate_stability_summary", "temperature_regional_curve",
         "climate_null_audit"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    check(getattr(R, f"{name}_job")(spark, sf001), getattr(R, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    check(getattr(R, f"{name}_job")(spark, odd), getattr(R, f"{name.upper()}_SQL"), odd)
