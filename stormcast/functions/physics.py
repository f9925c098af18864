"""Meteorological formulas as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard gravity (m/s²) and the specific gas constant of dry air (J/(kg·K)).
GRAVITY = 9.80665
DRY_AIR_GAS_CONSTANT = 287.05
# Temperature lapse rate (K/m) and the vapour-pressure coefficient of the reduction.
LAPSE_RATE = 0.0065
VAPOUR_COEFFICIENT = 0.12
# August–Roche–Magnus coefficients: es(t) = 6.1094·exp(17.625·t/(t + 243.04)), t in °C, hPa.
MAGNUS_A = 6.1094
MAGNUS_B = 17.625
MAGNUS_C = 243.04
KELVIN = 273.15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def saturation_vapour_pressure(t_celsius) -> Column:
    t = _col(t_celsius)
    return F.lit(MAGNUS_A) * F.exp(F.lit(MAGNUS_B) * t / (t + F.lit(MAGNUS_C)))


def vapour_pressure(t_celsius, rh) -> Column:
    """Actual vapour pressure (hPa) from temperature and relative humidity (%); null rh gives 0."""
    return F.coalesce(saturation_vapour_pressure(t_celsius) * _col(rh) / 100.0, F.lit(0.0))


def sea_level_pressure(p, t_celsius, altitude, rh) -> Column:
    """Reduce station pressure ``p`` to sea level with the hypsometric formula."""
    h = _col(altitude).cast("double")
    t = _col(t_celsius)
    denom = t + KELVIN + LAPSE_RATE * h / 2.0 + VAPOUR_COEFFICIENT * vapour_pressure(t, rh)
    return _col(p) * F.exp((GRAVITY / DRY_AIR_GAS_CONSTANT) * h / denom)


def relative_humidity(dewpoint_celsius, t_celsius) -> Column:
    """100·es(Td)/es(T); not capped at 100."""
    return F.lit(100.0) * saturation_vapour_pressure(dewpoint_celsius) / saturation_vapour_pressure(t_celsius)


def to_kelvin(c) -> Column:
    return _col(c) + KELVIN


def from_kelvin(c) -> Column:
    return _col(c) - KELVIN
