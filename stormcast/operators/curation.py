"""Station selection, regional scoping, sea-level pressure and unit conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcast.functions import physics as PH
from stormcast.operators.cleaning import CURATION_DROPPED
from stormcast.operators.quality import SELECTION_MEASURES

# Station selection defaults: null share per measure, missing-day share, span and altitude.
SELECTION_DEFAULTS = {
    "nan_threshold": 0.20,
    "missing_share": 0.01,
    "first_day_by": "2010-01-01",
    "last_day_from": "2024-01-01",
    "max_altitude": 750,
    "from_year": 1990,
}
# The five provinces of the regional study area.
REGION_PROVINCES = ["ALBACETE", "CUENCA", "GUADALAJARA", "TOLEDO", "CIUDAD REAL"]

PRESSURES = {"mean": "pressure_mean", "max": "pressure_max", "min": "pressure_min"}


def select_stations(panel: DataFrame, completeness: DataFrame, measures: list[str] = SELECTION_MEASURES,
                    **overrides) -> tuple[DataFrame, DataFrame]:
    """Stations that pass every coverage test, with their null shares, and their panel rows.

    Null shares use rows from ``from_year`` on. A null in any test rejects the
    station. The second result holds the kept stations' rows from ``from_year``
    without the columns curation drops.
    """
    p = {**SELECTION_DEFAULTS, **overrides}
    recent = panel.filter(F.col("year") >= p["from_year"])
    shares = recent.groupBy("station_id").agg(
        *[F.avg(F.col(m).isNull().cast("double")).alias(f"null_share_{m}") for m in measures]
    )
    share_ok = None
    for m in measures:
        cond = F.col(f"null_share_{m}") <= p["nan_threshold"]
        share_ok = cond if share_ok is None else share_ok & cond
    coverage_ok = (
        (F.col("missing_share") <= p["missing_share"])
        & (F.col("first_day") <= F.lit(p["first_day_by"]).cast("date"))
        & (F.col("last_day") >= F.lit(p["last_day_from"]).cast("date"))
        & (F.col("altitude") <= p["max_altitude"])
    )
    covered = completeness.filter(F.coalesce(coverage_ok, F.lit(False))).select("station_id")
    kept = shares.filter(F.coalesce(share_ok, F.lit(False))).join(covered, "station_id", "left_semi")
    rows = recent.drop(*CURATION_DROPPED).join(kept.select("station_id"), "station_id", "left_semi")
    return kept, rows


def add_sea_level_pressure(df: DataFrame) -> DataFrame:
    """Mean station pressure and the three pressures reduced to sea level (hPa, °C inputs)."""
    mean = (F.col("pressure_max") + F.col("pressure_min")) / 2.0
    with_mean = df.withColumn("pressure_mean", mean)
    return with_mean.withColumns({
        f"mslp_{k}": PH.sea_level_pressure(F.col(src), F.col("tmean"), F.col("altitude"), F.col("rh_mean"))
        for k, src in PRESSURES.items()
    })


# Unit conversions from the station network's units to the grid's: name -> (factor kind, columns).
KELVIN_COLUMNS = ["tmean", "tmax", "tmin"]
PASCAL_COLUMNS = ["pressure_mean", "pressure_max", "pressure_min", "mslp_mean", "mslp_max", "mslp_min"]
METRE_COLUMNS = ["precip"]


def to_grid_units(df: DataFrame) -> DataFrame:
    """°C to K, hPa to Pa, mm to m; wind stays m/s."""
    conv = {c: PH.to_kelvin(c) for c in KELVIN_COLUMNS if c in df.columns}
    conv.update({c: F.col(c) * 100.0 for c in PASCAL_COLUMNS if c in df.columns})
    conv.update({c: F.col(c) / 1000.0 for c in METRE_COLUMNS if c in df.columns})
    return df.withColumns(conv)


def from_grid_units(df: DataFrame) -> DataFrame:
    """The inverse of :func:`to_grid_units`."""
    conv = {c: PH.from_kelvin(c) for c in KELVIN_COLUMNS if c in df.columns}
    conv.update({c: F.col(c) / 100.0 for c in PASCAL_COLUMNS if c in df.columns})
    conv.update({c: F.col(c) * 1000.0 for c in METRE_COLUMNS if c in df.columns})
    return df.withColumns(conv)


def scope_region(panel: DataFrame, first_year: int, last_year: int,
                 provinces: list[str] = REGION_PROVINCES) -> DataFrame:
    """Rows of the region's provinces within [first_year, last_year], without the dropped columns."""
    return panel.filter(F.col("province").isin(provinces) & F.col("year").between(first_year, last_year)).drop(
        *[c for c in CURATION_DROPPED if c in panel.columns]
    )
