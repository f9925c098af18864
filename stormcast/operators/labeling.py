"""Percentile thresholds per station and calendar day, and extreme flags against them.

Each baseline value counts for the 2k+1 calendar days around its own. Exact
percentiles pool them station by station, where a station holds at most one value
per measure and day, so a pool stays bounded no matter how large the network grows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Measures flagged as extreme, with the tail of each: upper for all but tmin.
EXTREME_VARIABLES = ["tmax", "tmin", "precip", "wind", "gust"]
LOWER_TAIL = {"tmin"}
# Calendar-day percentile levels (p95, p05 for the lower tail).
DAILY_LEVELS = {"tmax": 0.95, "tmin": 0.05, "precip": 0.95, "wind": 0.95, "gust": 0.95}
# Whole-baseline percentile levels (p99, p01 for the lower tail).
GLOBAL_LEVELS = {"tmax": 0.99, "tmin": 0.01, "precip": 0.99, "wind": 0.99, "gust": 0.99}
BASELINE_YEAR = 2018
HALF_WINDOW = 2
THRESHOLD_KEY = ["station_id", "month", "day"]


def shifted_baseline(panel: DataFrame, columns: list[str], baseline_year: int = BASELINE_YEAR,
                     half_window: int = HALF_WINDOW) -> DataFrame:
    """Baseline rows (chosen before shifting) repeated for each calendar day within ±half_window."""
    base = panel.filter(F.col("year") <= baseline_year).select("station_id", "date", *columns)
    offsets = F.sequence(F.lit(-half_window), F.lit(half_window))
    shifted = base.select("*", F.explode(offsets).alias("offset"))
    d = F.date_add(F.col("date"), F.col("offset"))
    return shifted.select(
        "station_id", F.month(d).alias("month"), F.dayofmonth(d).alias("day"), *columns
    )


def _percentiles(pools: np.ndarray, values: np.ndarray, level: float, n_pools: int) -> np.ndarray:
    """The linearly interpolated percentile of each pool, NaN for empty ones.

    ``pools`` has one row per value with the numbers of all pools that the value belongs to.
    """
    known = np.flatnonzero(~np.isnan(values))
    known = known[np.argsort(values[known])]
    members = pools[known].ravel()
    # The values are ascending already, and a stable sort by pool keeps them so.
    ordered = np.repeat(values[known], pools.shape[1])[np.argsort(members, kind="stable")]
    sizes = np.bincount(members, minlength=n_pools)
    found, some = np.full(n_pools, np.nan), sizes > 0
    first, place = (np.cumsum(sizes) - sizes)[some], (sizes[some] - 1) * level
    low, high = np.floor(place).astype(np.int64), np.ceil(place).astype(np.int64)
    below, above = ordered[first + low], ordered[first + high]
    found[some] = np.where(below == above, below, (high - place) * below + (place - low) * above)
    return found


def _station_thresholds(levels: dict[str, float], half_window: int):
    def thresholds(rows: pd.DataFrame) -> pd.DataFrame:
        days = rows["_day"].to_numpy(np.int64)[:, None] + np.arange(-half_window, half_window + 1)
        dates = days.astype("datetime64[D]")
        months = dates.astype("datetime64[M]")
        calendar = (months.astype(np.int64) % 12 + 1) * 32 + (dates - months).astype(np.int64) + 1
        known, pools = np.unique(calendar, return_inverse=True)
        pools = pools.reshape(calendar.shape).astype(np.uint16)
        found = {f"{c}_threshold": _percentiles(pools, rows[c].to_numpy(np.float64), q, len(known)) for c, q in levels.items()}
        return pd.DataFrame({"station_id": rows["station_id"].iloc[0], "month": known // 32, "day": known % 32, **found})

    return thresholds


def daily_thresholds(panel: DataFrame, levels: dict[str, float] = DAILY_LEVELS,
                     baseline_year: int = BASELINE_YEAR, half_window: int = HALF_WINDOW,
                     accuracy: int | None = None) -> DataFrame:
    """Per (station, month, day): the percentile of each measure over its pooled baseline values.

    Exact (linear interpolation) by default. With ``accuracy`` set, uses
    ``percentile_approx``, whose result is a pooled value with rank error at most
    n/accuracy; meant for panels whose pools are too large to hold exactly.
    """
    cols = list(levels)
    if accuracy is None:
        # Pooled inside each station, no value is repeated in a shuffle or a sort.
        base = panel.filter((F.col("year") <= baseline_year) & F.col("date").isNotNull()).select(
            "station_id", F.unix_date("date").alias("_day"), *[F.col(c).cast("double").alias(c) for c in cols])
        schema = "station_id string, month int, day int, " + ", ".join(f"{c}_threshold double" for c in cols)
        return base.groupBy("station_id").applyInPandas(_station_thresholds(levels, half_window), schema)
    pooled = shifted_baseline(panel, cols, baseline_year, half_window)
    aggs = [F.percentile_approx(F.col(c), F.lit(q), F.lit(accuracy)).cast("double").alias(f"{c}_threshold")
            for c, q in levels.items()]
    return pooled.groupBy(*THRESHOLD_KEY).agg(*aggs)


def global_thresholds(panel: DataFrame, levels: dict[str, float] = GLOBAL_LEVELS,
                      baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Per station: tail percentiles over all its baseline rows."""
    base = panel.filter(F.col("year") <= baseline_year)
    return base.groupBy("station_id").agg(
        *[F.percentile(F.col(c), F.lit(q)).alias(f"global_{c}_threshold") for c, q in levels.items()]
    )


def exceeds(value: Column, threshold: Column, variable: str) -> Column:
    """Strict comparison in the variable's tail; null when either side is null."""
    return value < threshold if variable in LOWER_TAIL else value > threshold


def calendar_slot(month: Column, day: Column) -> Column:
    """Place of a calendar day in the arrays of :func:`station_calendars`."""
    return (month - 1) * 31 + day - 1


def station_calendars(days: DataFrame, columns: list[str], name: str) -> DataFrame:
    """One row per station from one per station, month and day: the array ``name`` with a slot for every calendar day.

    Joined by station alone, it leaves rows that are partitioned by station where they are.
    """
    by_slot = F.struct(calendar_slot(F.col("month"), F.col("day")), F.struct(*columns))
    stations = days.groupBy("station_id").agg(F.map_from_entries(F.collect_list(by_slot)).alias("_days"))
    return stations.select("station_id", F.expr(f"transform(sequence(0, {12 * 31 - 1}), i -> try_element_at(_days, i))").alias(name))


def label_extremes(panel: DataFrame, thresholds: DataFrame,
                   variables: list[str] = EXTREME_VARIABLES) -> DataFrame:
    """Every panel row with its calendar-day thresholds and a three-valued flag per variable."""
    names = [f"{v}_threshold" for v in variables]
    today = F.get("_thresholds", calendar_slot(F.col("month"), F.col("day")))
    joined = panel.join(station_calendars(thresholds, names, "_thresholds"), "station_id", "left")
    joined = joined.select(*panel.columns, *[today[n].alias(n) for n in names])
    flags = [exceeds(F.col(v), F.col(f"{v}_threshold"), v).alias(f"extreme_{v}") for v in variables]
    ordered = [c for c in panel.columns] + [f"{v}_threshold" for v in variables]
    return joined.select(*ordered, *flags)


def label_global_extremes(labelled: DataFrame, global_thr: DataFrame,
                          variables: list[str] = EXTREME_VARIABLES) -> DataFrame:
    """Adds whole-baseline thresholds and flags that are false, never null, on missing input."""
    joined = labelled.join(global_thr, "station_id", "left")
    flags = [F.coalesce(exceeds(F.col(v), F.col(f"global_{v}_threshold"), v), F.lit(False)).alias(f"extreme_{v}_global")
             for v in variables]
    return joined.select(*labelled.columns, *[f"global_{v}_threshold" for v in variables], *flags)
