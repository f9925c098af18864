"""Per-station time-series features over rows in date order.

Every feature uses the same window specification, partitioned by station and
ordered by date, so the whole set costs one shuffle and one sort. Offsets count
rows, not days. A station's history is bounded by the calendar (one row per
day), so no window partition can grow with the size of the network.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormcast.operators.labeling import LOWER_TAIL

TARGET_VARIABLES = ["tmax", "tmin", "precip", "gust"]
HORIZONS = [1, 3, 7]
LAG_COLUMNS = ["tmax", "tmin", "precip", "gust", "mslp_min", "mslp_max"]
LAGS = [1, 3]
ROLL_COLUMNS = ["tmax", "tmin", "precip", "gust"]
ROLL_WINDOWS = [3, 7, 14]
EWMA_COLUMNS = ["tmax", "tmin", "precip", "gust"]
EWMA_SPANS = [3, 7, 14]
DIFF_COLUMNS = ["tmax", "tmin", "precip", "gust", "mslp_min", "mslp_max"]
EPISODE_VARIABLES = ["tmax", "tmin", "precip", "wind", "gust"]
# Split boundaries: last train year and last validation year.
TRAIN_LAST_YEAR = 2018
VAL_LAST_YEAR = 2021

def by_station():
    """Each station's rows in date order: the one window specification all features share."""
    return Window.partitionBy("station_id").orderBy("date")


def running():
    return by_station().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def split_of(year: Column, train_last: int = TRAIN_LAST_YEAR, val_last: int = VAL_LAST_YEAR) -> Column:
    return F.when(year <= train_last, "train").when(year <= val_last, "val").otherwise("test")


def temporal_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", split_of(F.col("year")))


def split_summary(df_with_split: DataFrame) -> DataFrame:
    return df_with_split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("station_id").alias("n_stations"),
    )


def today_flag_columns(variables: list[str] = TARGET_VARIABLES) -> dict[str, Column]:
    return {f"{v}_ex_today": F.coalesce(F.col(f"extreme_{v}"), F.lit(False)).cast("tinyint") for v in variables}


def fill_flags(labelled: DataFrame, variables: list[str] = TARGET_VARIABLES) -> DataFrame:
    """Adds ``<v>_ex_today``: 1 if the flag is true, 0 if false or null."""
    return labelled.withColumns(today_flag_columns(variables))


def null_flag_counts(labelled: DataFrame, variables: list[str] = TARGET_VARIABLES) -> DataFrame:
    """How many flags of each variable were null before filling."""
    counts = labelled.agg(*[F.count_if(F.col(f"extreme_{v}").isNull()).alias(v) for v in variables])
    return counts.unpivot([], variables, "variable", "n_null")


def horizon_target_columns(variables=TARGET_VARIABLES, horizons=HORIZONS) -> dict[str, Column]:
    out = {}
    for v in variables:
        for n in horizons:
            ahead = by_station().rowsBetween(1, n)
            out[f"target_{v}_{n}"] = F.coalesce(F.max(F.col(f"{v}_ex_today")).over(ahead), F.lit(0)).cast("tinyint")
    return out


def strict_target_columns(variables=TARGET_VARIABLES, horizons=HORIZONS) -> dict[str, Column]:
    out = {}
    for v in variables:
        flag = F.col(f"extreme_{v}").cast("int")
        for n in horizons:
            ahead = by_station().rowsBetween(1, n)
            out[f"target_{v}_{n}"] = F.when(F.count(flag).over(ahead) == n, F.max(flag).over(ahead)).cast("tinyint")
    return out


def lag_columns(columns=LAG_COLUMNS, lags=LAGS) -> dict[str, Column]:
    return {f"{c}_lag_{n}": F.lag(F.col(c), n).over(by_station()) for c in columns for n in lags}


def diff_columns(columns=DIFF_COLUMNS, lags=LAGS) -> dict[str, Column]:
    return {f"{c}_diff_{n}": F.col(c) - F.lag(F.col(c), n).over(by_station()) for c in columns for n in lags}


def rolling_columns(columns=ROLL_COLUMNS, windows=ROLL_WINDOWS) -> dict[str, Column]:
    out = {}
    for n in windows:
        frame = by_station().rowsBetween(1 - n, 0)
        for c in columns:
            full = F.count(F.col(c)).over(frame) == n
            out[f"{c}_roll_{n}_mean"] = F.when(full, F.avg(F.col(c)).over(frame))
            out[f"{c}_roll_{n}_max"] = F.when(full, F.max(F.col(c)).over(frame))
    for n in windows if "precip" in columns else []:
        frame = by_station().rowsBetween(1 - n, 0)
        out[f"precip_roll_{n}_sum"] = F.when(F.count(F.col("precip")).over(frame) == n, F.sum(F.col("precip")).over(frame))
    return out


def _rows_since(event: Column, row_number: Column) -> Column:
    """Rows since the latest row up to this one where ``event`` holds; null before the first."""
    return (row_number - F.max(F.when(event, row_number)).over(running())).cast("int")


def history_columns(variables=TARGET_VARIABLES, rn: str = "_rn") -> dict[str, Column]:
    out = {}
    for v in variables:
        out[f"days_since_{v}_ex"] = _rows_since(F.col(f"{v}_ex_today") == 1, F.col(rn))
        out[f"extreme_{v}_lag_1"] = F.lag(F.col(f"{v}_ex_today"), 1).over(by_station()).cast("tinyint")
    return out


def rain_reset(null_resets: bool = True) -> Column:
    p = F.col("precip")
    return (p.isNull() | (p != 0)) if null_resets else F.coalesce(p != 0, F.lit(False))


def days_since_rain_column(rn: str = "_rn", null_resets: bool = True) -> Column:
    return _rows_since(rain_reset(null_resets), F.col(rn))


def with_row_number(df: DataFrame, name: str = "_rn") -> DataFrame:
    return df.withColumn(name, F.row_number().over(by_station()))


def ewma_names(columns=EWMA_COLUMNS, spans=EWMA_SPANS) -> list[str]:
    return [f"{c}_ewma_{s}" for c in columns for s in spans]


def add_ewma(df: DataFrame, columns=EWMA_COLUMNS, spans=EWMA_SPANS) -> DataFrame:
    """Σ r^i·x_{t−i} / Σ r^i over non-null x per station, r = 1 − 2/(span + 1); nulls age the weights.

    Both sums grow fourfold in reach with every pass: a sum over n rows plus the decayed
    sums that ended n, 2n and 3n rows before. They stop where a weight no longer
    changes a double. A row without a value repeats the average before it. All passes
    share the station window, so they need no shuffle and unused averages are pruned.
    """
    decay = {(c, s): 1.0 - 2.0 / (s + 1.0) for c in columns for s in spans}
    start = {}
    for c, s in decay:
        start[f"_sum_{c}_{s}"] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        start[f"_weight_{c}_{s}"] = F.col(c).isNotNull().cast("double")
    out, reach = df.withColumns(start), 1
    while longer := {k: r for k, r in decay.items() if r**reach > np.finfo(float).eps}:
        grown = {}
        for (c, s), r in longer.items():
            for name in (f"_sum_{c}_{s}", f"_weight_{c}_{s}"):
                earlier = [f"{r**n!r}D * lag({name}, {n}, 0D) over (partition by station_id order by date)"
                           for n in (reach, 2 * reach, 3 * reach)]
                grown[name] = F.expr(" + ".join([name, *earlier]))
        out, reach = out.withColumns(grown), 4 * reach
    averages = []
    for c, s in decay:
        average = F.when(F.col(c).isNotNull(), F.col(f"_sum_{c}_{s}") / F.col(f"_weight_{c}_{s}"))
        averages.append(F.last(average, ignorenulls=True).over(running()).alias(f"{c}_ewma_{s}"))
    return out.select(*df.columns, *averages)


def distance_columns(variables=TARGET_VARIABLES) -> dict[str, Column]:
    out = {}
    for v in variables:
        value, thr = F.col(v), F.col(f"{v}_threshold")
        out[f"{v}_dist_to_ex"] = (thr - value) if v in LOWER_TAIL else (value - thr)
    return out


def cyclical_columns(period: float = 365.25) -> dict[str, Column]:
    angle = 2.0 * np.pi * F.col("doy") / period
    return {"sin_doy": F.sin(angle), "cos_doy": F.cos(angle)}


def split_ahead_columns(horizons=HORIZONS) -> dict[str, Column]:
    """The split of the n-th later row, which :func:`purge_split_edges` needs."""
    return {f"split_ahead_{n}": F.lead(F.col("split"), n).over(by_station()) for n in horizons}


def purge_split_edges(df: DataFrame, horizon: int) -> DataFrame:
    """Rows whose ``horizon``-th later row exists and lies in the same split.

    A table stored with its ``split_ahead_<n>`` columns needs no window pass, which would shuffle it whole.
    """
    name = f"split_ahead_{horizon}"
    known = df if name in df.columns else df.withColumns(split_ahead_columns([horizon]))
    return known.filter(F.col(name) == F.col("split")).drop(*split_ahead_columns([*HORIZONS, horizon]))


def extreme_episodes(labelled: DataFrame, variables=EPISODE_VARIABLES, carried: tuple[str, ...] = ()) -> DataFrame:
    """Runs of consecutive extreme rows per station and variable; false or null ends a run.

    ``carried`` columns keep their value on a run's first day.
    """
    long = labelled.select(
        "station_id", "date", *carried, *[F.col(f"extreme_{v}").alias(v) for v in variables]
    ).unpivot(["station_id", "date", *carried], variables, "variable", "flag")
    w = Window.partitionBy("station_id", "variable").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    breaks = F.sum(F.when(F.col("flag"), 0).otherwise(1)).over(w)
    runs = long.withColumn("_run", breaks).filter(F.col("flag"))
    return runs.groupBy("station_id", "variable", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("length"),
        *[F.min_by(c, "date").alias(c) for c in carried]
    ).drop("_run")


def station_outages(panel: DataFrame) -> DataFrame:
    """Runs of consecutive days without a row between a station's first and last day."""
    following = F.lead("date").over(by_station())
    gaps = panel.where("date is not null").select("station_id", "date", following.alias("next_date"))
    return gaps.where(F.datediff("next_date", "date") > 1).select(
        "station_id", F.date_add("date", 1).alias("start_date"), F.date_sub("next_date", 1).alias("end_date"),
        (F.datediff("next_date", "date") - 1).alias("length"))


def regularize_daily(df: DataFrame, measure: str, fill_limit: int = 3) -> DataFrame:
    """A regular daily series per station with short gaps filled linearly.

    Repeated days are averaged; the series is expanded to every day between the
    station's first and last date; the first ``fill_limit`` days of a gap take
    the straight line between the values around the whole gap, up to
    ``fill_limit`` trailing nulls repeat the last value, and what stays null is
    dropped.
    """
    per_day = df.groupBy("station_id", "date").agg(F.avg(F.col(measure)).alias("value"))
    bounds = per_day.groupBy("station_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    days = bounds.select("station_id", F.explode(F.sequence("_first", "_last", F.expr("interval 1 day"))).alias("date"))
    full = days.join(per_day, ["station_id", "date"], "left")
    known_day = F.when(F.col("value").isNotNull(), F.col("date"))
    fwd = running()
    back = Window.partitionBy("station_id").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = full.select(
        "station_id", "date", "value",
        F.last("value", ignorenulls=True).over(fwd).alias("_pv"),
        F.last(known_day, ignorenulls=True).over(fwd).alias("_pd"),
        F.last("value", ignorenulls=True).over(back).alias("_nv"),
        F.last(known_day, ignorenulls=True).over(back).alias("_nd"),
    )
    since = F.datediff("date", "_pd")
    span = F.datediff("_nd", "_pd")
    line = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * since / span
    value = (
        F.when(F.col("value").isNotNull(), F.col("value"))
        .when(F.col("_pv").isNull(), None)
        .when(since > fill_limit, None)
        .when(F.col("_nv").isNotNull(), line)
        .otherwise(F.col("_pv"))
    )
    return full.select("station_id", "date", value.alias("value")).filter(F.col("value").isNotNull())


def seasonal_anomalies(series: DataFrame) -> DataFrame:
    """Value minus the station's mean for the same day of year."""
    doy = Window.partitionBy("station_id", F.dayofyear("date"))
    return series.select("station_id", "date", (F.col("value") - F.avg("value").over(doy)).alias("anomaly"))
