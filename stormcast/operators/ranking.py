"""Orderings, slices and samples of the panel and of the station table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcast.functions.stats import global_positions, in_days


def sample_stations(panel: DataFrame, n: int = 4, seed: int = 42) -> DataFrame:
    """All rows of ``n`` stations chosen by a seeded hash order, each station equally likely."""
    stations = panel.select("station_id").distinct()
    chosen = stations.orderBy(F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col("station_id"))), "station_id").limit(n)
    return panel.join(chosen, "station_id", "left_semi")


def station_slice(panel: DataFrame, station_id: str, columns: list[str],
                  first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """One station's rows with the chosen columns, between two days (inclusive) if they are given."""
    rows = panel.filter((F.col("station_id") == station_id) & in_days(first_day, last_day))
    return rows.select("station_id", "date", *columns)


def station_percentiles(stations: DataFrame, sort_col: str) -> DataFrame:
    """Stations spread evenly from 0 to 100 by ``sort_col`` ascending, ties broken by id."""
    known = stations.filter(F.col(sort_col).isNotNull()).select("station_id", F.col(sort_col).cast("double").alias("sort_value"))
    ranked = global_positions(known, ["sort_value", "station_id"], "_i")
    n = known.count()
    pos = F.lit(0.0) if n <= 1 else 100.0 * (F.col("_i") - 1) / F.lit(float(n - 1))
    return ranked.select("station_id", "sort_value", pos.alias("position"))


def station_null_ranks(station_nulls: DataFrame, share_columns: list[str]) -> DataFrame:
    """Average rank (ties share the mean position) by the first listed share, one row per listed column."""
    first = share_columns[0]
    base = station_nulls.select("station_id", *share_columns)
    ranked = global_positions(base.select("station_id", F.col(first).alias("_s")), ["_s", "station_id"], "_i")
    tie_mean = ranked.groupBy("_s").agg(F.avg("_i").alias("avg_rank"))
    with_rank = ranked.join(tie_mean, "_s").select("station_id", "avg_rank")
    long = base.unpivot(["station_id"], share_columns, "column", "share")
    return long.join(with_rank, "station_id").select("station_id", "column", "avg_rank", "share")


def ordered_panel(panel: DataFrame, order: str = "station_first", head: int | None = None,
                  tail: int | None = None) -> DataFrame:
    """Panel rows by (station, date) or (date, station); optionally the first or last n."""
    keys = ["station_id", "date"] if order == "station_first" else ["date", "station_id"]
    if head is not None:
        return panel.orderBy(*keys).limit(head)
    if tail is not None:
        return panel.orderBy(*[F.desc(k) for k in keys]).limit(tail).orderBy(*keys)
    return panel.orderBy(*keys)


def record_rows(df: DataFrame, column: str = "tmax") -> DataFrame:
    """Every row tied for the column's maximum over non-null values."""
    top = df.agg(F.max(column).alias("value"))
    # The maximum is one row: a bounded broadcast.
    return df.join(F.broadcast(top), F.col(column) == F.col("value"), "inner").select("station_id", "date", "value")
