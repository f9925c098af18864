"""Data-quality and coverage tables of the station-day panel.

Every table here is a plain group-by that Spark runs as partial plus final
aggregation, so hot provinces or stations only add map-side work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcast.operators.cleaning import KEY

# Measures whose null shares decide station selection.
SELECTION_MEASURES = ["tmean", "tmax", "tmin", "wind", "gust", "rh_mean", "precip", "pressure_max", "pressure_min"]
# Opening date that separates the two cohorts of stations.
COHORT_SPLIT = "2002-01-01"


def value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in KEY]


def station_completeness(panel: DataFrame, stations: DataFrame) -> DataFrame:
    """Per inventory station: span, row count, missing days and share, and null count per column."""
    cols = value_columns(panel)
    per_station = panel.groupBy("station_id").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        *[F.count_if(F.col(c).isNull()).alias(f"nan_{c}") for c in cols],
    )
    expected = (F.datediff("last_day", "first_day") + 1).cast("bigint")
    per_station = per_station.select(
        "station_id", "first_day", "last_day", "n_days",
        expected.alias("expected_days"),
        (expected - F.col("n_days")).alias("missing_days"),
        ((expected - F.col("n_days")) / expected).alias("missing_share"),
        *[f"nan_{c}" for c in cols],
    )
    dims = stations.select("station_id", "name", "province", "lat", "lon", "altitude")
    return dims.join(per_station, "station_id", "left")


def nulls_by_station(panel: DataFrame) -> DataFrame:
    """Per station in the panel: null share of every non-key column, with station attributes."""
    cols = value_columns(panel)
    attrs = ["name", "province", "altitude", "lat", "lon"]
    first_known = [F.min_by(F.col(a), F.when(F.col(a).isNotNull(), F.col("date"))).alias(a) for a in attrs]
    shares = [F.avg(F.col(c).isNull().cast("double")).alias(f"share_{c}") for c in cols]
    return panel.groupBy("station_id").agg(*first_known, *shares)


def null_profile(datasets: dict[str, DataFrame], hide_zeros: bool = False) -> DataFrame:
    """Null count and share of every column of each named dataset, highest share first."""
    parts = []
    for name, df in datasets.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot(["_rows"], df.columns, "column", "null_count")
        parts.append(long.select(
            F.lit(name).alias("dataset"), "column", F.col("null_count").cast("bigint").alias("null_count"),
            F.try_divide(F.col("null_count"), F.col("_rows")).alias("null_share"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if hide_zeros:
        out = out.filter(F.col("null_count") > 0)
    return out.orderBy("dataset", F.col("null_share").desc(), "column")


def sensor_absence(station_nulls: DataFrame) -> DataFrame:
    """Per measure: % of stations that never report it, and the mean per-station null %."""
    share_cols = [c for c in station_nulls.columns if c.startswith("share_")]
    long = station_nulls.select("station_id", *share_cols).unpivot(["station_id"], share_cols, "column", "share")
    return long.groupBy(F.regexp_replace("column", "^share_", "").alias("column")).agg(
        (100.0 * F.avg((F.col("share") == 1.0).cast("double"))).alias("pct_never"),
        (100.0 * F.avg("share")).alias("mean_null_pct"),
    )


def nulls_over_time(panel: DataFrame, measure: str, period: str = "year") -> DataFrame:
    """Null % of ``measure`` by year or by day of year."""
    if period not in ("year", "doy"):
        raise ValueError("period must be 'year' or 'doy'")
    return panel.groupBy(F.col(period).alias("period")).agg(
        (100.0 * F.avg(F.col(measure).isNull().cast("double"))).alias("null_pct"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def nulls_by_cohort(panel: DataFrame, completeness: DataFrame, measure: str,
                    split_day: str = COHORT_SPLIT) -> DataFrame:
    """Yearly null % of ``measure`` for stations opened before ``split_day`` and for the rest."""
    cohort = completeness.select(
        "station_id",
        F.when(F.col("first_day") < F.lit(split_day).cast("date"), "before_2002").otherwise("from_2002").alias("cohort"),
    )
    return panel.select("station_id", "year", measure).join(cohort, "station_id").groupBy("cohort", "year").agg(
        (100.0 * F.avg(F.col(measure).isNull().cast("double"))).alias("null_pct"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def record_distribution(datasets: dict[str, DataFrame], dimension: str) -> DataFrame:
    """Row count and share of each dataset by province, year or day of year."""
    if dimension not in ("province", "year", "doy"):
        raise ValueError("dimension must be 'province', 'year' or 'doy'")
    parts = []
    for name, df in datasets.items():
        counts = df.groupBy(F.col(dimension).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counts.select(F.lit(name).alias("dataset"), "value", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    per_dataset = Window.partitionBy("dataset")
    return out.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(per_dataset))


def station_lifespans(panel: DataFrame) -> DataFrame:
    """Number of stations by first and by last reporting year."""
    spans = panel.groupBy("station_id").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    long = spans.unpivot(["station_id"], ["first", "last"], "edge", "year")
    return long.groupBy("edge", "year").agg(F.count(F.lit(1)).alias("n_stations"))


def dataset_summary(panel: DataFrame, high_altitude: int = 750) -> DataFrame:
    """One row: rows, stations, high stations, top altitude, mean missing share, null share, years.

    Per-station totals are aggregated first, so the one-row result is a second,
    tiny aggregation over stations.
    """
    cols = value_columns(panel)
    per_station = panel.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("altitude").alias("_alt"),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("_expected"),
        sum(F.count_if(F.col(c).isNull()) for c in cols).alias("_nulls"),
    )
    totals = per_station.agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_stations"),
        F.count_if(F.col("_alt") > high_altitude).alias("n_high"),
        F.max("_alt").alias("max_altitude"),
        F.avg((F.col("_expected") - F.col("_rows")) / F.col("_expected")).alias("mean_missing_share"),
        F.sum("_nulls").alias("_null_cells"),
    )
    return totals.select(
        "n_rows", "n_stations", "n_high", "max_altitude", "mean_missing_share",
        F.try_divide(F.col("_null_cells"), F.col("n_rows") * len(cols)).alias("mean_null_share"),
        F.try_divide(F.try_divide(F.col("n_rows").cast("double"), F.col("n_stations")), F.lit(365.25)).alias("mean_years"),
    )
