"""The tables behind distribution charts: summaries, box plots, histograms, densities, ECDFs.

Whole-column quantiles use :func:`stormcast.functions.stats.grouped_quantiles`,
which works from value counts, so no column is gathered into one buffer.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcast.functions.stats import (grouped_quantiles, long_values, moments_from_counts, quantiles_from_counts,
                                       running_sums, value_counts)
from stormcast.session import checkpoint_root

DEFAULT_COLUMNS = ["tmax", "tmin", "precip", "wind", "gust"]


def describe_columns(df: DataFrame, numeric: list[str] | None = None, flags: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles, max for numbers; count, distinct, top, freq for flags.

    One scan of ``df`` builds a value-count table for every column (flags as
    0/1); it is checkpointed, and all statistics are read from it.
    """
    numeric = numeric if numeric is not None else [
        c for c, t in df.dtypes if t in ("double", "float", "int", "bigint", "smallint", "tinyint")]
    flags = flags if flags is not None else [c for c, t in df.dtypes if t == "boolean"]
    checkpoint_root(df.sparkSession)
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in numeric],
                     *[F.col(c).cast("boolean").cast("double").alias(c) for c in flags])
    counts = value_counts(wide, numeric + flags).checkpoint()
    parts = []
    if numeric:
        num_counts = counts.filter(F.col("column").isin(numeric))
        moments = moments_from_counts(num_counts, ["column"])
        qs = quantiles_from_counts(num_counts, ["column"], {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
        all_numeric = df.sparkSession.createDataFrame([(c,) for c in numeric], "column string")
        num = all_numeric.join(moments, "column", "left").join(qs, "column", "left").select(
            "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max",
            F.lit(None).cast("bigint").alias("n_distinct"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq"))
        parts.append(num)
    if flags:
        flag_counts = counts.filter(F.col("column").isin(flags)).select(
            "column", (F.col("value") == 1.0).alias("value"), "c")
        per = flag_counts.groupBy("column").agg(
            F.sum("c").alias("count"), F.count(F.lit(1)).alias("n_distinct"),
            F.max_by(F.struct(F.col("value").cast("string").alias("v"), F.col("c")),
                     F.struct(F.col("c"), (~F.col("value")).alias("false_first"))).alias("top"),
        )
        all_flags = df.sparkSession.createDataFrame([(c,) for c in flags], "column string")
        fl = all_flags.join(per, "column", "left").select(
            "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
            F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
            F.col("top.v").alias("top"), F.col("top.c").cast("bigint").alias("freq"))
        parts.append(fl)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def box_stats(df: DataFrame, columns: list[str] = DEFAULT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Box-plot statistics per column, and the outlier rows as a second result.

    Quartiles, whiskers and the outlier count all come from one checkpointed
    value-count table; only the outlier rows themselves read ``df`` again.
    """
    checkpoint_root(df.sparkSession)
    counts = value_counts(df, columns).checkpoint()
    q = quantiles_from_counts(counts, ["column"], {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select("column", "q1", "median", "q3", "iqr",
                      (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"), (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"))
    tagged = counts.join(fences, "column")
    whiskers = tagged.groupBy("column").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_hi"),
    )
    stats = fences.join(whiskers, "column")
    outside = (F.col("value") < F.col("whisker_lo")) | (F.col("value") > F.col("whisker_hi"))
    n_out = counts.join(stats.select("column", "whisker_lo", "whisker_hi"), "column").filter(outside).groupBy(
        "column").agg(F.sum("c").alias("n_outliers"))
    result = stats.join(n_out, "column", "left").select(
        "column", "q1", "median", "q3", "whisker_lo", "whisker_hi",
        F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"))
    long = long_values(df, columns, keys=["station_id", "date"]).filter(F.col("value").isNotNull())
    # One row per column: a bounded broadcast.
    outliers = long.join(F.broadcast(stats.select("column", "whisker_lo", "whisker_hi")), "column").filter(outside)
    return result, outliers.select("column", "station_id", "date", "value")


def histogram(df: DataFrame, columns: list[str] = DEFAULT_COLUMNS, nbins: int = 50) -> DataFrame:
    """Equal-width bin counts per column over [min, max]; the last bin includes the maximum."""
    long = long_values(df, columns).filter(F.col("value").isNotNull())
    rng = long.groupBy("column").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    rng = rng.select(
        "column",
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / nbins)
    def edge(i):
        return F.col("_lo") + i * F.col("_w")

    raw_bin = F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(nbins - 1))
    b = F.col("_b")
    adjusted = (F.when((b > 0) & (F.col("value") < edge(b)), b - 1)
                .when((b < nbins - 1) & (F.col("value") >= edge(b + 1)), b + 1).otherwise(b))
    # One row per column: a bounded broadcast.
    binned = long.join(F.broadcast(rng), "column").withColumn("_b", raw_bin).withColumn("bin", adjusted)
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    bins = rng.select("column", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(nbins - 1))).alias("bin"))
    return bins.join(counts, ["column", "bin"], "left").select(
        "column", "bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def kernel_density(df: DataFrame, columns: list[str] = DEFAULT_COLUMNS, points: int = 200) -> DataFrame:
    """Gaussian kernel density per column at ``points`` points reaching three bandwidths past the data.

    Values are first reduced to (column, value, count). Each task then adds the
    kernel of its values at every point with NumPy, and the per-task partial
    sums are added up by a group-by, so no (value, point) pair is materialised.
    """
    long = long_values(df, columns).filter(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("mn"), F.max("value").alias("mx"))
    grid = {}
    for r in stats.collect():
        if r["n"] < 2 or r["s"] is None or r["s"] == 0 or math.isnan(r["s"]):
            continue
        h = r["s"] * r["n"] ** (-0.2)
        grid[r["column"]] = (np.linspace(r["mn"] - 3 * h, r["mx"] + 3 * h, points), h, r["n"])
    spark = df.sparkSession
    schema = "column string, point int, x double, density double"
    if not grid:
        return spark.createDataFrame([], schema)
    counted = long.filter(F.col("column").isin(list(grid))).groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))

    def partial(batches):
        for pdf in batches:
            out = []
            for col, part in pdf.groupby("column"):
                xs, h, n = grid[col]
                z = (xs[None, :] - part["value"].to_numpy()[:, None]) / h
                dens = (np.exp(-0.5 * z * z) * part["c"].to_numpy()[:, None]).sum(axis=0) / (math.sqrt(2 * math.pi) * n * h)
                out.append(pd.DataFrame({"column": col, "point": np.arange(points, dtype="int32"), "x": xs, "density": dens}))
            if out:
                yield pd.concat(out, ignore_index=True)

    partials = counted.mapInPandas(partial, schema)
    return partials.groupBy("column", "point").agg(F.first("x").alias("x"), F.sum("density").alias("density"))


def correlation(df: DataFrame, a: str = "gust", b: str = "wind") -> DataFrame:
    """Pearson correlation over complete pairs, and the number of pairs."""
    pairs = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    agg = pairs.agg(F.count(F.lit(1)).alias("n_pairs"), F.corr(a, b).alias("_r"),
                    F.var_samp(a).alias("_va"), F.var_samp(b).alias("_vb"))
    ok = (F.col("n_pairs") >= 2) & (F.col("_va") > 0) & (F.col("_vb") > 0)
    return agg.select(F.when(ok, F.col("_r")).alias("r"), "n_pairs")


TAIL_LEVELS = {"tmax": [0.95, 0.99], "precip": [0.95, 0.99], "wind": [0.95, 0.99], "gust": [0.95, 0.99],
               "tmin": [0.05, 0.01]}


def source_tail_quantiles(pairs: DataFrame, levels: dict[str, list[float]] = TAIL_LEVELS) -> DataFrame:
    """Station beside grid tail quantiles, grid values counted only where the station has a value."""
    measured = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"station_{m}").alias("station"), F.col(f"grid_{m}").alias("grid"))
        for m in levels])).alias("s")
    rows = pairs.select(measured).select("s.*").filter(F.col("station").isNotNull())
    names = {f"q{i}": q for i, q in enumerate(sorted({q for qs in levels.values() for q in qs}))}
    found = grouped_quantiles(rows.unpivot(["measure"], ["station", "grid"], "source", "value"), ["measure", "source"], "value", names)
    by_name = found.unpivot(["measure", "source"], list(names), "name", "value").groupBy("measure", "name").agg(
        *[F.max(F.when(F.col("source") == s, F.col("value"))).alias(f"{s}_q") for s in ("station", "grid")])
    wanted = [(m, q, name) for m, qs in levels.items() for name, q in names.items() if q in qs]
    want = pairs.sparkSession.createDataFrame(wanted, "measure string, q double, name string")
    return want.join(by_name, ["measure", "name"], "left").select("measure", "q", "station_q", "grid_q")


def ecdf(pairs: DataFrame, measure: str = "precip") -> DataFrame:
    """Empirical CDF of a measure, station beside grid, over rows with a station value."""
    rows = pairs.filter(F.col(f"station_{measure}").isNotNull())
    long = rows.select(F.col(f"station_{measure}").alias("station"), F.col(f"grid_{measure}").alias("grid")).unpivot(
        [], ["station", "grid"], "source", "value").filter(F.col("value").isNotNull())
    counts = long.groupBy("source", "value").agg(F.count(F.lit(1)).alias("c"))
    run = running_sums(counts, ["source"], "value", ["c"])
    return run.select("source", "value", (F.col("cum_c") / F.col("total_c")).alias("cdf"))


def threshold_band(thresholds: DataFrame, variable: str = "tmax") -> DataFrame:
    """Median and 5th–95th percentile band of a threshold across stations per calendar day."""
    q = grouped_quantiles(thresholds, ["month", "day"], f"{variable}_threshold", {"p05": 0.05, "p50": 0.5, "p95": 0.95})
    return q.select("month", "day", "p05", "p50", "p95", F.col("n").alias("n_stations"))


def zero_threshold_months(labelled: DataFrame, baseline_year: int = 2018) -> DataFrame:
    """Baseline rows whose precipitation threshold is zero, counted by month."""
    return labelled.filter((F.col("year") <= baseline_year) & (F.col("precip_threshold") == 0)).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"))


def threshold_calendar(thresholds: DataFrame, year: int = 2012) -> DataFrame:
    """Thresholds per station and calendar day, dated in a leap year so every day exists."""
    cols = [c for c in thresholds.columns if c.endswith("_threshold")]
    return thresholds.select(
        "station_id", F.make_date(F.lit(year), F.col("month"), F.col("day")).alias("cal_date"), *cols).distinct()
