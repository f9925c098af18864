"""Distributed statistics helpers.

Exact quantiles of large groups are computed from value counts and a running
sum, so a group is never held in one aggregation buffer: the partial counts
combine map-side, and the running sum is an external-sort window that spills.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormcast.session import checkpoint_root


def running_sums(df: DataFrame, keys: list[str], order_col: str, values: list[str],
                 descending: bool = False) -> DataFrame:
    """Running totals ``cum_<v>`` in ``order_col`` order within each ``keys`` group, and ``total_<v>``.

    ``order_col`` must be unique within a group (a table of counts per distinct
    value). Rows are range-partitioned on (keys, order_col) and checkpointed so
    partition numbers stay fixed; each partition sums its own slice, and the
    offset of a slice is the total of the earlier slices of the same group,
    read from a table with one row per (partition, group). No window spans a
    whole group, so one group may hold any share of the rows.
    """
    if not keys:
        whole = running_sums(df.withColumn("_all", F.lit(0)), ["_all"], order_col, values, descending)
        return whole.drop("_all")
    checkpoint_root(df.sparkSession)
    o = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ordered = (df.repartitionByRange(*[F.col(k).asc() for k in keys], o)
               .withColumn("_pid", F.spark_partition_id()).checkpoint())
    slices = ordered.groupBy("_pid", *keys).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_pid", *keys, *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}")
                                             for v in values])
    totals = slices.groupBy(*keys).agg(*[F.sum(f"_t_{v}").alias(f"total_{v}") for v in values])
    local = Window.partitionBy("_pid", *keys).orderBy(o).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ordered.join(offsets, ["_pid", *keys]).select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{v}") + F.sum(v).over(local)).alias(f"cum_{v}") for v in values],
    )
    return out.join(totals, keys)


def value_counts(df: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """(keys..., column, value, c): how often each non-null value of each column occurs.

    The counts combine map-side, so the result has one row per distinct value
    however many rows share it; whole-table statistics are then read from it.
    """
    keys = keys or []
    long = long_values(df, columns, keys).filter(F.col("value").isNotNull())
    return long.groupBy(*keys, "column", "value").agg(F.count(F.lit(1)).alias("c"))


def moments_from_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, count, mean, std, min, max) per group of a value-count table; std is the sample std.

    The squared deviations are summed about the group mean in a second pass over
    the counts, which keeps the result as accurate as a streaming variance.
    """
    first = counts.groupBy(*keys).agg(
        F.sum("c").alias("count"), (F.sum(F.col("c") * F.col("value")) / F.sum("c")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    dev = counts.join(first.select(*keys, "mean", "count"), keys).groupBy(*keys).agg(
        F.sum(F.col("c") * (F.col("value") - F.col("mean")) ** 2).alias("_ss"), F.first("count").alias("_n"))
    std = F.when(F.col("_n") > 1, F.sqrt(F.col("_ss") / (F.col("_n") - 1)))
    return first.join(dev.select(*keys, std.alias("std")), keys).select(*keys, "count", "mean", "std", "min", "max")


def quantiles_from_counts(counts: DataFrame, keys: list[str], levels: dict[str, float],
                          value: str = "value", count: str = "c") -> DataFrame:
    """Exact linear-interpolation quantiles (position q·(n−1)) from a value-count table.

    Returns ``keys`` plus one column per entry of ``levels`` and ``n``. The
    running count is the range-partitioned ``running_sums``.
    """
    blocks = running_sums(counts.select(*keys, F.col(value).alias("_v"), F.col(count).alias("_c")),
                          keys, "_v", ["_c"]).select(
        *keys, "_v", "_c", F.col("cum__c").alias("_hi"), F.col("total__c").alias("_n"),
    ).withColumn("_lo", F.col("_hi") - F.col("_c"))
    aggs = [F.max("_n").alias("n")]
    for name, q in levels.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        i = F.floor(pos)
        j = F.ceil(pos)
        in_i = (F.col("_lo") <= i) & (i < F.col("_hi"))
        in_j = (F.col("_lo") <= j) & (j < F.col("_hi"))
        aggs += [
            F.max(F.when(in_i, F.col("_v"))).alias(f"_{name}_i"),
            F.max(F.when(in_j, F.col("_v"))).alias(f"_{name}_j"),
            F.max(pos - i).alias(f"_{name}_f"),
        ]
    out = blocks.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for name in levels:
        xi, xj, fr = F.col(f"_{name}_i"), F.col(f"_{name}_j"), F.col(f"_{name}_f")
        cols.append((xi + fr * (xj - xi)).alias(name))
    cols.append(F.col("n"))
    return out.select(*cols)


def grouped_quantiles(df: DataFrame, keys: list[str], value: str, levels: dict[str, float]) -> DataFrame:
    """Exact linear-interpolation quantiles (position q·(n−1)) of ``value`` per ``keys``.

    Nulls are skipped. Returns ``keys`` plus one column per entry of ``levels``
    and ``n`` (the non-null count). Groups with no values do not appear. Values
    are counted per distinct value map-side first.
    """
    counts = (
        df.select(*keys, F.col(value).alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    )
    return quantiles_from_counts(counts, keys, levels, "_v", "_c")


def long_values(df: DataFrame, columns: list[str], keys: list[str] | None = None,
                name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` of ``df`` into (keys..., name, value) rows of doubles."""
    keys = keys or []
    casted = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return casted.unpivot(keys, columns, name, value)


def exact_medians(df: DataFrame, columns: list[str], margin: float = 0.001) -> dict[str, float | None]:
    """The exact median of each column's non-null values, None without any.

    A sketch first gives bounds that enclose the median. Only the values between them, about
    ``2 * margin`` of all, are then counted and ordered; those below are just counted.
    """
    if not columns:
        return {}
    numbers = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)])
    xs = numbers.columns
    # The sketch's rank error is a fifth of the margin.
    levels, accuracy = F.array(F.lit(0.5 - margin), F.lit(0.5 + margin)), F.lit(int(5 / margin))
    bounds = numbers.agg(*[F.percentile_approx(x, levels, accuracy).alias(x) for x in xs]).first()
    known = [x for x in xs if bounds[x] is not None]
    if not known:
        return dict.fromkeys(columns)
    sizes = numbers.agg(*[F.count(x).alias(x) for x in known], *[F.count_if(F.col(x) < bounds[x][0]).alias(f"below_{x}") for x in known]).first()
    near = numbers.select(*[F.when(F.col(x).between(*bounds[x]), F.col(x)).alias(x) for x in known])
    ordered = running_sums(value_counts(near, known), ["column"], "value", ["c"])
    # Ranks from 0 of the one or two middle values, among the values near the median.
    middle = {x: [(sizes[x] - 1) // 2 - sizes[f"below_{x}"], sizes[x] // 2 - sizes[f"below_{x}"]] for x in known}
    ranks = F.create_map(*[e for x in known for e in (F.lit(x), F.array(*map(F.lit, middle[x])))])[F.col("column")]
    at = [F.max(F.when((F.col("cum_c") - F.col("c") <= ranks[k]) & (ranks[k] < F.col("cum_c")), F.col("value"))).alias(f"at_{k}") for k in (0, 1)]
    found = {r["column"]: r["at_0"] + 0.5 * (r["at_1"] - r["at_0"]) for r in ordered.groupBy("column").agg(*at).collect()}
    return {c: found.get(x) for c, x in zip(columns, xs)}


def global_positions(df: DataFrame, order_cols: list[str], position: str = "position") -> DataFrame:
    """1-based position of every row in the total order ``order_cols`` (which must be unique).

    Rows are range-partitioned and sorted; each partition is numbered locally and
    shifted by the row count of the partitions before it. Only one count per
    partition reaches a single task, never the rows themselves. The sorted rows
    are checkpointed so partition numbers stay fixed between the two uses.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.repartitionByRange(*[F.col(c).asc_nulls_last() for c in order_cols])
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_pid").orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(position, F.col("_offset") + F.row_number().over(local))
        .drop("_pid", "_offset")
    )


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _reg_inc_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1.0 - x)
    front = math.exp(lbeta)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_cdf(t: float, df: float) -> float:
    x = df / (df + t * t)
    tail = 0.5 * _reg_inc_beta(df / 2.0, 0.5, x)
    return 1.0 - tail if t > 0 else tail


def student_t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t distribution by bisection on its CDF."""
    if df <= 0:
        return float("nan")
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if student_t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def in_days(first_day: str | None, last_day: str | None) -> Column:
    """Whether ``date`` lies between two days, both included; a bound of None is open."""
    after = F.lit(True) if first_day is None else F.col("date") >= F.lit(first_day).cast("date")
    before = F.lit(True) if last_day is None else F.col("date") <= F.lit(last_day).cast("date")
    return after & before
