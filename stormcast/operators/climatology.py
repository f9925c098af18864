"""Climatologies, trends, persistence of extremes and autocorrelation, per optional group.

A group column (for example province or climate main group) is optional; with
none, every row belongs to the group 'global'.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormcast.functions.stats import in_days, student_t_quantile
from stormcast.operators.labeling import exceeds
from stormcast.operators.series import by_station, TARGET_VARIABLES, HORIZONS, extreme_episodes, split_of

Z95 = 1.959964
MAX_LAG = 31


def with_group(df: DataFrame, group_col: str | None = None, groups: list[str] | None = None) -> DataFrame:
    grp = F.lit("global") if group_col is None else F.col(group_col).cast("string")
    out = df.withColumn("grp", grp)
    if groups is not None:
        out = out.filter(F.col("grp").isin(groups))
    return out


def climatology(labelled: DataFrame, measure: str, group_col: str | None = None,
                groups: list[str] | None = None) -> DataFrame:
    """Per (group, day of year): station p05, p50, p95 averaged over stations, with a group rank."""
    g = with_group(labelled, group_col, groups)
    per_station = g.groupBy("grp", "station_id", "doy").agg(
        F.percentile(F.col(measure), F.lit(0.05)).alias("p05"),
        F.percentile(F.col(measure), F.lit(0.5)).alias("p50"),
        F.percentile(F.col(measure), F.lit(0.95)).alias("p95"),
    )
    per_group = per_station.groupBy("grp", "doy").agg(
        F.avg("p05").alias("p05"), F.avg("p50").alias("p50"), F.avg("p95").alias("p95"),
        F.count("p50").alias("n_stations"),
    )
    order = per_group.groupBy("grp").agg(F.avg("p50").alias("_m"))
    # One row per group: ranking the groups is a tiny, bounded sort.
    ranked = order.withColumn("grp_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("_m"))).cast("int"))
    return per_group.join(F.broadcast(ranked.select("grp", "grp_rank")), "grp")


def seasonal_amplitude(clim: DataFrame) -> DataFrame:
    return clim.groupBy("grp").agg((F.max("p50") - F.min("p50")).alias("amplitude")).orderBy(F.desc("amplitude"))


def annual_means(labelled: DataFrame, measure: str, group_col: str | None = None,
                 groups: list[str] | None = None) -> DataFrame:
    g = with_group(labelled, group_col, groups)
    per_station = g.groupBy("grp", "station_id", "year").agg(F.avg(F.col(measure)).alias("_m"))
    return per_station.groupBy("grp", "year").agg(F.avg("_m").alias("annual_mean")).filter(F.col("annual_mean").isNotNull())


def annual_trend(labelled: DataFrame, measure: str, group_col: str | None = None,
                 groups: list[str] | None = None, level: float = 0.95) -> DataFrame:
    """Yearly group means with an ordinary least-squares line and its confidence band."""
    means = annual_means(labelled, measure, group_col, groups)
    fits = means.groupBy("grp").agg(
        F.regr_slope("annual_mean", "year").alias("slope"),
        F.regr_intercept("annual_mean", "year").alias("intercept"),
        F.regr_count("annual_mean", "year").alias("_k"),
        F.regr_sxx("annual_mean", "year").alias("_sxx"),
        F.regr_syy("annual_mean", "year").alias("_syy"),
        F.regr_avgx("annual_mean", "year").alias("_xbar"),
    )
    t_quantile = F.pandas_udf(
        lambda k: k.map(lambda v: student_t_quantile(0.5 + level / 2.0, float(v) - 2.0) if v >= 3 else float("nan")),
        T.DoubleType(),
    )
    fits = fits.withColumn("_t", t_quantile(F.col("_k").cast("double")))
    sse = F.greatest(F.col("_syy") - F.col("slope") * F.col("slope") * F.col("_sxx"), F.lit(0.0))
    fits = fits.withColumn("_s", F.when(F.col("_k") >= 3, F.sqrt(sse / (F.col("_k") - 2))))
    joined = means.join(fits, "grp")
    fit = F.col("intercept") + F.col("slope") * F.col("year")
    half = F.col("_t") * F.col("_s") * F.sqrt(1.0 / F.col("_k") + (F.col("year") - F.col("_xbar")) ** 2 / F.col("_sxx"))
    half = F.when(F.col("_k") >= 3, half)
    return joined.select("grp", F.col("year").cast("int").alias("year"), "annual_mean", "slope", "intercept",
                         fit.alias("fit"), (fit - half).alias("band_lo"), (fit + half).alias("band_hi"))


def lowess_fit(x: np.ndarray, y: np.ndarray, frac: float = 2.0 / 3.0, iterations: int = 3) -> np.ndarray:
    """Locally weighted linear regression with tricube weights and bisquare robustness passes."""
    n = len(x)
    if n == 0:
        return np.array([])
    if n == 1:
        return y.astype(float).copy()
    k = min(n, int(math.ceil(frac * n)))
    robust = np.ones(n)
    fitted = np.zeros(n)
    for it in range(iterations + 1):
        for i in range(n):
            d = np.abs(x - x[i])
            h = np.sort(d)[k - 1]
            if h <= 0:
                w = (d <= 0).astype(float)
            else:
                u = np.clip(d / h, 0.0, 1.0)
                w = (1 - u ** 3) ** 3
            w = w * robust
            sw = w.sum()
            if sw <= 0:
                fitted[i] = y[i]
                continue
            xm = (w * x).sum() / sw
            ym = (w * y).sum() / sw
            sxx = (w * (x - xm) ** 2).sum()
            if sxx <= 1e-12 * max(1.0, (w * x * x).sum()):
                fitted[i] = ym
            else:
                b = (w * (x - xm) * (y - ym)).sum() / sxx
                fitted[i] = ym + b * (x[i] - xm)
        if it == iterations:
            break
        resid = y - fitted
        s = np.median(np.abs(resid))
        if s <= 0:
            break
        u = np.clip(resid / (6.0 * s), -1.0, 1.0)
        robust = (1 - u ** 2) ** 2
    return fitted


def lowess_trend(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """LOWESS smooth of each group's (x, y) points; each curve is one small pandas group."""
    pts = points.select(F.col("grp").cast("string").alias("grp"), F.col(x).cast("double").alias("x"),
                        F.col(y).cast("double").alias("y")).filter(F.col("y").isNotNull())

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x").reset_index(drop=True)
        pdf["smooth"] = lowess_fit(pdf["x"].to_numpy(), pdf["y"].to_numpy())
        return pdf

    return pts.groupBy("grp").applyInPandas(smooth, "grp string, x double, y double, smooth double")


def extreme_persistence(labelled: DataFrame, group_col: str | None = None, groups: list[str] | None = None,
                        variables: list[str] = TARGET_VARIABLES) -> DataFrame:
    """P(extreme next row), the same given one today, their ratio, and mean episode length."""
    g = with_group(labelled, group_col, groups)
    nxt = g.select("grp", "station_id", "date", *[
        F.struct(F.coalesce(F.col(f"extreme_{v}"), F.lit(False)).alias("today"),
                 F.lead(F.col(f"extreme_{v}"), 1).over(by_station()).alias("next")).alias(v) for v in variables])
    long = nxt.unpivot(["grp", "station_id", "date"], variables, "variable", "s").select(
        "grp", "variable", F.col("s.today").alias("today"), F.col("s.next").alias("next")
    ).filter(F.col("next").isNotNull())
    probs = long.groupBy("grp", "variable").agg(
        F.avg(F.col("next").cast("double")).alias("p_next"),
        F.avg(F.when(F.col("today"), F.col("next").cast("double"))).alias("p_next_given"),
    )
    ep = extreme_episodes(g, variables, carried=("grp",)).groupBy("grp", "variable").agg(F.avg("length").alias("_mean_ep"))
    out = probs.join(ep, ["grp", "variable"], "left")
    return out.select(
        "grp", "variable", "p_next", "p_next_given",
        F.when(F.col("p_next") > 0, F.col("p_next_given") / F.col("p_next")).alias("lift"),
        F.coalesce(F.col("_mean_ep"), F.lit(0.0)).alias("mean_episode"),
    )


def target_prevalence(strict: DataFrame, group_col: str | None = None, groups: list[str] | None = None,
                      variables=TARGET_VARIABLES, horizons=HORIZONS) -> DataFrame:
    g = with_group(strict, group_col, groups)
    cols = [f"target_{v}_{n}" for v in variables for n in horizons]
    long = g.select("grp", *[F.struct(F.lit(v).alias("variable"), F.lit(n).alias("horizon"),
                                      F.col(f"target_{v}_{n}").cast("double").alias("t")).alias(f"target_{v}_{n}")
                             for v in variables for n in horizons]).unpivot(["grp"], cols, "_name", "s")
    return long.groupBy("grp", F.col("s.variable").alias("variable"), F.col("s.horizon").alias("horizon")).agg(
        F.avg("s.t").alias("prevalence"), F.count("s.t").alias("n"))


def series_vs_threshold(labelled: DataFrame, measure: str, first_day: str | None = None, last_day: str | None = None,
                        splits: tuple[str, ...] = ("train", "val"), group_col: str | None = None,
                        groups: list[str] | None = None) -> DataFrame:
    g = with_group(labelled, group_col, groups)
    in_range = g.filter(in_days(first_day, last_day)
                        & split_of(F.col("year")).isin(list(splits)))
    return in_range.groupBy("grp", "date").agg(
        F.avg(F.col(measure)).alias("mean_value"), F.avg(F.col(f"{measure}_threshold")).alias("mean_threshold"))


def exceedance_rate(labelled: DataFrame, measure: str, first_day: str | None = None, last_day: str | None = None,
                    group_col: str | None = None, groups: list[str] | None = None) -> DataFrame:
    g = with_group(labelled, group_col, groups)
    train = g.filter(in_days(first_day, last_day)
                     & (split_of(F.col("year")) == "train"))
    beyond = F.coalesce(exceeds(F.col(measure), F.col(f"{measure}_threshold"), measure), F.lit(False)).cast("double")
    return train.groupBy("grp").agg(F.avg(beyond).alias("rate"), F.count(F.lit(1)).alias("n_rows"))


def lag_products(series: DataFrame, value: str = "value", max_lag: int = MAX_LAG) -> DataFrame:
    """Per station: n, and Σ(x_t − m)(x_{t+k} − m) for k = 0..max_lag over rows in date order.

    A constant series differs from its mean by 0 exactly, not by rounding error.
    """
    w_all = Window.partitionBy("station_id")
    constant = F.min(value).over(w_all) == F.max(value).over(w_all)
    centred = series.withColumn("_d", F.when(constant, F.lit(0.0)).otherwise(F.col(value) - F.avg(value).over(w_all)))
    prods = [F.col("_d") * F.lead("_d", k).over(by_station()) for k in range(max_lag + 1)]
    rows = centred.select("station_id", "grp", *[p.alias(f"_p{k}") for k, p in enumerate(prods)])
    return rows.groupBy("station_id", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(f"_p{k}") for k in range(max_lag + 1)]).alias("s"))


def autocorrelation(series: DataFrame, group_col: str | None = None, groups: list[str] | None = None,
                    max_lag: int = MAX_LAG) -> DataFrame:
    """Mean per-station autocorrelation to ``max_lag`` with 95% half-widths."""
    g = with_group(series, group_col, groups) if "grp" not in series.columns else series
    sums = lag_products(g, max_lag=max_lag)
    lags = sums.select("station_id", "grp", "n", F.posexplode("s").alias("lag", "s_k"))
    s0 = F.first(F.when(F.col("lag") == 0, F.col("s_k")), ignorenulls=True).over(Window.partitionBy("station_id"))
    r = lags.withColumn("_s0", s0).select(
        "station_id", "grp", "n", "lag",
        F.when((F.col("_s0") > 0) & (F.col("lag") < F.col("n")), F.coalesce(F.col("s_k"), F.lit(0.0)) / F.col("_s0")).alias("r"))
    before = Window.partitionBy("station_id").orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.sum(F.when(F.col("lag") > 0, F.col("r") * F.col("r")).otherwise(F.lit(0.0))).over(before)
    r = r.withColumn("half_width", F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(
        Z95 * F.sqrt((1 + 2 * F.coalesce(sq, F.lit(0.0))) / F.col("n"))))
    r = r.withColumn("half_width", F.when(F.col("r").isNotNull(), F.col("half_width")))
    return r.groupBy("grp", F.col("lag").cast("int").alias("lag")).agg(
        F.avg("r").alias("acf"), F.avg("half_width").alias("half_width"), F.count("r").alias("n_stations"))


def durbin_levinson(gamma: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocovariances γ_0..γ_K (1 at lag 0)."""
    K = len(gamma) - 1
    out = np.full(K + 1, np.nan)
    if gamma[0] <= 0 or not np.isfinite(gamma[0]):
        return out
    out[0] = 1.0
    phi = np.zeros(K + 1)
    v = gamma[0]
    for k in range(1, K + 1):
        if v <= 0:
            break
        acc = gamma[k] - sum(phi[j] * gamma[k - j] for j in range(1, k))
        a = acc / v
        new = phi.copy()
        new[k] = a
        for j in range(1, k):
            new[j] = phi[j] - a * phi[k - j]
        phi = new
        v = v * (1 - a * a)
        out[k] = a
    return out


def partial_autocorrelation(series: DataFrame, group_col: str | None = None, groups: list[str] | None = None,
                            max_lag: int = MAX_LAG) -> DataFrame:
    """Mean per-station Yule–Walker partial autocorrelation with half-width z/sqrt(n)."""
    g = with_group(series, group_col, groups) if "grp" not in series.columns else series
    sums = lag_products(g, max_lag=max_lag)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def pacf(s: pd.Series, n: pd.Series) -> pd.Series:
        out = []
        for arr, count in zip(s, n):
            gam = np.array([np.nan if v is None else v for v in arr], dtype=float) / float(count)
            valid = min(max_lag, int(count) - 1)
            gam = np.where(np.isnan(gam), 0.0, gam)
            res = durbin_levinson(gam)
            res[valid + 1:] = np.nan
            out.append([None if not np.isfinite(v) else float(v) for v in res])
        return pd.Series(out)

    per = sums.select("station_id", "grp", "n", F.posexplode(pacf(F.col("s"), F.col("n"))).alias("lag", "pacf"))
    per = per.withColumn("half_width", F.when(F.col("pacf").isNotNull(), Z95 / F.sqrt(F.col("n"))))
    return per.groupBy("grp", F.col("lag").cast("int").alias("lag")).agg(
        F.avg("pacf").alias("pacf"), F.avg("half_width").alias("half_width"), F.count("pacf").alias("n_stations"))


def temperature_waves(panel: DataFrame, first_year: int = 1971, last_year: int = 2000) -> DataFrame:
    """Runs of days on which at least a tenth of the stations pass their own seasonal limit.

    A station's heat limit is the p95 of its July and August tmax in the baseline
    years, its cold limit the p05 of its January and February tmin. A wave's peak is
    the highest tmax, or lowest tmin, among the stations beyond their limit.
    """
    base = panel.where(F.col("year").between(first_year, last_year))
    limits = base.groupBy("station_id").agg(
        F.percentile(F.when(F.col("month").isin(7, 8), F.col("tmax")), F.lit(0.95)).alias("heat"),
        F.percentile(F.when(F.col("month").isin(1, 2), F.col("tmin")), F.lit(0.05)).alias("cold"))
    beyond = panel.join(limits, "station_id").select("station_id", "date", F.explode(F.array(
        F.struct(F.lit("heat").alias("kind"), F.when(F.col("tmax") > F.col("heat"), F.col("tmax")).alias("value")),
        F.struct(F.lit("cold").alias("kind"), F.when(F.col("tmin") < F.col("cold"), F.col("tmin")).alias("value")),
    )).alias("e")).select("station_id", "date", "e.*").where("value is not null and date is not null")
    network = limits.agg(F.count("heat").alias("heat"), F.count("cold").alias("cold")).unpivot(
        [], ["heat", "cold"], "kind", "n_network")
    days = beyond.groupBy("kind", "date").agg(F.count_distinct("station_id").alias("n")).join(F.broadcast(network), "kind")
    # One row per calendar day and kind at most, however large the network.
    by_day = Window.partitionBy("kind").orderBy("date")
    days = days.where("10 * n >= n_network").select("kind", "date", F.date_sub("date", F.row_number().over(by_day)).alias("run"))
    waves = beyond.join(days, ["kind", "date"]).groupBy("kind", "run")
    return waves.agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count_distinct("station_id").alias("n_stations"), F.max("value").alias("highest"), F.min("value").alias("lowest"),
    ).select("kind", "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("length"), "n_stations",
             F.when(F.col("kind") == "heat", F.col("highest")).otherwise(F.col("lowest")).alias("peak"))
