"""Composite analyses over the regional panel, the feature table and experiment results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcast.operators import grid as G
from stormcast.operators import labeling as L
from stormcast.operators import series as S
from stormcast.operators.models import MODEL_ORDER, build_model
from stormcast.operators.preprocessing import (CATEGORY_COLUMNS, SEASONAL_MEASURES, STATIC_COLUMNS, MedianImputer,
                                               MinMaxScaler, OneHotEncoder, SeasonalScaler)
from stormcast.plans.experiments import Prepared, Preprocessor
from stormcast.plans.features import CURATED, KEYS, experiment_frame

REPORT_EXPERIMENT = ("tmax", 3)


def imputation_load(spine: DataFrame, observed: DataFrame, measures=G.FILLED_MEASURES) -> DataFrame:
    """Per measure: null cells in observed rows plus missing spine days, as a count and % of the spine.

    One left join of the spine to the observed rows and one aggregate give every count.
    """
    obs = observed.select("station_id", "date", *measures).withColumn("_seen", F.lit(True))
    j = spine.join(obs, ["station_id", "date"], "left")
    totals = j.agg(F.count(F.lit(1)).alias("_spine"), F.count_if(F.col("_seen").isNull()).alias("_missing"),
                   *[F.count_if(F.col("_seen") & F.col(m).isNull()).alias(m) for m in measures])
    long = totals.unpivot(["_spine", "_missing"], list(measures), "measure", "null_cells")
    to_fill = F.col("null_cells") + F.col("_missing")
    return long.select("measure", F.col("null_cells").cast("bigint").alias("null_cells"),
                       to_fill.cast("bigint").alias("to_fill"), (100.0 * to_fill / F.col("_spine")).alias("pct"))


def threshold_shift(regional: DataFrame, observed: DataFrame, limit: float = 2.0) -> DataFrame:
    """Thresholds from the fused panel minus thresholds from observed values only, per calendar day."""
    filled = L.daily_thresholds(regional)
    raw = L.daily_thresholds(observed)
    v = L.EXTREME_VARIABLES
    a = filled.select(*L.THRESHOLD_KEY, *[F.col(f"{x}_threshold").alias(f"f_{x}") for x in v])
    b = raw.select(*L.THRESHOLD_KEY, *[F.col(f"{x}_threshold").alias(f"o_{x}") for x in v])
    j = a.join(b, L.THRESHOLD_KEY)
    diffs = {f"d_{x}": F.col(f"f_{x}") - F.col(f"o_{x}") for x in v}
    out = j.select(*L.THRESHOLD_KEY, *[c.alias(n) for n, c in diffs.items()])
    large = F.coalesce(F.abs(F.col("d_tmax")) > limit, F.lit(False)) | F.coalesce(F.abs(F.col("d_tmin")) > limit, F.lit(False))
    return out.withColumn("large_shift", large)


def persistence_baseline(features: DataFrame) -> DataFrame:
    """Scores of the persistence baseline for every (variable, horizon) and split.

    The split-edge purge for all horizons and all twelve labels come from one
    window pass and one explode, instead of twelve separate frames.
    """
    ahead = {n: F.lead("split", n).over(S.by_station()) for n in S.HORIZONS}
    keep = features.select("station_id", "date", "split",
                           *[F.col(f"{v}_ex_today") for v in S.TARGET_VARIABLES],
                           *[F.col(f"target_{v}_{n}") for v in S.TARGET_VARIABLES for n in S.HORIZONS],
                           *[(c == F.col("split")).alias(f"_keep_{n}") for n, c in ahead.items()])
    exps = F.array(*[F.struct(F.lit(v).alias("variable"), F.lit(n).alias("horizon"),
                              F.col(f"target_{v}_{n}").alias("label"), F.col(f"{v}_ex_today").alias("flag"),
                              F.col(f"_keep_{n}").alias("kept"))
                     for v in S.TARGET_VARIABLES for n in S.HORIZONS])
    long = keep.select("station_id", "date", "split", F.explode(exps).alias("e")).select(
        "e.variable", "e.horizon", "station_id", "date", "split", "e.label", "e.flag", "e.kept").filter("kept")
    rates = long.filter(F.col("split") == "train").groupBy("variable", "horizon", "flag").agg(
        F.avg(F.col("label").cast("double")).alias("score"))
    # At most two rates per experiment: a bounded broadcast.
    return long.join(F.broadcast(rates), ["variable", "horizon", "flag"], "left").select(
        "variable", "horizon", "station_id", "date", "split", F.col("label").cast("tinyint").alias("label"), "score")


def _train(features: DataFrame) -> DataFrame:
    return features.filter(F.col("split") == "train")


def seasonal_scaler(features: DataFrame) -> DataFrame:
    model = SeasonalScaler().fit(_train(features))
    out = model.transform(features.select("station_id", "date", *SEASONAL_MEASURES))
    return out.select("station_id", "date", *[f"{c}_z" for c in SEASONAL_MEASURES])


def _other_numeric(features: DataFrame) -> list[str]:
    types = dict(features.dtypes)
    return [c for c in CURATED if c not in KEYS and c not in CATEGORY_COLUMNS and c not in SEASONAL_MEASURES
            and c not in STATIC_COLUMNS and types.get(c) != "string"]


def grouped_minmax(features: DataFrame) -> DataFrame:
    cols = _other_numeric(features)
    model = MinMaxScaler(cols, group="station_id").fit(_train(features))
    out = model.transform(features.select("station_id", "date", *cols))
    return out.select("station_id", "date", *[F.struct(F.lit(c).alias("column"), F.col(f"{c}_scaled").cast("double")
                                                       .alias("scaled")).alias(c) for c in cols]) \
        .unpivot(["station_id", "date"], cols, "_c", "s").select("station_id", "date", "s.column", "s.scaled")


def static_minmax(features: DataFrame) -> DataFrame:
    model = MinMaxScaler(STATIC_COLUMNS, group=None).fit(_train(features))
    out = model.transform(features.select("station_id", "date", *STATIC_COLUMNS))
    return out.select("station_id", "date", *[f"{c}_scaled" for c in STATIC_COLUMNS])


def median_impute(features: DataFrame) -> DataFrame:
    types = dict(features.dtypes)
    cols = [c for c in CURATED if c not in KEYS and types.get(c) not in ("string", None)]
    model = MedianImputer(cols).fit(_train(features))
    out = model.transform(features.select("station_id", "date", *[F.col(c).cast("double") for c in cols]))
    return out.unpivot(["station_id", "date"], cols, "column", "value")


def one_hot(features: DataFrame) -> DataFrame:
    model = OneHotEncoder(CATEGORY_COLUMNS).fit(_train(features))
    return model.long(features.select("station_id", "date", *CATEGORY_COLUMNS), ["station_id", "date"])


def preprocessed_rows(features: DataFrame, family: str = "LogReg") -> DataFrame:
    """One experiment's rows as a model family's fit sees them: split, label and inputs, without the keys."""
    v, n = REPORT_EXPERIMENT
    frame = experiment_frame(features, v, n, "curated")
    prep = Preprocessor(family, CURATED).fit(frame.filter(F.col("split") == "train"))
    return prep.transform(frame).select("split", "label", *prep.features)


def model_scores(features: DataFrame, model_name: str, params: dict,
                 variable: str = REPORT_EXPERIMENT[0], horizon: int = REPORT_EXPERIMENT[1],
                 view: str = "curated") -> DataFrame:
    """Scores of one model family with given parameters on every split of one experiment."""
    prepared = Prepared(features, view, horizon, model_name)
    train = prepared.split(variable, "train")
    model = build_model(model_name, prepared.prep.features, params, f"{variable}_ex_today").fit(train)
    return model.score(prepared.split(variable, "train", "val", "test")).select("station_id", "date", "split", "score")


def model_leaderboard(results: DataFrame, metric: str = "test_average_precision") -> DataFrame:
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model_name"))
    w = Window.partitionBy("variable", "horizon").orderBy(F.desc_nulls_last(metric), order)
    best = results.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).withColumn("role", F.lit("best"))
    base = results.filter(F.col("model_name") == "Baseline").withColumn("role", F.lit("baseline"))
    var_order = F.array_position(F.array(*[F.lit(v) for v in S.TARGET_VARIABLES]), F.col("variable"))
    out = best.drop("_r").unionByName(base)
    return out.select("variable", "horizon", "role", "model_name", F.col(metric).alias("metric"),
                      *[c for c in results.columns if c not in ("variable", "horizon", "model_name", metric)]) \
        .orderBy(var_order, "horizon", "role")


def view_delta(curated: DataFrame, minimal: DataFrame) -> DataFrame:
    mets = ["average_precision", "roc_auc", "precision", "recall", "f1"]
    short = {"average_precision": "ap", "roc_auc": "roc_auc", "precision": "precision", "recall": "recall", "f1": "f1"}

    def best(df, tag):
        lb = model_leaderboard(df).filter(F.col("role") == "best")
        return lb.select("variable", "horizon", F.col("model_name").alias(f"model_{tag}"),
                         *[F.col("metric" if m == "average_precision" else f"test_{m}").alias(f"{tag}_{m}") for m in mets])

    j = best(curated, "curated").join(best(minimal, "minimal"), ["variable", "horizon"], "full")
    return j.select("variable", "horizon", "model_curated", "model_minimal",
                    *[(F.col(f"curated_{m}") - F.col(f"minimal_{m}")).alias(f"d_{short[m]}") for m in mets])


def model_score_range(results: list[DataFrame]) -> DataFrame:
    allr = results[0]
    for r in results[1:]:
        allr = allr.unionByName(r)
    return allr.groupBy("variable", "horizon", "model_name").agg(
        F.avg("test_average_precision").alias("mean_ap"), F.min("test_average_precision").alias("min_ap"),
        F.max("test_average_precision").alias("max_ap"), F.count_distinct("view").alias("n_views"))
