"""The forecasting feature table and its view registry.

All features are window expressions over a single window specification, so
Spark plans one exchange by station and one sort, and leaves out whatever
columns a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcast.operators import series as S

KEYS = ["station_id", "date"]
CONTINUOUS = ["tmax", "tmin", "precip", "gust", "tmean", "rh_mean", "mslp_max", "mslp_min", "mslp_mean", "wind",
              "altitude", "lat", "lon"]
CATEGORICAL = ["climate_main", "climate_class"]
DISTANCES = [f"{v}_dist_to_ex" for v in S.TARGET_VARIABLES]
TIME = ["sin_doy", "cos_doy", "year"]
TODAY_FLAGS = [f"{v}_ex_today" for v in S.TARGET_VARIABLES]
LAGGED = [f"{c}_lag_{n}" for c in S.LAG_COLUMNS for n in S.LAGS]
ROLLED = [f"{c}_roll_{n}_{op}" for n in S.ROLL_WINDOWS for c in S.ROLL_COLUMNS for op in ("mean", "max")]
EWMAS = S.ewma_names()
DIFFS = [f"{c}_diff_{n}" for c in S.DIFF_COLUMNS for n in S.LAGS]
HISTORY = [name for v in S.TARGET_VARIABLES for name in (f"days_since_{v}_ex", f"extreme_{v}_lag_1")]
RAIN = ["days_since_prec"] + [f"precip_roll_{n}_sum" for n in S.ROLL_WINDOWS]
TARGETS = [f"target_{v}_{n}" for v in S.TARGET_VARIABLES for n in S.HORIZONS]

MINIMAL = CONTINUOUS + CATEGORICAL + DISTANCES + TIME + TODAY_FLAGS + KEYS
CURATED = MINIMAL[:-2] + LAGGED + ROLLED + EWMAS + DIFFS + HISTORY + RAIN + KEYS
VIEWS = {"minimal": MINIMAL, "curated": CURATED}


def view_registry(spark: SparkSession) -> DataFrame:
    """(view, column) rows of the two feature views."""
    rows = [(view, col) for view, cols in VIEWS.items() for col in cols]
    return spark.createDataFrame(rows, "view string, column string")


def build_feature_table(labelled: DataFrame) -> DataFrame:
    """Targets and features per station-day.

    ``labelled`` is the labelled panel with sea-level pressure and, when known,
    climate class columns. Windows run over each station's whole history, across
    splits; filter by split only afterwards.
    """
    base = labelled
    for c in CATEGORICAL:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("string"))
    base = base.withColumns(S.today_flag_columns())
    base = base.withColumn("split", S.split_of(F.col("year")))
    base = S.add_ewma(S.with_row_number(base))
    windowed = {}
    windowed.update(S.horizon_target_columns())
    windowed.update(S.distance_columns())
    windowed.update(S.cyclical_columns())
    windowed.update(S.lag_columns())
    windowed.update(S.rolling_columns())
    windowed.update(S.diff_columns())
    windowed.update(S.history_columns())
    windowed["days_since_prec"] = S.days_since_rain_column()
    keep = [c for c in KEYS + ["split"] + CONTINUOUS + CATEGORICAL + TIME[2:] + TODAY_FLAGS if c in base.columns]
    table = base.select(*keep, *EWMAS, *[col.alias(name) for name, col in windowed.items()])
    ordered = KEYS + ["split"] + TARGETS + [c for c in CURATED if c not in KEYS]
    return table.select(*ordered)


def feature_kinds(features: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows with each column's kind: key, categorical (strings) or numeric."""
    spark = features.sparkSession
    types = spark.createDataFrame(
        [(c, "key" if c in KEYS else ("categorical" if t == "string" else "numeric")) for c, t in features.dtypes],
        "column string, kind string",
    )
    return registry.join(types, "column", "left").select("view", "column", "kind")


def view_columns(view: str) -> list[str]:
    return list(VIEWS[view])


def experiment_frame(features: DataFrame, variable: str, horizon: int, view: str) -> DataFrame:
    """Rows kept by the split-edge purge for ``horizon``, with the view's columns, split and label."""
    kept = S.purge_split_edges(features, horizon)
    cols = view_columns(view)
    return kept.select(*cols, "split", F.col(f"target_{variable}_{horizon}").alias("label"))
