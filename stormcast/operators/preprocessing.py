"""Preprocessing fitted on train rows: imputation, one-hot categories and three scalers.

Each ``fit`` returns a model whose statistics are a DataFrame (or a handful of
numbers per column); ``transform`` joins them back. Statistics of stations and their
calendar days grow with the network. All are joined by station, so rows are shuffled
once and never sorted; whole-column statistics are literals.
"""

from __future__ import annotations

import json

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcast.functions.stats import exact_medians
from stormcast.operators.labeling import HALF_WINDOW, calendar_slot, shifted_baseline, station_calendars

SEASONAL_MEASURES = ["tmax", "tmin", "precip", "gust", "tmean", "rh_mean", "mslp_max", "mslp_min", "mslp_mean", "wind"]
STATIC_COLUMNS = ["altitude", "lat", "lon"]
CATEGORY_COLUMNS = ["climate_main", "climate_class"]


def save_settings(spark: SparkSession, settings, path: str) -> None:
    """Writes a small value as one line of JSON, where every machine can read it."""
    spark.createDataFrame([(json.dumps(settings),)], "value string").coalesce(1).write.text(path)


def load_settings(spark: SparkSession, path: str):
    return json.loads(spark.read.text(path).first()["value"])


class SeasonalScalerModel:
    def __init__(self, stats: DataFrame, columns: list[str]):
        self.stats = stats
        self.columns = columns

    def transform(self, df: DataFrame, suffix: str = "_z") -> DataFrame:
        names = [f"_{stat}_{c}" for c in self.columns for stat in ("mean", "std")]
        calendars = station_calendars(self.stats, names, "_seasons").hint("shuffle_hash")
        today = F.get("_seasons", calendar_slot(F.month("date"), F.dayofmonth("date")))
        z = {f"{c}{suffix}": (F.col(c) - today[f"_mean_{c}"]) / today[f"_std_{c}"] for c in self.columns}
        return df.join(calendars, "station_id", "left").withColumns(z).drop("_seasons")

    def save(self, path: str) -> None:
        self.stats.write.parquet(f"{path}/stats")
        save_settings(self.stats.sparkSession, self.columns, f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeasonalScalerModel":
        return cls(spark.read.parquet(f"{path}/stats"), load_settings(spark, f"{path}/settings"))


class SeasonalScaler:
    """Z-scores by (station, month, day) statistics pooled over ±half_window days of train rows."""

    def __init__(self, columns: list[str] = SEASONAL_MEASURES, half_window: int = HALF_WINDOW):
        self.columns = columns
        self.half_window = half_window

    def fit(self, train: DataFrame) -> SeasonalScalerModel:
        pooled = shifted_baseline(train, self.columns, baseline_year=9999, half_window=self.half_window)
        aggs = []
        for c in self.columns:
            sd = F.stddev_samp(F.col(c))
            aggs += [F.avg(F.col(c)).alias(f"_mean_{c}"),
                     F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd).alias(f"_std_{c}")]
        stats = pooled.groupBy("station_id", "month", "day").agg(*aggs).persist()
        return SeasonalScalerModel(stats, self.columns)


class MinMaxModel:
    def __init__(self, stats: DataFrame, columns: list[str], group: str | None, lo: float, hi: float):
        self.stats, self.columns, self.group, self.lo, self.hi = stats, columns, group, lo, hi

    def transform(self, df: DataFrame, suffix: str = "_scaled") -> DataFrame:
        if self.group:
            joined = df.join(self.stats.hint("shuffle_hash"), self.group, "left")
        else:
            # Whole-table statistics are one row of numbers, applied as literals.
            row = self.stats.first()
            joined = df.withColumns({k: F.lit(row[k]).cast("double") for k in self.stats.columns})
        out = {}
        for c in self.columns:
            rng = F.col(f"_max_{c}") - F.col(f"_min_{c}")
            rng = F.when(rng == 0, F.lit(1.0)).otherwise(rng)
            out[f"{c}{suffix}"] = F.lit(self.lo) + (F.col(c) - F.col(f"_min_{c}")) * (self.hi - self.lo) / rng
        return joined.withColumns(out).drop(*[f"_min_{c}" for c in self.columns], *[f"_max_{c}" for c in self.columns])

    def save(self, path: str) -> None:
        self.stats.write.parquet(f"{path}/stats")
        save_settings(self.stats.sparkSession, [self.columns, self.group, self.lo, self.hi], f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MinMaxModel":
        return cls(spark.read.parquet(f"{path}/stats"), *load_settings(spark, f"{path}/settings"))


class MinMaxScaler:
    """Per-group (or whole-table) min-max scaling to [lo, hi], without clipping; a zero range becomes 1."""

    def __init__(self, columns: list[str], group: str | None = "station_id", lo: float = -1.0, hi: float = 1.0):
        self.columns, self.group, self.lo, self.hi = columns, group, lo, hi

    def fit(self, train: DataFrame) -> MinMaxModel:
        aggs = [a for c in self.columns for a in (F.min(F.col(c)).alias(f"_min_{c}"), F.max(F.col(c)).alias(f"_max_{c}"))]
        stats = train.groupBy(self.group).agg(*aggs) if self.group else train.agg(*aggs)
        return MinMaxModel(stats, self.columns, self.group, self.lo, self.hi)


class MedianImputerModel:
    def __init__(self, medians: dict[str, float | None]):
        self.medians = medians

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(m).cast("double")) if m is not None else F.col(c)
                               for c, m in self.medians.items() if c in df.columns})

    def save(self, path: str) -> None:
        save_settings(SparkSession.active(), self.medians, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MedianImputerModel":
        return cls(load_settings(spark, path))


class MedianImputer:
    """Fills nulls with the exact median of the column's non-null train values."""

    def __init__(self, columns: list[str]):
        self.columns = columns

    def fit(self, train: DataFrame) -> MedianImputerModel:
        return MedianImputerModel(exact_medians(train, self.columns))


class OneHotModel:
    def __init__(self, categories: dict[str, list]):
        self.categories = categories

    def columns(self) -> list[str]:
        return [self.indicator_name(f, v) for f, vals in self.categories.items() for v in vals]

    @staticmethod
    def indicator_name(feature: str, value) -> str:
        return f"{feature}__{'null' if value is None else value}"

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for f, vals in self.categories.items():
            for v in vals:
                out[self.indicator_name(f, v)] = F.col(f).eqNullSafe(F.lit(v)).cast("tinyint")
        return df.withColumns(out)

    def long(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """One row per (row, feature, category) with its 0/1 indicator."""
        wide = self.transform(df)
        parts = []
        for f, vals in self.categories.items():
            for v in vals:
                parts.append(F.struct(F.lit(f).alias("feature"), F.lit(v).cast("string").alias("category"),
                                      F.col(self.indicator_name(f, v)).alias("indicator")))
        if not parts:
            return df.sparkSession.createDataFrame([], "station_id string, date date, feature string, category string, indicator tinyint")
        return wide.select(*keys, F.explode(F.array(*parts)).alias("e")).select(
            *keys, "e.feature", "e.category", "e.indicator")

    def save(self, path: str) -> None:
        save_settings(SparkSession.active(), self.categories, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OneHotModel":
        return cls(load_settings(spark, path))


class OneHotEncoder:
    """One indicator per category seen in train, sorted ascending; unseen values are all zeros."""

    def __init__(self, columns: list[str] = CATEGORY_COLUMNS):
        self.columns = columns

    def fit(self, train: DataFrame) -> OneHotModel:
        cats = {}
        for c in self.columns:
            # Distinct categories of a categorical column: bounded by its vocabulary.
            vals = [r[0] for r in train.select(c).distinct().collect()]
            cats[c] = sorted(vals, key=lambda v: (v is not None, v if v is not None else ""))
        return OneHotModel(cats)


class CategoryIndexModel:
    def __init__(self, indexer: StringIndexerModel):
        self.indexer = indexer

    def columns(self) -> list[str]:
        return self.indexer.getOutputCols()

    def transform(self, df: DataFrame) -> DataFrame:
        return self.indexer.transform(df)

    def save(self, path: str) -> None:
        self.indexer.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryIndexModel":
        return cls(StringIndexerModel.load(path))


class CategoryIndexer:
    """Numbers the categories seen in train, as tree models take them; nulls and unseen ones share one more number."""

    def __init__(self, columns: list[str] = CATEGORY_COLUMNS):
        self.columns = columns

    def fit(self, train: DataFrame) -> CategoryIndexModel:
        indexer = StringIndexer(inputCols=self.columns, outputCols=[f"{c}__index" for c in self.columns],
                                handleInvalid="keep", stringOrderType="alphabetAsc")
        return CategoryIndexModel(indexer.fit(train))
