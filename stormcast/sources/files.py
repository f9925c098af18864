"""Parquet and CSV sinks and scans at stage boundaries, and the feature and experiment stores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``column`` and read it back with its own schema.

    Each task sorts its own rows by the partition column and writes one file per
    value it holds, so no partition value is funnelled through one task; the
    scan keeps the column's type and prunes partitions.
    """
    df.sortWithinPartitions(column).write.partitionBy(column).parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def write_by_station(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` in buckets by ``station_id`` and read it back as a catalog table.

    Later steps per station, and joins by station, then start from the files without a
    shuffle. Rows that come partitioned by station fill one bucket per task, so a few
    open files serve in place of a sort by bucket.
    """
    spark, writers = df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    before, table = spark.conf.get(writers), f"by_station_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(writers, "8")
    try:
        df.write.bucketBy(buckets, "station_id").options(path=path, compression="zstd").saveAsTable(table, format="parquet")
    finally:
        spark.conf.set(writers, before)
    return spark.table(table)


def read_partitioned(spark, path: str, schema: T.StructType, values: list | None = None,
                     column: str | None = None) -> DataFrame:
    """Scan a partitioned table; ``values`` of ``column`` prune the partitions read."""
    df = spark.read.schema(schema).parquet(path)
    if values is not None and column:
        df = df.filter(F.col(column).isin(values))
    return df


def write_csv(df: DataFrame, path: str) -> None:
    df.write.option("header", True).option("escape", '"').option("encoding", "UTF-8").csv(path)


def read_csv(spark, path: str, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.schema(schema).option("header", True).option("escape", '"').option("encoding", "UTF-8").csv(path)
    return df.select(*(columns or schema.fieldNames()))


def csv_roundtrip(df: DataFrame, path: str, columns: list[str] | None = None) -> DataFrame:
    """Write ``df`` as CSV with a header and read it back with the same declared schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema, columns)


def feature_store(features: DataFrame, registry: DataFrame, path: str) -> DataFrame:
    """Save the feature table and its view registry, reload both, and count columns per view."""
    features.write.parquet(f"{path}/features")
    write_csv(registry, f"{path}/registry")
    spark = features.sparkSession
    reloaded = spark.read.parquet(f"{path}/features")
    reg = read_csv(spark, f"{path}/registry", registry.schema)
    if reloaded.dtypes != features.dtypes:
        raise RuntimeError("reloaded feature table changed its schema")
    return reg.groupBy("view").agg(F.count(F.lit(1)).alias("n_columns"))


def experiment_store(results: DataFrame, predictions: DataFrame, path: str) -> DataFrame:
    """Save results and test predictions partitioned by region and view; return the reloaded results."""
    results.write.partitionBy("region", "view").parquet(f"{path}/results")
    preds = predictions
    if "region" not in preds.columns:
        meta = results.select("variable", "horizon", "model_name", "region", "view").distinct()
        preds = preds.join(meta, ["variable", "horizon", "model_name"], "left")
    preds.write.partitionBy("region", "view").parquet(f"{path}/predictions")
    spark = results.sparkSession
    return spark.read.schema(results.schema).parquet(f"{path}/results").select(*results.columns)
