"""Compaction of the append-only log of delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def compacted(log: DataFrame) -> DataFrame:
    """The latest deliveries of each station-day, as landed; exact repeats once, differing ties all.

    One shuffle by station and day serves both the choice and the removal of repeats.
    """
    deliveries = Window.partitionBy("indicativo", "fecha").orderBy(F.desc_nulls_last("landed_at"))
    latest = log.withColumn("_place", F.rank().over(deliveries)).where("_place = 1").drop("_place")
    return latest.distinct()


def compact_log(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Replaces the log behind catalog table ``table`` by its compacted copy in the new ``folder``, and returns it.

    The table moves to the copy only once that is complete, so a job that stops midway
    leaves the log as it was. The old files stay for readers that still use them.
    """
    compacted(spark.table(table)).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    return spark.table(table)
