"""Resumable, append-only loading of the clean panel.

Every run cleans the raw records it is given and appends only the station-days
the store does not hold yet (an anti join on the key). Stored rows are never
rewritten, so reruns add nothing and a run stopped part-way is completed by
the next one without duplicates.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stormcast.operators.cleaning import KEY, clean_observations


def read_store(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def incremental_append(spark: SparkSession, raw: DataFrame, stations: DataFrame, store: str) -> DataFrame:
    """Append the cleaned records whose (station_id, date) is not stored yet; return the stored panel."""
    cleaned = clean_observations(raw, stations)
    stored = read_store(spark, store, cleaned.schema)
    new = cleaned
    if stored is not None:
        new = cleaned.join(stored.select(*KEY), KEY, "left_anti")
    new.sortWithinPartitions("year").write.mode("append").partitionBy("year").parquet(store)
    return spark.read.schema(cleaned.schema).parquet(store).select(*cleaned.columns)
