"""Streaming ingest of landed raw records with latest-delivery-wins upserts.

Each micro-batch is cleaned and written, keyed by its batch id, to a log of
deliveries; a restarted query that replays a batch overwrites that batch's
folder, so replays neither duplicate nor lose rows. The current panel is the
latest delivery of every (station_id, date) across the log, which is also what
a compaction job would write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcast.operators.cleaning import PANEL_COLUMNS, latest_deliveries, parsed_fields
from stormcast.sources.tables import RAW_RECORD_SCHEMA


def _typed_batch(batch: DataFrame, stations: DataFrame) -> DataFrame:
    typed = parsed_fields(latest_deliveries(batch))
    return typed.join(stations.select("station_id", "lat", "lon"), "station_id", "left").select(*PANEL_COLUMNS, "landed_at")


def write_batch(batch: DataFrame, batch_id: int, stations: DataFrame, log_path: str) -> None:
    _typed_batch(batch, stations).write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")


def current_panel(spark: SparkSession, log_path: str) -> DataFrame:
    """The latest delivery of each station-day in the delivery log."""
    log = spark.read.parquet(log_path)
    cols = [c for c in PANEL_COLUMNS if c not in ("station_id", "date")]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("landed_at"))
    out = log.groupBy("station_id", "date").agg(latest.alias("r"))
    return out.select("station_id", "date", *[F.col(f"r.{c}").alias(c) for c in cols]).select(*PANEL_COLUMNS)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def start_stream(spark: SparkSession, source: str, stations: DataFrame, log_path: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True):
    """Start the streaming query over landed Parquet files under ``source``.

    ``source`` is a folder that receives landed files, or one landed file; a
    file is streamed from its folder with a name filter, since a file stream
    watches folders.
    """
    reader = spark.readStream.schema(RAW_RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not _is_directory(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader, source = reader.option("pathGlobFilter", name), folder
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(lambda df, i: write_batch(df, i, stations, log_path)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_stream(spark: SparkSession, source: str, stations: DataFrame, log_path: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Process every landed file available now, then return the current panel."""
    query = start_stream(spark, source, stations, log_path, checkpoint, files_per_batch)
    query.awaitTermination()
    return current_panel(spark, log_path)
