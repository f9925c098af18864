"""Declared schemas and readers for the landed input tables.

Raw daily records arrive with every measure as text, exactly as the station
network delivers them; they are read with a declared all-string schema so that
no type is ever inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw measure and time fields of a daily record, in delivery order.
RAW_TEXT_FIELDS = [
    "fecha", "indicativo", "nombre", "provincia", "altitud",
    "tmed", "tmax", "tmin", "horatmax", "horatmin",
    "velmedia", "racha", "dir", "horaracha",
    "hrMedia", "hrMax", "hrMin", "horaHrMax", "horaHrMin",
    "prec", "sol", "presMax", "presMin", "horaPresMax", "horaPresMin",
]

RAW_RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_FIELDS]
    + [
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("batch_file", T.StringType(), True),
    ]
)

INVENTORY_SCHEMA = T.StructType([
    T.StructField("indicativo", T.StringType(), True),
    T.StructField("nombre", T.StringType(), True),
    T.StructField("provincia", T.StringType(), True),
    T.StructField("indsinop", T.StringType(), True),
    T.StructField("latitud", T.StringType(), True),
    T.StructField("longitud", T.StringType(), True),
    T.StructField("altitud", T.IntegerType(), True),
])

GRID_SHARD_SCHEMA = T.StructType([
    T.StructField("shard", T.StringType(), True),
    T.StructField("valid_time", T.TimestampNTZType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("value", T.DoubleType(), True),
])

RASTER_SCHEMA = T.StructType([
    T.StructField("cell_id", T.LongType(), True),
    T.StructField("row", T.IntegerType(), True),
    T.StructField("col", T.IntegerType(), True),
    T.StructField("code", T.IntegerType(), True),
    T.StructField("north", T.DoubleType(), True),
    T.StructField("west", T.DoubleType(), True),
    T.StructField("cell_deg", T.DoubleType(), True),
])

LEGEND_SCHEMA = T.StructType([
    T.StructField("code", T.IntegerType(), True),
    T.StructField("climate_class", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
])

SCHEMAS = {
    "daily_records": RAW_RECORD_SCHEMA,
    "station_inventory": INVENTORY_SCHEMA,
    "grid_shards": GRID_SHARD_SCHEMA,
    "climate_raster": RASTER_SCHEMA,
    "climate_legend": LEGEND_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_json_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily records from the download API's batch files: one JSON array of records per file.

    All 25 fields are read as text, exactly as delivered; absent keys and JSON nulls are
    null, unknown keys are dropped. ``batch_file`` names the file a record came from.
    A file that is not valid JSON stops the job, so no delivery is lost unnoticed.
    """
    fields = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_TEXT_FIELDS])
    files = spark.read.schema(fields).option("multiLine", True).option("mode", "FAILFAST").json(folder)
    return files.select(*RAW_TEXT_FIELDS, F.col("_metadata.file_name").alias("batch_file"))


def ingest_json_batches(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Loads the JSON batch files in ``folder`` into the new Parquet table ``table`` and returns it."""
    read_json_batches(spark, folder).write.parquet(table)
    return spark.read.parquet(table)
