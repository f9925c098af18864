"""Station dimension: typed inventory with decimal coordinates and canonical provinces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcast.functions import parse as P


def station_coordinates(inventory: DataFrame) -> DataFrame:
    """(station_id, lat, lon) of each inventory row; malformed text gives null."""
    return inventory.select(
        F.col("indicativo").alias("station_id"),
        P.dms_degrees("latitud").alias("lat"),
        P.dms_degrees("longitud").alias("lon"),
    )


def ingest_stations(inventory: DataFrame) -> DataFrame:
    """The typed station dimension, one row per inventory row."""
    return inventory.select(
        F.col("indicativo").alias("station_id"),
        F.col("nombre").alias("name"),
        P.canonical_province("provincia").alias("province"),
        F.col("indsinop").alias("synop_id"),
        P.dms_degrees("latitud").alias("lat"),
        P.dms_degrees("longitud").alias("lon"),
        F.col("altitud").cast("int").alias("altitude"),
    )


def province_spellings(raw: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each distinct (station, raw province) of records and inventory with its canonical name."""
    def pairs(df: DataFrame, source: str) -> DataFrame:
        return (
            df.select(F.col("indicativo").alias("station_id"), F.col("provincia").alias("province_raw"))
            .distinct()
            .select(F.lit(source).alias("source"), "station_id", "province_raw")
        )

    both = pairs(raw, "records").unionByName(pairs(inventory, "inventory"))
    return both.withColumn("province", P.canonical_province("province_raw"))


def canonical_provinces(df: DataFrame, column: str = "province") -> DataFrame:
    """Replace alternative province spellings in ``column`` of any table."""
    return df.withColumn(column, P.canonical_province(column))
