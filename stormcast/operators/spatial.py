"""Climate class of each station from a class raster, and the network's geographic extent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Valid climate codes of the raster; anything else is no data (sea).
VALID_CODES = (1, 30)


def raster_frame(raster: DataFrame) -> dict:
    """Origin, cell size and shape of the raster (a fixed-size table, reduced to one row)."""
    r = raster.agg(
        F.max("north").alias("north"), F.min("west").alias("west"), F.max("cell_deg").alias("cell"),
        F.max("row").alias("max_row"), F.max("col").alias("max_col"),
    ).first()
    return r.asDict()


def station_cells(stations: DataFrame, frame: dict) -> DataFrame:
    """(station_id, row, col) of the raster cell holding each located station."""
    located = stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.select(
        "station_id",
        F.floor((F.lit(frame["north"]) - F.col("lat")) / frame["cell"]).cast("int").alias("row"),
        F.floor((F.col("lon") - F.lit(frame["west"])) / frame["cell"]).cast("int").alias("col"),
    )


def nearest_in_rows(valid: DataFrame, last_col: int) -> DataFrame:
    """``crow, ccol, near``: for every column of each raster row, the nearest cells with a class to the left and right."""
    cols = F.explode(F.sequence(F.lit(0), F.lit(last_col))).alias("col")
    cells = valid.select("row").distinct().select("row", cols).join(valid, ["row", "col"], "left")
    hit = F.when(F.col("code").isNotNull(), F.struct(F.col("col").alias("hit_col"), "code"))
    sides = [F.last(hit, ignorenulls=True).over(Window.partitionBy("row").orderBy(o)) for o in (F.asc("col"), F.desc("col"))]
    return cells.select(F.col("row").alias("crow"), F.col("col").alias("ccol"), F.array_compact(F.array(*sides)).alias("near"))


def climate_codes(stations: DataFrame, raster: DataFrame) -> DataFrame:
    """(station_id, climate_code): the code of the station's cell, or of the nearest valid cell.

    Distance is Euclidean in (row, col) units, ties going to the smaller (row, col).
    Each distinct cell without a class is compared with at most two cells of every raster
    row, the nearest to its left and right, however far away they lie.
    """
    frame = raster_frame(raster)
    valid = raster.filter(F.col("code").between(*VALID_CODES)).select("row", "col", "code")
    located = station_cells(stations, frame)
    cells = located.select("row", "col").distinct()
    pending = cells.join(valid, ["row", "col"], "left_anti")
    inside = F.greatest(F.lit(0), F.least(F.lit(frame["max_col"]), F.col("col")))
    pairs = pending.withColumn("ccol", inside).join(nearest_in_rows(valid, frame["max_col"]), "ccol")
    pairs = pairs.select("row", "col", "crow", F.inline("near"))
    d2 = F.pow(F.col("crow") - F.col("row"), 2) + F.pow(F.col("hit_col") - F.col("col"), 2)
    best = pairs.groupBy("row", "col").agg(F.min_by("code", F.struct(d2, "crow", "hit_col")).alias("code"))
    found = cells.join(valid, ["row", "col"]).unionByName(best)
    return located.join(found, ["row", "col"]).select("station_id", F.col("code").alias("climate_code"))


def climate_class(stations: DataFrame, raster: DataFrame, legend: DataFrame) -> DataFrame:
    """(station_id, climate_code, climate_class, climate_main) for every located station."""
    codes = climate_codes(stations, raster)
    located = stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("station_id")
    named = located.join(codes, "station_id", "left").join(
        F.broadcast(legend.select("code", "climate_class")), F.col("climate_code") == F.col("code"), "left")
    return named.select(
        "station_id", "climate_code", "climate_class",
        F.substring("climate_class", 1, 1).alias("climate_main"),
    )


def attach_climate(labelled: DataFrame, classes: DataFrame, legend: DataFrame) -> DataFrame:
    """Labelled rows with the station's climate class, main group and legend description."""
    described = classes.join(F.broadcast(legend.select(F.col("code").alias("climate_code"), "description")),
                             "climate_code", "left").select("station_id", "climate_class", "climate_main", "description")
    return labelled.join(described, "station_id", "left")


def network_extent(panel: DataFrame) -> DataFrame:
    """North-, south-, east- and westernmost stations with data, with the bounding box and its midpoint."""
    located = panel.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).groupBy("station_id").agg(
        F.first("lat").alias("lat"), F.first("lon").alias("lon"))
    def pick(order):
        return F.min_by(F.struct("station_id", "lat", "lon"), order)

    agg = located.agg(
        pick(F.struct(-F.col("lat"), F.col("station_id"))).alias("north"),
        pick(F.struct(F.col("lat"), F.col("station_id"))).alias("south"),
        pick(F.struct(-F.col("lon"), F.col("station_id"))).alias("east"),
        pick(F.struct(F.col("lon"), F.col("station_id"))).alias("west"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
    )
    long = agg.select(
        F.explode(F.array(*[F.struct(F.lit(e).alias("edge"), F.col(e).alias("s")) for e in ("north", "south", "east", "west")])).alias("e"),
        "min_lat", "max_lat", "min_lon", "max_lon",
    )
    return long.select(
        F.col("e.edge").alias("edge"), F.col("e.s.station_id").alias("station_id"),
        F.col("e.s.lat").alias("lat"), F.col("e.s.lon").alias("lon"),
        "min_lat", "max_lat", "min_lon", "max_lon",
        ((F.col("min_lat") + F.col("max_lat")) / 2).alias("mid_lat"),
        ((F.col("min_lon") + F.col("max_lon")) / 2).alias("mid_lon"),
    )
