"""Raw daily records to the typed station-day panel.

The whole cleaning step is one projection over the deduplicated records plus a
join to the station dimension for coordinates: no user-defined function, no
per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormcast.functions import parse as P

# Decimal-comma measures: raw field -> panel column.
MEASURE_FIELDS = {
    "tmed": "tmean", "tmax": "tmax", "tmin": "tmin",
    "velmedia": "wind", "racha": "gust",
    "sol": "sunshine", "presMax": "pressure_max", "presMin": "pressure_min",
    "hrMedia": "rh_mean", "hrMax": "rh_max", "hrMin": "rh_min",
}
# Clock-time fields 'HH:MM': raw field -> (minute column, several-times flag column or None).
CLOCK_FIELDS = {
    "horatmax": ("tmax_minute", "tmax_multiple"),
    "horatmin": ("tmin_minute", "tmin_multiple"),
    "horaracha": ("gust_minute", None),
    "horaHrMax": ("rh_max_minute", "rh_max_multiple"),
    "horaHrMin": ("rh_min_minute", "rh_min_multiple"),
}
# Whole-hour fields 'HH'.
HOUR_FIELDS = {
    "horaPresMax": ("pressure_max_minute", "pressure_max_multiple"),
    "horaPresMin": ("pressure_min_minute", "pressure_min_multiple"),
}

PANEL_COLUMNS = [
    "station_id", "date", "name", "province",
    "tmean", "tmax", "tmin", "wind", "gust", "gust_dir",
    "rh_mean", "rh_max", "rh_min", "precip", "sunshine", "pressure_max", "pressure_min",
    "lon", "lat",
    "tmax_minute", "tmin_minute", "gust_minute", "rh_max_minute", "rh_min_minute",
    "pressure_max_minute", "pressure_min_minute",
    "tmax_multiple", "tmin_multiple", "gust_dir_multiple", "rh_max_multiple", "rh_min_multiple",
    "precip_trace", "precip_accumulated", "pressure_max_multiple", "pressure_min_multiple",
    "year", "month", "day", "doy", "altitude",
]
KEY = ["station_id", "date"]

# Columns that scoping and station selection leave out of the curated panels.
CURATION_DROPPED = [
    "precip_trace", "precip_accumulated",
    "pressure_max_minute", "pressure_min_minute", "pressure_max_multiple", "pressure_min_multiple",
    "rh_max", "rh_min", "rh_max_minute", "rh_min_minute", "rh_max_multiple", "rh_min_multiple",
    "gust_minute", "tmax_minute", "tmin_minute", "tmax_multiple", "tmin_multiple",
    "sunshine", "gust_dir", "gust_dir_multiple",
]


def _moment() -> Column:
    """One number for a station, its day and the time of landing."""
    return F.xxhash64("indicativo", "fecha", "landed_at").alias("moment")


def _contents(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c not in ("indicativo", "fecha", "landed_at")]


def differing_ties(raw: DataFrame) -> DataFrame:
    """``moment`` of deliveries that landed at the same time for one station-day, but differ. Normally there are none.

    Only two numbers per record are shuffled.
    """
    contents = raw.select(_moment(), F.xxhash64(*_contents(raw)).alias("contents"))
    return contents.groupBy("moment").agg(F.min("contents").alias("a"), F.max("contents").alias("b")).where("a != b").select("moment")


def latest_deliveries(raw: DataFrame, ties: DataFrame | None = None) -> DataFrame:
    """One raw record per (station, day): the delivery with the latest ``landed_at``.

    Deliveries tied on ``landed_at`` are broken deterministically by the greatest
    tuple of the remaining fields in delivery order, so a value beats a missing
    one. That tuple would keep every field in the shuffle. With ``ties``, the
    written result of :func:`differing_ties`, only those deliveries carry it, and
    fields that a job does not use are dropped at the scan.

    Records are partitioned by station, so that later steps per station, or per
    station and day, need no further shuffle. The number of partitions is fixed:
    merged by their compressed size, they would outgrow the memory of the sorts.
    """
    columns, contents, order = raw.columns, F.struct(*_contents(raw)), [F.desc("landed_at")]
    if ties is None:
        raw = raw.withColumn("_contents", contents)
        order.append(F.desc("_contents"))
    elif not ties.isEmpty():
        known = ties.select(F.col("moment").alias("_tie"))
        raw = raw.join(known, _moment() == F.col("_tie"), "left").withColumn("_contents", F.when(F.col("_tie").isNotNull(), contents))
        order.append(F.desc("_contents"))
    latest_first = Window.partitionBy("indicativo", "fecha").orderBy(*order)
    partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = raw.repartition(partitions, "indicativo").withColumn("_place", F.row_number().over(latest_first))
    return placed.where("_place = 1").select("indicativo", "fecha", "landed_at", *[c for c in columns if c not in ("indicativo", "fecha", "landed_at")])


def calendar_columns(date: Column) -> list[Column]:
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        F.dayofyear(date).alias("doy"),
    ]


def parsed_fields(raw: DataFrame) -> DataFrame:
    """Typed columns of each raw record, before the station join."""
    date = P.strict_date("fecha")
    cols: list[Column] = [
        F.col("indicativo").alias("station_id"),
        date.alias("date"),
        F.col("nombre").alias("name"),
        F.col("provincia").alias("province"),
    ]
    cols += [P.decimal_comma(src).alias(dst) for src, dst in MEASURE_FIELDS.items()]
    gust_dir, gust_dir_multiple = P.wind_direction("dir")
    precip, trace, accumulated = P.precipitation("prec")
    cols += [gust_dir.alias("gust_dir"), gust_dir_multiple.alias("gust_dir_multiple"),
             precip.alias("precip"), trace.alias("precip_trace"), accumulated.alias("precip_accumulated")]
    for src, (minute, multiple) in CLOCK_FIELDS.items():
        cols.append(P.clock_minutes(src).alias(minute))
        if multiple:
            cols.append(P.several_times(src).alias(multiple))
    for src, (minute, multiple) in HOUR_FIELDS.items():
        cols.append(P.hour_minutes(src).alias(minute))
        cols.append(P.several_times(src).alias(multiple))
    cols.append(P.strip_space("altitud").try_cast("int").alias("altitude"))
    cols.append(F.col("landed_at"))
    out = raw.select(*cols)
    return out.select("*", *calendar_columns(F.col("date")))


def clean_observations(raw: DataFrame, stations: DataFrame, ties: DataFrame | None = None) -> DataFrame:
    """The 40-column panel: latest deliveries parsed, with coordinates from ``stations``.

    ``stations`` is the typed dimension of :func:`stormcast.operators.stations.ingest_stations`
    (``station_id``, ``lat``, ``lon``). Its join is left, so unknown stations keep null
    coordinates. The dimension is small per station, and Spark's size-checked
    planner broadcasts it when it fits, falling back to a sort-merge join otherwise.
    ``ties`` is passed on to :func:`latest_deliveries`.
    """
    typed = parsed_fields(latest_deliveries(raw, ties))
    coords = stations.select("station_id", "lat", "lon")
    return typed.join(coords, "station_id", "left").select(*PANEL_COLUMNS)


def _int_type_for(lo, hi) -> str:
    if lo is None or hi is None:
        return "tinyint"
    for name, bound in (("tinyint", 2**7), ("smallint", 2**15), ("int", 2**31)):
        if -bound <= lo and hi < bound:
            return name
    return "bigint"


FLAG_SUFFIXES = ("_multiple", "_trace", "_accumulated")


def narrow_schema(panel: DataFrame) -> DataFrame:
    """(column, stored_type) for the narrowest storage of each panel column.

    Integer columns get the smallest integer type that holds their observed range
    (one aggregate pass over the table), doubles become float, 0/1 flags tinyint;
    strings and dates stay as they are.
    """
    spark = panel.sparkSession
    types = dict(panel.dtypes)
    ints = [c for c, t in panel.dtypes if t in ("int", "bigint", "smallint", "tinyint") and not c.endswith(FLAG_SUFFIXES)]
    stats = panel.agg(*[F.min(c).alias(f"lo_{c}") for c in ints], *[F.max(c).alias(f"hi_{c}") for c in ints]).collect()[0] if ints else None
    rows = []
    for c in panel.columns:
        t = types[c]
        if c in ints:
            stored = _int_type_for(stats[f"lo_{c}"], stats[f"hi_{c}"])
        elif c.endswith(FLAG_SUFFIXES):
            stored = "tinyint"
        elif t in ("double", "float"):
            stored = "float"
        else:
            stored = t
        rows.append((c, stored))
    return spark.createDataFrame(rows, "column string, stored_type string")


def narrow_types(panel: DataFrame, schema_rows: list[tuple[str, str]]) -> DataFrame:
    """Cast the panel to the stored types of :func:`narrow_schema`."""
    stored = dict(schema_rows)
    return panel.select(*[F.col(c).cast(stored.get(c, t)).alias(c) for c, t in panel.dtypes])
