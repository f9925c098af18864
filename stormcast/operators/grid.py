"""Gridded reanalysis: combining shards, nearest-point lookup at stations and gap filling.

The nearest lookup never pairs stations with grid cells. Each axis (latitude,
longitude, day) of each variable is snapped on its own: station coordinates and
axis values are sorted together per variable, and the nearest axis value below
and above every coordinate is read with a running ``last(ignorenulls)``. Only
then is the grid joined, on equality of the snapped coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormcast.functions import physics as PH
from stormcast.functions.parse import nan_to_null
from stormcast.operators.cleaning import calendar_columns

DAILY_SHARD = "_daily_"
U_WIND = "10m_u_component_of_wind"
V_WIND = "10m_v_component_of_wind"
DEWPOINT = "2m_dewpoint_temperature"
TEMPERATURE = "2m_temperature"
# Grid variables renamed to station measures.
RENAMED = {
    "surface_pressure": "mslp_mean",
    "maximum_surface_pressure": "mslp_max",
    "minimum_surface_pressure": "mslp_min",
    "2m_temperature": "tmean",
    "maximum_2m_temperature": "tmax",
    "minimum_2m_temperature": "tmin",
    "total_precipitation": "precip",
    "10m_wind_gust": "gust",
}
GRID_VARIABLES = [U_WIND, V_WIND, TEMPERATURE, DEWPOINT, "surface_pressure", "maximum_2m_temperature",
                  "10m_wind_gust", "maximum_surface_pressure", "minimum_2m_temperature",
                  "minimum_surface_pressure", "total_precipitation"]
# Station measures the grid supplies, in output order.
GRID_MEASURES = ["mslp_mean", "mslp_max", "mslp_min", "tmean", "tmax", "tmin", "precip", "gust", "wind", "rh_mean"]
FILLED_MEASURES = ["mslp_mean", "mslp_max", "mslp_min", "tmean", "tmax", "tmin", "precip", "wind", "gust", "rh_mean"]


def combine_grid_shards(shards: DataFrame) -> DataFrame:
    """One row per (variable, date, lat, lon) from the daily shard files.

    Files without ``_daily_`` in their name are ignored. Repeated downloads of
    a shard collapse to one row; copies of a key that disagree stop the job.
    """
    daily = shards.filter(F.col("shard").contains(DAILY_SHARD))
    variable = F.regexp_replace(F.substring_index(F.col("shard"), DAILY_SHARD, -1), r"\.nc$", "")
    rows = daily.select(
        variable.alias("variable"),
        F.to_date("valid_time").alias("date"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        nan_to_null("value").alias("value"),
    )
    grouped = rows.groupBy("variable", "date", "lat", "lon").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi"),
        F.count("value").alias("_known"), F.count(F.lit(1)).alias("_copies"),
    )
    conflict = (F.col("_lo") != F.col("_hi")) | ((F.col("_known") > 0) & (F.col("_known") < F.col("_copies")))
    value = F.when(conflict, F.raise_error(F.concat(
        F.lit("grid copies disagree for "), F.col("variable"), F.lit(" on "), F.col("date").cast("string"))
    ).cast("double")).otherwise(F.col("_hi"))
    return grouped.select("variable", "date", "lat", "lon", value.alias("value"))


def grid_measures_from(wide: DataFrame) -> list[Column]:
    """Measure expressions over a frame holding one column per grid variable."""
    cols = [F.col(f"`{src}`").alias(dst) for src, dst in RENAMED.items()]
    cols.append(F.hypot(F.col(f"`{U_WIND}`"), F.col(f"`{V_WIND}`")).alias("wind"))
    rh = PH.relative_humidity(PH.from_kelvin(F.col(f"`{DEWPOINT}`")), PH.from_kelvin(F.col(f"`{TEMPERATURE}`")))
    cols.append(rh.alias("rh_mean"))
    return cols


def widen(long: DataFrame, keys: list[str]) -> DataFrame:
    """One column per grid variable, from (keys..., variable, value) rows with unique keys."""
    return long.groupBy(*keys).pivot("variable", GRID_VARIABLES).agg(F.max("value"))


def grid_measures(grid: DataFrame) -> DataFrame:
    """Ten station measures per grid point and day, in grid units."""
    wide = widen(grid, ["date", "lat", "lon"])
    return wide.select("date", "lat", "lon", *[c for c in grid_measures_from(wide)])


def snap(points: DataFrame, axis: DataFrame, group: list[str], coord: str) -> DataFrame:
    """Nearest axis value of each point coordinate, per group, as ``grid_<coord>``.

    ``points`` and ``axis`` both carry ``group`` columns and a numeric ``coord``.
    Ties go to the larger axis value; points beyond the axis snap to its edge.
    """
    p = points.select(*group, F.col(coord).cast("double").alias("_x"), F.lit(1).alias("_pt"),
                      F.lit(None).cast("double").alias("_a")).distinct()
    a = axis.select(*group, F.col(coord).cast("double").alias("_x"), F.lit(0).alias("_pt"),
                    F.col(coord).cast("double").alias("_a")).distinct()
    both = p.unionByName(a)
    up = Window.partitionBy(*group).orderBy("_x", "_pt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*group).orderBy(F.desc("_x"), "_pt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = both.select(
        *group, "_x", "_pt",
        F.last("_a", ignorenulls=True).over(up).alias("_below"),
        F.last("_a", ignorenulls=True).over(down).alias("_above"),
    ).filter(F.col("_pt") == 1)
    below, above, x = F.col("_below"), F.col("_above"), F.col("_x")
    chosen = (
        F.when(below.isNull(), above)
        .when(above.isNull(), below)
        .when((x - below) < (above - x), below)
        .otherwise(above)
    )
    return near.select(*group, x.alias(coord), chosen.alias(f"grid_{coord}"))


def _day_number(c) -> Column:
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def _snapped_axes(days: DataFrame, coords: DataFrame, grid: DataFrame, variables: list[str]) -> tuple[DataFrame, DataFrame]:
    """The grid point of each (variable, station), and the grid day of each (variable, day), as day numbers."""
    var_list = F.array(*[F.lit(v) for v in variables])
    located = coords.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("station_id", "lat", "lon")
    per_var_station = located.select("*", F.explode(var_list).alias("variable"))
    lat_snap = snap(per_var_station, grid, ["variable"], "lat")
    lon_snap = snap(per_var_station, grid, ["variable"], "lon")
    per_var_day = days.select(_day_number("date").alias("day_no")).distinct().select("*", F.explode(var_list).alias("variable"))
    day_snap = snap(per_var_day, grid.select("variable", _day_number("date").alias("day_no")), ["variable"], "day_no")
    station_cells = (
        per_var_station.join(lat_snap, ["variable", "lat"]).join(lon_snap, ["variable", "lon"])
        .select("variable", "station_id", "grid_lat", "grid_lon")
    )
    return station_cells, day_snap.select("variable", F.col("day_no").cast("int"), F.col("grid_day_no").cast("int"))


def nearest_grid_lookup(spine: DataFrame, coords: DataFrame, grid: DataFrame,
                        variables: list[str] | None = None) -> DataFrame:
    """(variable, station_id, date, grid_lat, grid_lon, grid_date, value) for each spine row.

    ``spine`` holds (station_id, date); ``coords`` (station_id, lat, lon), and
    stations without both coordinates get no rows. ``grid`` is the combined long
    grid. Each variable is looked up on its own axes.
    """
    variables = variables or GRID_VARIABLES
    g = grid.filter(F.col("variable").isin(variables))
    station_cells, day_snap = _snapped_axes(spine, coords, g, variables)
    named, series_cells = _shared_series(station_cells)
    values = g.select("variable", _day_number("date").alias("grid_day_no"), F.col("lat").alias("grid_lat"),
                      F.col("lon").alias("grid_lon"), "value")
    found = series_cells.join(day_snap, "variable").join(values, ["variable", "grid_day_no", "grid_lat", "grid_lon"], "left")
    days = found.groupBy("series", "day_no").agg(F.collect_list(F.struct(
        "variable", "grid_lat", "grid_lon", F.date_from_unix_date("grid_day_no").alias("grid_date"), "value")).alias("found"))
    rows = _spine_series(spine, named).join(days.hint("merge"), ["series", "day_no"]).select("station_id", "date", F.inline("found"))
    return rows.select("variable", "station_id", "date", "grid_lat", "grid_lon", "grid_date", "value")


def _shared_series(station_cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The series that each station reads, and the grid point per variable of each series.

    Stations with the same grid points share a series, named after the first of them.
    """
    cells = station_cells.groupBy("station_id").agg(
        F.array_sort(F.collect_set(F.struct("variable", "grid_lat", "grid_lon"))).alias("cells"))
    named = cells.withColumn("series", F.min("station_id").over(Window.partitionBy("cells")))
    own = named.filter(F.col("series") == F.col("station_id"))
    return named.select("station_id", "series"), own.select("series", F.inline("cells"))


def _spine_series(spine: DataFrame, named: DataFrame) -> DataFrame:
    """Spine rows of the stations in ``named`` with their series and day number.

    Spark estimates a spine by the few stations that it is generated from, so left
    to itself it would send all station-days through the driver to broadcast them.
    """
    return spine.select("station_id", "date", _day_number("date").alias("day_no")).join(named.hint("merge"), "station_id")


def calendar_spine(stations: DataFrame, first_day, last_day) -> DataFrame:
    """Every station of ``stations`` crossed with every day of [first_day, last_day].

    The days are generated per station row with ``sequence``, so the work is
    spread over the station partitions.
    """
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"), F.expr("interval 1 day"))
    return stations.select("station_id").distinct().select("station_id", F.explode(days).alias("date"))


def grid_at_stations(spine: DataFrame, coords: DataFrame, grid: DataFrame) -> DataFrame:
    """Grid measures at each station's nearest grid point for every spine day, in grid units.

    Stations that read the same grid points share one series. It is pivoted once per day,
    and each spine row (unique by station and day) then takes its measures from there, so
    the spine is never repeated per variable.
    """
    station_cells, day_snap = _snapped_axes(spine, coords, grid, GRID_VARIABLES)
    named, series_cells = _shared_series(station_cells)
    values = grid.select("variable", F.col("lat").alias("grid_lat"), F.col("lon").alias("grid_lon"),
                         _day_number("date").alias("grid_day_no"), "value")
    long = values.join(series_cells, ["variable", "grid_lat", "grid_lon"]).join(day_snap, ["variable", "grid_day_no"])
    wide = widen(long.select("series", "day_no", "variable", "value"), ["series", "day_no"])
    measures = wide.select("series", "day_no", *grid_measures_from(wide))
    return _spine_series(spine, named).join(measures, ["series", "day_no"], "left").select("station_id", "date", *GRID_MEASURES)


def fill_missing_values(observed: DataFrame, at_stations: DataFrame,
                        measures: list[str] = FILLED_MEASURES) -> DataFrame:
    """Observed rows with null measures replaced by the grid value; observed values win.

    Adds ``n_filled``, the number of cells filled in the row.
    """
    g = at_stations.select("station_id", "date", *[F.col(m).alias(f"_g_{m}") for m in measures])
    joined = observed.join(g, ["station_id", "date"], "left")
    filled = {m: F.coalesce(F.col(m), F.col(f"_g_{m}")) for m in measures}
    n_filled = sum((F.col(m).isNull() & F.col(f"_g_{m}").isNotNull()).cast("int") for m in measures)
    # Count before filling: afterwards a filled cell is no longer null.
    counted = joined.withColumn("n_filled", n_filled)
    return counted.withColumns(filled).drop(*[f"_g_{m}" for m in measures])


def missing_days(spine: DataFrame, panel: DataFrame) -> DataFrame:
    """Spine days with no panel row of that station."""
    return spine.join(panel.select("station_id", "date"), ["station_id", "date"], "left_anti")


def fill_missing_days(missing: DataFrame, at_stations: DataFrame, station_attrs: DataFrame) -> DataFrame:
    """A whole row built from the grid for each missing station-day."""
    rows = missing.select("station_id", "date").join(at_stations.drop("name", "province"), ["station_id", "date"], "left")
    rows = rows.join(station_attrs, "station_id", "left")
    return rows.select("*", *calendar_columns(F.col("date")), F.lit("grid").alias("source"))


def station_attributes(panel: DataFrame) -> DataFrame:
    """Name, province, altitude and coordinates of each station, from its earliest rows that have them."""
    attrs = ["name", "province", "altitude", "lat", "lon"]
    return panel.groupBy("station_id").agg(
        *[F.min_by(F.col(a), F.when(F.col(a).isNotNull(), F.col("date"))).alias(a) for a in attrs]
    )


def paired_sources(observed: DataFrame, at_stations: DataFrame, measures: list[str] = FILLED_MEASURES) -> DataFrame:
    """Observed rows beside the grid values of the same station-day: ``station_<m>`` and ``grid_<m>``."""
    g = at_stations.select("station_id", "date", *[F.col(m).alias(f"grid_{m}") for m in measures])
    s = observed.select("station_id", "date", *[F.col(m).alias(f"station_{m}") for m in measures])
    return s.join(g, ["station_id", "date"], "left")


def source_errors(pairs: DataFrame, measures: list[str] = FILLED_MEASURES) -> DataFrame:
    """Grid minus station error and its absolute value per measure, complete-row flag, and rain split."""
    cols = [F.col("station_id"), F.col("date")]
    for m in measures:
        err = F.col(f"grid_{m}") - F.col(f"station_{m}")
        cols += [err.alias(f"err_{m}"), F.abs(err).alias(f"abs_err_{m}")]
    complete = None
    for m in measures:
        c = F.col(f"grid_{m}").isNotNull() & F.col(f"station_{m}").isNotNull()
        complete = c if complete is None else complete & c
    cols.append(complete.alias("complete"))
    perr = F.col("grid_precip") - F.col("station_precip")
    cols.append(F.when(F.col("station_precip") == 0, perr).alias("precip_err_dry"))
    cols.append(F.when(F.col("station_precip") > 0, perr).alias("precip_err_wet"))
    return pairs.select(*cols)


def grid_bias_by_month(errors: DataFrame, measures: list[str] = FILLED_MEASURES) -> DataFrame:
    """Mean error, mean absolute error and number of errors per measure and calendar month."""
    totals = errors.groupBy(F.month("date").alias("month")).agg(*[
        F.struct(F.lit(m).alias("measure"), F.avg(f"err_{m}").alias("bias"),
                 F.avg(f"abs_err_{m}").alias("mean_abs_error"), F.count(f"err_{m}").alias("n")).alias(m) for m in measures])
    rows = totals.select("month", F.explode(F.array(*measures)).alias("e")).where("e.n > 0")
    return rows.select("e.measure", "month", "e.bias", "e.mean_abs_error", "e.n")
