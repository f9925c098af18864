"""What the jobs send through shuffles and broadcasts."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from stormcast.functions.stats import exact_medians
from stormcast.operators import grid as G
from stormcast.operators import labeling as L
from stormcast.operators.cleaning import differing_ties, latest_deliveries
from stormcast.operators.preprocessing import MinMaxScaler, SeasonalScaler
from stormcast.sources.files import write_by_station


def test_a_spine_is_never_broadcast(spark):
    stations = spark.createDataFrame([("1", 40.0, -3.0), ("2", 40.1, -3.0)], "station_id string, lat double, lon double")
    spine = G.calendar_spine(stations, "2020-01-01", "2020-01-03")
    grid = spark.createDataFrame([(v, dt.date(2020, 1, d), 40.0, -3.0, float(d)) for v in G.GRID_VARIABLES for d in (1, 2)],
                                 "variable string, date date, lat double, lon double, value double")
    found = {job: job(spine, stations, grid) for job in (G.nearest_grid_lookup, G.grid_at_stations)}
    for rows in found.values():
        plan = rows._jdf.queryExecution().sparkPlan().toString()
        by_station = re.findall(r"(\w+) \[station_id#\d+\], \[station_id#\d+\], Inner", plan)
        assert by_station and by_station[-1] == by_station[0] == "SortMergeJoin"
    values = found[G.nearest_grid_lookup].where("variable = 'surface_pressure'").groupBy("station_id").agg(F.sort_array(F.collect_list("value")))
    assert sorted(map(tuple, values.collect())) == [("1", [1.0, 2.0, 2.0]), ("2", [1.0, 2.0, 2.0])]


def test_ties_are_broken_alike_without_carrying_every_field(spark, tmp_path):
    noon = dt.datetime(2024, 1, 1, 12)
    # Made-up deliveries: the first two landed together and differ, the last two are a revision.
    rows = [("1", "2020-01-01", "A", None, "3", noon), ("1", "2020-01-01", "A", "9", None, noon),
            ("1", "2020-01-02", "A", "9", "3", noon), ("1", "2020-01-02", "A", None, None, noon + dt.timedelta(1))]
    for name, some in {"with": rows, "without": rows[2:]}.items():
        schema = "indicativo string, fecha string, nombre string, tmax string, tmin string, landed_at timestamp_ntz"
        spark.createDataFrame(some, schema).write.parquet(str(tmp_path / name))
        raw = spark.read.parquet(str(tmp_path / name))
        differing_ties(raw).write.parquet(str(tmp_path / f"{name}-ties"))
        latest = latest_deliveries(raw, spark.read.parquet(str(tmp_path / f"{name}-ties")))
        assert sorted(map(str, latest.collect())) == sorted(map(str, latest_deliveries(raw).collect()))
    assert [r["tmin"] for r in latest_deliveries(spark.read.parquet(str(tmp_path / "with"))).where("fecha = '2020-01-01'").collect()] == [None]
    scan = re.search(r"FileScan parquet \[([^\]]*)", latest.select("tmax")._jdf.queryExecution().executedPlan().toString())
    assert "nombre" not in scan[1] and "tmin" not in scan[1]


def test_medians_are_exact_and_order_only_the_values_around_them(spark):
    rows = spark.range(20_000).select(F.rand(1).alias("a"), F.when(F.col("id") % 3 > 0, 0.0).otherwise(F.rand(2)).alias("b"),
                                      F.when(F.col("id") > 6, F.randn(3)).alias("c"), F.lit(None).cast("double").alias("d")).cache()
    exact = rows.agg(*[F.percentile(c, 0.5).alias(c) for c in rows.columns]).first().asDict()
    found = exact_medians(rows, rows.columns)
    assert found.keys() == exact.keys() and found["d"] is None
    assert all(abs(found[c] - exact[c]) < 1e-12 for c in "abc")
    assert exact_medians(rows.limit(2), ["a"])["a"] == rows.limit(2).agg(F.avg("a")).first()[0]


def test_a_panel_stored_by_station_is_labelled_where_it_is(spark):
    day = F.date_add(F.lit(dt.date(2017, 12, 30)), F.col("id").cast("int"))
    values = [(F.col("id") * 1.0).alias(v) for v in L.EXTREME_VARIABLES]
    panel = spark.range(5).select(F.lit("1").alias("station_id"), day.alias("date"), F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"), *values)
    panel = panel.repartition("station_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labelled = L.label_extremes(panel, L.daily_thresholds(panel))
        plan = labelled._jdf.queryExecution().executedPlan().toString()
        found = {r["day"]: (r["tmax_threshold"], r["extreme_tmax"]) for r in labelled.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # No value is repeated for its neighbouring days, and no row moves to its calendar day.
    assert "Generate" not in plan and not re.search(r"hashpartitioning\(station_id#\d+, month", plan)
    assert found[30] == (pytest.approx(1.9), False) and found[3] == (pytest.approx(3.9), True)


def test_rows_stored_by_station_are_scaled_where_they_are(spark, tmp_path):
    day = F.date_add(F.lit(dt.date(2015, 3, 1)), (F.col("id") % 4).cast("int"))
    rows = spark.range(40).select(F.when(F.col("id") > 3, (F.col("id") / 4).cast("int").cast("string")).alias("station_id"), day.alias("date"),
                                  F.year(day).alias("year"), F.col("id").cast("double").alias("tmax"), F.col("id").cast("double").alias("rain"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.maxConcurrentOutputFileWriters")}
    stored = write_by_station(rows, str(tmp_path / "rows"))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before["spark.sql.maxConcurrentOutputFileWriters"]
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        seasonal, by_range = SeasonalScaler(["tmax"]).fit(stored), MinMaxScaler(["rain"]).fit(stored)
        scaled = by_range.transform(seasonal.transform(stored))
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (by_range.transform(stored), scaled)]
        found = {(r["station_id"], r["date"].day): (r["tmax_z"], r["rain_scaled"]) for r in scaled.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before["spark.sql.autoBroadcastJoinThreshold"])
    # Only the seasonal statistics move, one row per station.
    assert [plan.count("Exchange") for plan in plans] == [0, 1]
    assert len(found) == 40 and found["2", 1] == (pytest.approx(-1.0), -1.0) and found["9", 4][1] == 1.0 and found[None, 1] == (None, None)


def test_partitions_of_stations_are_not_merged(spark):
    rows = [(str(i), "2020-01-01", "9", dt.datetime(2024, 1, 1)) for i in range(50)]
    raw = spark.createDataFrame(rows, "indicativo string, fecha string, tmax string, landed_at timestamp_ntz")
    # Merged partitions would be too large to sort in memory on large tables.
    assert latest_deliveries(raw).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
