import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from stormcast.operators.climatology import temperature_waves
from stormcast.operators.grid import grid_bias_by_month
from stormcast.sources.delivery_log import compact_log, compacted

LOG = "indicativo string, fecha string, tmax string, landed_at timestamp_ntz"


def landed(hour):
    return dt.datetime(2024, 1, 1, hour)


def test_compaction_keeps_latest_deliveries_and_is_stable(spark):
    rows = [
        ("1", "2020-01-01", "10,0", landed(1)), ("1", "2020-01-01", None, landed(2)),
        ("1", "2020-01-02", "9,0", landed(1)), ("1", "2020-01-02", "9,0", landed(1)), ("1", "2020-01-02", "8,0", landed(1)),
        (None, "2020-01-02", "7,0", None),
    ]
    log = spark.createDataFrame(rows, LOG)
    whole = compacted(log)
    assert sorted(map(str, whole.collect())) == sorted(map(str, spark.createDataFrame([rows[i] for i in (1, 2, 4, 5)], LOG).collect()))
    parts = compacted(log.limit(3)).unionByName(compacted(log.exceptAll(log.limit(3))))
    for again in (compacted(whole), compacted(parts)):
        assert again.exceptAll(whole).count() == 0 and again.count() == 4


def test_a_log_is_replaced_only_by_a_complete_copy(spark, tmp_path):
    rows = [("1", "2020-01-01", "1", landed(1)), ("1", "2020-01-01", "2", landed(2))]
    spark.createDataFrame(rows, LOG).write.parquet(str(tmp_path / "landed"))
    spark.catalog.createTable("log_to_compact", str(tmp_path / "landed"), "parquet")
    (tmp_path / "taken").mkdir()
    with pytest.raises(AnalysisException):
        compact_log(spark, "log_to_compact", str(tmp_path / "taken"))
    assert spark.table("log_to_compact").count() == 2
    assert [r["tmax"] for r in compact_log(spark, "log_to_compact", str(tmp_path / "compact")).collect()] == ["2"]
    assert spark.table("log_to_compact").count() == 1


def test_bias_leaves_out_null_errors(spark):
    rows = [(dt.date(2020, 1, 1), 1.0, 1.0), (dt.date(2021, 1, 5), -2.0, 2.0), (dt.date(2021, 1, 6), None, None), (dt.date(2021, 2, 1), None, None)]
    out = grid_bias_by_month(spark.createDataFrame(rows, "date date, err_tmax double, abs_err_tmax double"), ["tmax"])
    assert [tuple(r) for r in out.collect()] == [("tmax", 1, -0.5, 1.5, 2)]


def test_waves_need_a_tenth_of_the_stations(spark):
    """Eleven stations have a heat limit of 30 degrees: one beyond it is too few, two make a hot day."""
    rows = [(f"S{s}", dt.date(1990, 7, 1), 30.0) for s in range(11)]
    rows += [("S1", dt.date(2020, 5, 31), 33.0), ("S2", dt.date(2020, 5, 31), 31.0), ("S3", dt.date(2020, 6, 1), 35.5), ("S2", dt.date(2020, 6, 1), 31.0)]
    rows += [("S1", dt.date(2020, 6, 2), 40.0), ("S1", dt.date(2020, 6, 3), 32.0), ("S4", dt.date(2020, 6, 3), 30.5)]
    panel = spark.createDataFrame(rows, "station_id string, date date, tmax double")
    panel = panel.selectExpr("*", "year(date) as year", "month(date) as month", "cast(null as double) as tmin")
    assert [tuple(r) for r in temperature_waves(panel).orderBy("start_date").collect()] == [
        ("heat", dt.date(2020, 5, 31), dt.date(2020, 6, 1), 2, 3, pytest.approx(35.5)),
        ("heat", dt.date(2020, 6, 3), dt.date(2020, 6, 3), 1, 2, pytest.approx(32.0)),
    ]
