"""Known answers for constant series, empty columns, open date ranges and preprocessing order."""

import datetime as dt

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from stormcast.operators import climatology as CM
from stormcast.operators.distributions import describe_columns
from stormcast.operators.ranking import station_slice
from stormcast.sources.incremental import read_store


def _days(n):
    return [dt.date(2001, 1, 1) + dt.timedelta(days=i) for i in range(n)]


def test_constant_series_has_no_autocorrelation(spark):
    rows = [("A", d, 0.1, "all") for d in _days(40)]
    series = spark.createDataFrame(rows, "station_id string, date date, value double, grp string")
    assert [r["acf"] for r in CM.autocorrelation(series, max_lag=3).collect()] == [None] * 4
    assert [r["pacf"] for r in CM.partial_autocorrelation(series, max_lag=3).collect()] == [None] * 4


def test_alternating_series_correlates_negatively_with_the_next_day(spark):
    rows = [("A", d, float(i % 2), "all") for i, d in enumerate(_days(4))]
    series = spark.createDataFrame(rows, "station_id string, date date, value double, grp string")
    found = {r["lag"]: r["acf"] for r in CM.autocorrelation(series, max_lag=2).collect()}
    assert found == {0: 1.0, 1: pytest.approx(-0.75), 2: pytest.approx(0.5)}


def test_a_column_of_nulls_is_described(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    found = {r["column"]: r for r in describe_columns(df, numeric=["a", "b"], flags=[]).collect()}
    assert (found["a"]["count"], found["a"]["mean"]) == (2, 2.0)
    assert (found["b"]["count"], found["b"]["mean"]) == (0, None)


def test_a_slice_without_bounds_keeps_every_day(spark):
    panel = spark.createDataFrame([("A", dt.date(1850, 1, 1), 1.0), ("A", dt.date(2150, 1, 1), 2.0), ("B", dt.date(2000, 1, 1), 3.0)],
                                  "station_id string, date date, tmax double")
    assert station_slice(panel, "A", ["tmax"]).count() == 2
    assert station_slice(panel, "A", ["tmax"], first_day="1900-01-01").count() == 1


def test_a_missing_store_is_empty_and_other_errors_are_raised(spark, tmp_path):
    assert read_store(spark, str(tmp_path / "none"), "a int") is None
    with pytest.raises(ParseException):
        read_store(spark, str(tmp_path), "not a schema,")
