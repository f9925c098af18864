"""Preprocessing, classifiers and saved forecasters on small rows with results worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest
from stormcast.operators.preprocessing import CategoryIndexer, MedianImputer, MinMaxScaler, OneHotEncoder, SeasonalScaler

KINDS = {"altitude": "double", "tmax": "double", "rain": "double", "climate_main": "string", "label": "int"}


def station_days(spark, n=80):
    """Made-up days of two stations: warm days are followed by an extreme one; some measures are missing."""
    rows = []
    for i in range(n):
        warm = i % 3 == 0
        rows.append(("AB"[i % 2], dt.date(2019 + i % 4, 1, 1 + i % 5), 2019 + i % 4, 100.0 * (1 + i % 2),
                     None if i % 11 == 5 else (20.0 if warm else 5.0) + i % 4, None if i % 7 == 3 else float(i % 6),
                     "C" if warm else ("B" if i % 4 else None), int(warm)))
    return spark.createDataFrame(rows, "station_id string, date date, year int, "
                                 + ", ".join(f"{c} {t}" for c, t in KINDS.items()))


def test_minmax_scales_beyond_the_fitted_range(spark):
    train = spark.createDataFrame([("A", 10.0, 1.0), ("A", 20.0, 1.0), ("B", 0.0, 2.0)], "station_id string, x double, y double")
    new = spark.createDataFrame([("A", 25.0, 3.0), ("B", 4.0, None), ("C", 1.0, 1.0)], "station_id string, x double, y double")
    by_station = MinMaxScaler(["x"]).fit(train).transform(new)
    assert {r["station_id"]: r["x_scaled"] for r in by_station.collect()} == {"A": 2.0, "B": 7.0, "C": None}
    whole = MinMaxScaler(["y"], group=None).fit(train).transform(new)
    assert {r["station_id"]: r["y_scaled"] for r in whole.collect()} == {"A": 3.0, "B": None, "C": -1.0}


def test_seasonal_scaler_pools_neighbouring_days(spark):
    days = [(dt.date(2019, 5, 10), 10.0), (dt.date(2020, 5, 12), 14.0), (dt.date(2020, 5, 20), 99.0)]
    train = spark.createDataFrame([("A", d, d.year, x) for d, x in days], "station_id string, date date, year int, tmax double")
    new = spark.createDataFrame([("A", dt.date(2023, 5, 11), 18.0), ("A", dt.date(2023, 5, 20), 100.0), ("A", dt.date(2023, 8, 1), 1.0)],
                                "station_id string, date date, tmax double")
    out = [r["tmax_z"] for r in SeasonalScaler(["tmax"]).fit(train).transform(new).orderBy("date").collect()]
    assert out == [pytest.approx(6 / math.sqrt(8)), 1.0, None]


def test_medians_and_categories_come_from_train_rows(spark):
    train = spark.createDataFrame([(1.0, "b"), (2.0, None), (10.0, "a"), (None, "b")], "x double, kind string")
    new = spark.createDataFrame([(None, "b"), (5.0, "new"), (6.0, None)], "x double, kind string")
    assert [r["x"] for r in MedianImputer(["x"]).fit(train).transform(new).collect()] == [2.0, 5.0, 6.0]
    encoder = OneHotEncoder(["kind"]).fit(train)
    assert encoder.columns() == ["kind__null", "kind__a", "kind__b"]
    assert [tuple(r) for r in encoder.transform(new).select(*encoder.columns()).collect()] == [(0, 0, 1), (0, 0, 0), (1, 0, 0)]
    assert [r["kind__index"] for r in CategoryIndexer(["kind"]).fit(train).transform(new).collect()] == [1.0, 2.0, 2.0]
