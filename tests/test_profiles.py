"""Trends, correlations, densities and units on small rows with results worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest

from stormcast.operators import cleaning, climatology, curation, distributions


def test_annual_trend_of_a_straight_line(spark):
    rows = [("A", 2000 + i, 10.0 + 0.5 * i) for i in range(4)] + [("A", 2010, None)]
    found = climatology.annual_trend(spark.createDataFrame(rows, "station_id string, year int, tmax double"), "tmax").orderBy("year")
    found = found.collect()
    assert [r["year"] for r in found] == [2000, 2001, 2002, 2003]
    assert all(r["slope"] == pytest.approx(0.5) for r in found)
    assert [r["fit"] for r in found] == pytest.approx([10.0, 10.5, 11.0, 11.5])
    assert [r["band_hi"] - r["band_lo"] for r in found] == pytest.approx([0.0] * 4, abs=1e-4)


def test_annual_trend_band(spark):
    """Means 0, 1, 0 leave a residual deviation of sqrt(2/3) with one degree of freedom, t = 12.7062."""
    rows = [("A", 2000 + i, float(i == 1)) for i in range(3)]
    found = climatology.annual_trend(spark.createDataFrame(rows, "station_id string, year int, tmax double"), "tmax")
    middle = found.where("year = 2001").first()
    assert middle["band_hi"] - middle["fit"] == pytest.approx(12.7062 * math.sqrt(2 / 3) * math.sqrt(1 / 3), rel=1e-4)


def test_lowess_follows_a_line_and_resists_an_outlier(spark):
    rows = [("g", float(i), 2.0 * i + (50.0 if i == 10 else 0.0)) for i in range(21)]
    found = climatology.lowess_trend(spark.createDataFrame(rows, "grp string, x double, y double")).orderBy("x").collect()
    assert [r["smooth"] for r in found] == pytest.approx([2.0 * i for i in range(21)], abs=0.5)


def test_autocorrelations_of_a_rising_series(spark):
    rows = [("A", dt.date(2020, 1, i), float(i)) for i in range(1, 5)]
    series = spark.createDataFrame(rows, "station_id string, date date, value double")
    acf = {r["lag"]: r["acf"] for r in climatology.autocorrelation(series, max_lag=2).collect()}
    assert acf == pytest.approx({0: 1.0, 1: 0.25, 2: -0.3})
    pacf = {r["lag"]: r["pacf"] for r in climatology.partial_autocorrelation(series, max_lag=2).collect()}
    assert pacf == pytest.approx({0: 1.0, 1: 0.25, 2: (-0.3 - 0.25**2) / (1 - 0.25**2)})


def test_kernel_density_of_two_values(spark):
    df = spark.createDataFrame([(0.0, 1.0), (2.0, 1.0), (None, 1.0)], "x double, constant double")
    found = distributions.kernel_density(df, ["x", "constant"], points=101).orderBy("point").collect()
    assert {r["column"] for r in found} == {"x"}
    h = math.sqrt(2) * 2**-0.2
    xs = np.linspace(-3 * h, 2 + 3 * h, 101)
    want = sum(np.exp(-0.5 * ((xs - v) / h) ** 2) for v in (0, 2)) / (2 * h * math.sqrt(2 * math.pi))
    assert [r["density"] for r in found] == pytest.approx(want.tolist())


def test_units_convert_both_ways(spark):
    df = spark.createDataFrame([(0.0, 1013.25, 12.0, 3.0)], "tmax double, pressure_mean double, precip double, wind double")
    there = curation.to_grid_units(df)
    assert list(there.first()) == pytest.approx([273.15, 101325.0, 0.012, 3.0])
    assert list(curation.from_grid_units(there).first()) == pytest.approx([0.0, 1013.25, 12.0, 3.0])


def test_columns_get_the_narrowest_type_that_holds_them(spark):
    df = spark.createDataFrame([(127, 128, -40000, 1.5, 1, "a"), (None, 1, 2, None, 0, None)],
                               "small long, medium long, large long, x double, precip_trace int, name string")
    stored = [tuple(r) for r in cleaning.narrow_schema(df).collect()]
    assert dict(stored) == {"small": "tinyint", "medium": "smallint", "large": "int", "x": "float",
                            "precip_trace": "tinyint", "name": "string"}
    narrow = cleaning.narrow_types(df, stored)
    assert narrow.dtypes == stored
    assert narrow.collect() == df.collect()
