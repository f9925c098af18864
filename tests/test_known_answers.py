"""Known answers on small made-up tables for reports over stations, thresholds and the grid."""

import datetime as dt

import pytest

from stormcast.operators import distributions as D
from stormcast.operators import grid as G
from stormcast.operators import ranking as R
from stormcast.operators import series as S
from stormcast.operators import spatial as SP
from stormcast.operators.climatology import extreme_persistence
from stormcast.plans import reports as RP
from stormcast.sources import files as FS


def day(n, year=2020):
    return dt.date(year, 1, 1) + dt.timedelta(days=n)


def test_grid_series_of_stations_snap_each_variable_on_its_own(spark):
    """The dewpoint has a coarser grid than the rest, and its last day is missing."""
    stations = spark.createDataFrame([("A", 40.1, -3.0), ("B", 40.1, -3.0), ("C", 41.0, -3.1), ("D", None, -3.0)], "station_id string, lat double, lon double")
    rows = [(v, day(d), lat, -3.0, lat + d) for v in G.GRID_VARIABLES if v != G.DEWPOINT for lat in (40.0, 41.0) for d in range(3)]
    rows += [(G.DEWPOINT, day(d), 41.0, -3.0, 41.0 + d) for d in range(2)]
    grid = spark.createDataFrame(rows, "variable string, date date, lat double, lon double, value double")
    spine = spark.createDataFrame([(s, day(d)) for s in "ABCD" for d in range(4)], "station_id string, date date")
    found = {(r["station_id"], r["date"]): r for r in G.grid_at_stations(spine, stations, grid).collect()}
    assert set(found) == {(s, day(d)) for s in "ABC" for d in range(4)}
    assert [found["A", day(d)]["tmax"] for d in range(4)] == [40.0, 41.0, 42.0, 42.0]
    assert [found["B", day(d)]["tmax"] for d in range(4)] == [40.0, 41.0, 42.0, 42.0]
    assert [found["C", day(d)]["tmax"] for d in range(4)] == [41.0, 42.0, 43.0, 43.0]
    looked_up = {(r["variable"], r["station_id"], r["date"]): r for r in G.nearest_grid_lookup(spine, stations, grid).collect()}
    assert looked_up[G.DEWPOINT, "A", day(3)]["value"] == 42.0 and looked_up[G.DEWPOINT, "A", day(3)]["grid_date"] == day(1)
    assert found["C", day(0)]["rh_mean"] == pytest.approx(100.0) and found["C", day(2)]["rh_mean"] < 100


def test_tail_quantiles_count_grid_values_beside_station_values(spark):
    rows = [(float(i), float(2 * i)) for i in range(5)] + [(None, 1000.0), (4.0, None)]
    pairs = spark.createDataFrame(rows, "station_gust double, grid_gust double")
    found = {r["q"]: (r["station_q"], r["grid_q"]) for r in D.source_tail_quantiles(pairs, {"gust": [0.5, 1.0]}).collect()}
    assert found == {0.5: (2.5, 4.0), 1.0: (4.0, 8.0)}


def test_episodes_belong_to_the_group_of_their_first_day(spark):
    flags = [True, True, True, False, True, None]
    rows = [("A", day(i), 2020, "x" if i < 2 else "y", f) for i, f in enumerate(flags)]
    labelled = spark.createDataFrame(rows, "station_id string, date date, year int, season string, extreme_tmax boolean")
    found = {r["grp"]: r for r in extreme_persistence(labelled, "season", variables=["tmax"]).collect()}
    assert (found["x"]["mean_episode"], found["y"]["mean_episode"]) == (3.0, 1.0)


def test_threshold_shift_marks_large_temperature_differences(spark):
    columns = "station_id string, date date, year int, tmax double, tmin double, precip double, wind double, gust double"
    observed = [("A", day(0, 2001), 2001, 10.0, 1.0, 0.0, 1.0, 2.0), ("B", day(0, 2001), 2001, 10.0, 1.0, 0.0, 1.0, 2.0)]
    fused = [("A", day(0, 2001), 2001, 13.0, 1.0, 0.5, 1.0, 2.0), ("B", day(0, 2001), 2001, 12.0, None, 0.0, 1.0, 2.0)]
    found = RP.threshold_shift(spark.createDataFrame(fused, columns), spark.createDataFrame(observed, columns)).collect()
    assert len(found) == 10
    assert {(r["station_id"], r["d_tmax"], r["d_tmin"], r["d_precip"], r["large_shift"]) for r in found} == {
        ("A", 3.0, 0.0, 0.5, True), ("B", 2.0, None, 0.0, False)}


def test_thresholds_are_dated_in_a_leap_year(spark):
    rows = [("A", 2, 29, 1.0), ("A", 2, 29, 1.0), ("A", 3, 1, 2.0)]
    found = D.threshold_calendar(spark.createDataFrame(rows, "station_id string, month int, day int, tmax_threshold double"))
    assert sorted(map(tuple, found.collect())) == [("A", dt.date(2012, 2, 29), 1.0), ("A", dt.date(2012, 3, 1), 2.0)]


def test_anomalies_are_taken_from_the_mean_of_the_same_day(spark):
    rows = [("A", day(0, 2001), 1.0), ("A", day(0, 2002), 3.0), ("A", day(1, 2001), 7.0), ("B", day(0, 2001), 9.0)]
    found = S.seasonal_anomalies(spark.createDataFrame(rows, "station_id string, date date, value double")).collect()
    assert {(r["station_id"], r["date"]): r["anomaly"] for r in found} == {
        ("A", day(0, 2001)): -1.0, ("A", day(0, 2002)): 1.0, ("A", day(1, 2001)): 0.0, ("B", day(0, 2001)): 0.0}


def test_sampled_stations_keep_all_rows_and_depend_on_the_seed(spark):
    panel = spark.createDataFrame([(f"S{i}", d) for i in range(20) for d in range(3)], "station_id string, d int")
    picks = [sorted(r["station_id"] for r in R.sample_stations(panel, 4, seed).collect()) for seed in (1, 1, 2)]
    assert picks[0] == picks[1] != picks[2]
    assert len(picks[0]) == 12 and len(set(picks[0])) == 4


def test_climate_description_is_attached(spark):
    classes = spark.createDataFrame([("A", 5, "Csa", "C"), ("B", None, None, None)], "station_id string, climate_code int, climate_class string, climate_main string")
    legend = spark.createDataFrame([(5, "Csa", "dry hot summer")], "code int, climate_class string, description string")
    rows = spark.createDataFrame([("A",), ("A",), ("B",), ("C",)], "station_id string")
    found = SP.attach_climate(rows, classes, legend).select("station_id", "climate_main", "description").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [("A", "C", "dry hot summer")] * 2 + [("B", None, None), ("C", None, None)]))


def test_csv_keeps_quotes_commas_and_nulls(spark, tmp_path):
    rows = [("a,b", 'say "x"', None, 0.1, day(0)), ("ñ", None, 2, None, None)]
    table = spark.createDataFrame(rows, "a string, b string, n int, x double, d date")
    assert sorted(map(tuple, FS.csv_roundtrip(table, str(tmp_path / "all")).collect())) == rows
    assert FS.csv_roundtrip(table, str(tmp_path / "some"), ["d", "a"]).columns == ["d", "a"]


def test_baseline_scores_are_train_rates_given_todays_flag(spark):
    """Six train days with flags 1, 1, 0, 0, 0, 0; the last of each split has no following day there and drops out."""
    flags, labels = [1, 1, 0, 0, 0, 0, 1, 0, 0], [1, 0, 0, 1, 0, 0, 0, 0, 0]
    rows = [("A", day(i), "train" if i < 6 else "val", f, t) for i, (f, t) in enumerate(zip(flags, labels))]
    table = spark.createDataFrame(rows, "station_id string, date date, split string, flag int, target int")
    table = table.selectExpr("station_id", "date", "split", *[f"flag as {v}_ex_today" for v in S.TARGET_VARIABLES],
                             *[f"target as target_{v}_{n}" for v in S.TARGET_VARIABLES for n in S.HORIZONS])
    found = RP.persistence_baseline(table).where("variable = 'tmax' and horizon = 1").orderBy("date").collect()
    assert [r["date"] for r in found] == [day(i) for i in (0, 1, 2, 3, 4, 6, 7)]
    assert [r["score"] for r in found] == pytest.approx([1 / 2, 1 / 2, 1 / 3, 1 / 3, 1 / 3, 1 / 2, 1 / 3])
