import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormcast.functions.stats import global_positions, grouped_quantiles, student_t_quantile
from stormcast.operators import grid as G
from stormcast.operators import spatial as SP


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    rows = [(g, float(v)) for g in "ab" for v in np.round(rng.normal(size=301), 1)] + [("a", None), ("c", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", {"p05": 0.05, "p50": 0.5, "p95": 0.95}).collect()}
    for g in "ab":
        vals = [v for k, v in rows if k == g and v is not None]
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert got[g][name] == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)
    assert got["c"]["p50"] == 4.0 and got["c"]["n"] == 1


def test_global_positions_are_a_permutation(spark):
    df = spark.range(0, 1000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).alias("v"))
    out = global_positions(df.repartition(5), ["v", "k"], "pos").collect()
    assert sorted(r["pos"] for r in out) == list(range(1, 1001))
    by_pos = [r for r in sorted(out, key=lambda r: r["pos"])]
    assert [(r["v"], r["k"]) for r in by_pos] == sorted((r["v"], r["k"]) for r in out)


def test_student_t():
    assert student_t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-5)


def test_snap_ties_to_larger_and_clamps(spark):
    axis = spark.createDataFrame([("v", 0.0), ("v", 1.0), ("v", 2.0)], "variable string, lat double")
    pts = spark.createDataFrame([("v", x) for x in (-5.0, 0.5, 0.49, 1.6, 9.0)], "variable string, lat double")
    got = {r["lat"]: r["grid_lat"] for r in G.snap(pts, axis, ["variable"], "lat").collect()}
    assert got == {-5.0: 0.0, 0.5: 1.0, 0.49: 0.0, 1.6: 2.0, 9.0: 2.0}


def test_combine_shards_drops_repeats_and_fails_on_conflict(spark):
    t = dt.datetime(2017, 3, 1)
    rows = [("reanalysis_201703_daily_2m_temperature.nc", t, 40.0, -3.0, 280.0),
            ("reanalysis_201703_daily_2m_temperature.nc", t, 40.0, -3.0, 280.0),
            ("reanalysis_201703_hourly_2m_temperature.nc", t, 40.0, -3.0, 1.0)]
    df = spark.createDataFrame(rows, "shard string, valid_time timestamp_ntz, latitude double, longitude double, value double")
    out = G.combine_grid_shards(df).collect()
    assert len(out) == 1 and out[0]["variable"] == "2m_temperature" and out[0]["value"] == 280.0
    bad = spark.createDataFrame(rows[:1] + [rows[0][:4] + (281.0,)], df.schema)
    with pytest.raises(Exception):
        G.combine_grid_shards(bad).collect()


def test_relative_humidity_of_equal_temperatures_is_100(spark):
    df = spark.createDataFrame([(290.0, 290.0)], "t double, td double")
    from stormcast.functions.physics import from_kelvin, relative_humidity
    assert df.select(relative_humidity(from_kelvin("td"), from_kelvin("t"))).first()[0] == pytest.approx(100.0)


def test_nearest_valid_cell_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    nrows, ncols = 20, 30
    codes = rng.integers(-2, 4, size=(nrows, ncols))
    raster = spark.createDataFrame(
        [(r * ncols + c, r, c, int(codes[r, c]), 44.5 - 0.1 * r, -10.0 + 0.1 * c, 0.1)
         for r in range(nrows) for c in range(ncols)],
        "cell_id long, row int, col int, code int, north double, west double, cell_deg double")
    stations = []
    for i in range(40):
        r, c = rng.uniform(-3, nrows + 3), rng.uniform(-3, ncols + 3)
        stations.append((f"S{i}", 44.5 - 0.1 * r, -10.0 + 0.1 * c))
    st = spark.createDataFrame(stations, "station_id string, lat double, lon double")
    got = {r["station_id"]: r["climate_code"] for r in SP.climate_codes(st, raster).collect()}
    valid = [(r, c) for r in range(nrows) for c in range(ncols) if 1 <= codes[r, c] <= 30]
    for sid, lat, lon in stations:
        r0, c0 = int(np.floor((44.5 - lat) / 0.1)), int(np.floor((lon + 10.0) / 0.1))
        if 0 <= r0 < nrows and 0 <= c0 < ncols and 1 <= codes[r0, c0] <= 30:
            want = codes[r0, c0]
        else:
            best = min(valid, key=lambda rc: ((rc[0] - r0) ** 2 + (rc[1] - c0) ** 2, rc[0], rc[1]))
            want = codes[best]
        assert got[sid] == want, sid


def test_running_sums_match_brute_force_on_a_hot_group(spark):
    from stormcast.functions.stats import running_sums
    rng = np.random.default_rng(7)
    # Group "hot" holds most rows, so its slices span several range partitions.
    rows = [("hot", float(v), int(c)) for v, c in zip(range(400), rng.integers(1, 5, 400))]
    rows += [("cold", float(v), 1) for v in range(3)] + [("one", 5.0, 2)]
    df = spark.createDataFrame(rows, "g string, x double, c long").repartition(6)
    got = {(r["g"], r["x"]): (r["cum_c"], r["total_c"]) for r in running_sums(df, ["g"], "x", ["c"]).collect()}
    for g in ("hot", "cold", "one"):
        part = sorted((x, c) for k, x, c in rows if k == g)
        total, run = sum(c for _, c in part), 0
        for x, c in part:
            run += c
            assert got[(g, x)] == (run, total)
    down = {r["x"]: r["cum_c"] for r in running_sums(df.filter("g = 'cold'"), [], "x", ["c"], descending=True).collect()}
    assert down == {2.0: 1, 1.0: 2, 0.0: 3}


def test_ecdf_matches_brute_force(spark):
    from stormcast.operators.distributions import ecdf
    rows = [(1.0, 1.5), (0.0, None), (1.0, 0.2), (None, 3.0), (2.5, 0.2), (0.0, 0.0)]
    pairs = spark.createDataFrame(rows, "station_precip double, grid_precip double")
    got = {(r["source"], r["value"]): r["cdf"] for r in ecdf(pairs).collect()}
    kept = [r for r in rows if r[0] is not None]
    for i, source in enumerate(("station", "grid")):
        vals = [r[i] for r in kept if r[i] is not None]
        for v in set(vals):
            assert got[(source, v)] == pytest.approx(sum(x <= v for x in vals) / len(vals))
    assert len(got) == len(set(r[0] for r in kept)) + len(set(r[1] for r in kept if r[1] is not None))


def test_fill_missing_values_counts_filled_cells(spark):
    from datetime import date

    measures = ["tmax", "precip"]
    obs = spark.createDataFrame(
        [("a", date(2020, 1, 1), 280.0, None), ("a", date(2020, 1, 2), None, None), ("b", date(2020, 1, 1), None, 0.5)],
        "station_id string, date date, tmax double, precip double")
    grid = spark.createDataFrame(
        [("a", date(2020, 1, 1), 281.0, 0.0), ("a", date(2020, 1, 2), 279.0, None)],
        "station_id string, date date, tmax double, precip double")
    out = {(r.station_id, r.date.day): (r.tmax, r.precip, r.n_filled)
           for r in G.fill_missing_values(obs, grid, measures).collect()}
    assert out == {("a", 1): (280.0, 0.0, 1), ("a", 2): (279.0, None, 1), ("b", 1): (None, 0.5, 0)}
