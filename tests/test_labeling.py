import datetime as dt

import numpy as np
import pytest

from stormcast.operators import labeling as L


def panel(spark, rows):
    df = spark.createDataFrame(rows, "station_id string, date date, tmax double, tmin double, precip double, "
                                     "wind double, gust double")
    from pyspark.sql import functions as F
    return df.select("*", F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"))


def test_pools_wrap_new_year_and_skip_missing_leap_day(spark):
    rows = [("A", dt.date(2017, 12, 31), 10.0, 1.0, 0.0, 1.0, 2.0),
            ("A", dt.date(2018, 1, 1), 20.0, 2.0, 0.0, 1.0, 2.0),
            ("A", dt.date(2017, 2, 28), 5.0, 0.0, 0.0, 1.0, 2.0),
            ("A", dt.date(2019, 1, 1), 99.0, 9.0, 0.0, 1.0, 2.0)]
    thr = {(r["month"], r["day"]): r for r in L.daily_thresholds(panel(spark, rows)).collect()}
    assert (2, 29) not in thr
    assert (3, 2) in thr and (2, 26) in thr
    # 2018-01-01 pools 2017-12-31 (10) and 2018-01-01 (20); 2019 is outside the baseline.
    assert thr[(1, 1)]["tmax_threshold"] == pytest.approx(10 + 0.95 * 10)
    assert thr[(1, 1)]["tmin_threshold"] == pytest.approx(1 + 0.05 * 1)


def test_thresholds_match_brute_force(spark):
    rng = np.random.default_rng(3)
    start = dt.date(2015, 1, 1)
    rows = []
    for i in range(1500):
        d = start + dt.timedelta(days=i)
        v = None if i % 17 == 0 else float(np.round(rng.normal(20, 5), 1))
        rows.append(("S", d, v, v, v, v, v))
    got = {(r["month"], r["day"]): r["tmax_threshold"] for r in L.daily_thresholds(panel(spark, rows)).collect()}
    pools = {}
    for _, d, v, *_ in rows:
        if d.year > 2018:
            continue
        for k in range(-2, 3):
            s = d + dt.timedelta(days=k)
            pools.setdefault((s.month, s.day), []).append(v)
    for key, vals in pools.items():
        vals = [x for x in vals if x is not None]
        want = float(np.quantile(vals, 0.95)) if vals else None
        assert got[key] == pytest.approx(want, abs=1e-9)


def test_flags_are_strict_and_null_aware(spark):
    rows = [("A", dt.date(2010, 6, 1), 30.0, 10.0, 0.0, 1.0, None)]
    p = panel(spark, rows)
    thr = spark.createDataFrame([("A", 6, 1, 30.0, 10.0, 0.0, None, 5.0)],
                                "station_id string, month int, day int, tmax_threshold double, tmin_threshold double, "
                                "precip_threshold double, wind_threshold double, gust_threshold double")
    r = L.label_extremes(p, thr).first()
    assert r["extreme_tmax"] is False and r["extreme_tmin"] is False and r["extreme_precip"] is False
    assert r["extreme_wind"] is None and r["extreme_gust"] is None


def test_global_flags_false_on_missing(spark):
    rows = [("A", dt.date(2010, 6, d), v, 1.0, 0.0, 1.0, 1.0) for d, v in ((1, 30.0), (2, 30.1), (3, None))]
    p = panel(spark, rows)
    lab = L.label_extremes(p, L.daily_thresholds(p))
    g = spark.createDataFrame([("A", 30.0, 0.0, 0.0, 0.0, 0.0)],
                              "station_id string, global_tmax_threshold double, global_tmin_threshold double, "
                              "global_precip_threshold double, global_wind_threshold double, global_gust_threshold double")
    out = sorted(L.label_global_extremes(lab, g).select("date", "extreme_tmax_global").collect())
    assert [r[1] for r in out] == [False, True, False]
