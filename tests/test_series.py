import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormcast.operators import series as S


def seq(spark, col, values, typ="double"):
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"station_id string, date date, {col} {typ}")


def ordered(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def test_horizon_and_strict_targets(spark):
    df = seq(spark, "tmax_ex_today", [0, 0, 1, 0, 0], "int")
    out = df.select("date", S.horizon_target_columns(["tmax"], [3])["target_tmax_3"].alias("t"))
    assert ordered(out, "t") == [1, 1, 0, 0, 0]
    df = seq(spark, "extreme_tmax", [False, False, True, False, False], "boolean")
    out = df.select("date", S.strict_target_columns(["tmax"], [3])["target_tmax_3"].alias("t"))
    assert ordered(out, "t") == [1, 1, None, None, None]


def test_rolling_needs_full_window(spark):
    df = seq(spark, "tmax", [1.0, 2.0, 3.0, None, 5.0])
    out = df.select("date", S.rolling_columns(["tmax"], [3])["tmax_roll_3_mean"].alias("m"))
    assert ordered(out, "m") == [None, None, 2.0, None, None]


def test_ewma_with_nulls(spark):
    df = seq(spark, "tmax", [1.0, 2.0, None, 4.0])
    out = S.add_ewma(df, ["tmax"], [3])
    assert ordered(out, "tmax_ewma_3") == pytest.approx([1.0, 1.666667, 1.666667, 3.363636], abs=1e-6)


def test_rows_since_extreme_and_rain(spark):
    df = S.with_row_number(seq(spark, "tmax_ex_today", [0, 1, 0, 0, 1], "int"))
    out = df.select("date", S.history_columns(["tmax"])["days_since_tmax_ex"].alias("d"))
    assert ordered(out, "d") == [None, 0, 1, 2, 0]
    df = S.with_row_number(seq(spark, "precip", [0.0, 2.0, 0.0, None, 0.0]))
    out = df.select("date", S.days_since_rain_column().alias("d"))
    assert ordered(out, "d") == [None, 0, 1, 0, 1]


def test_episodes(spark):
    df = seq(spark, "extreme_tmax", [True, True, None, True, False, True], "boolean")
    out = S.extreme_episodes(df, ["tmax"])
    assert sorted(r["length"] for r in out.collect()) == [1, 1, 2]


def test_regularize_fills_three_days_on_the_line(spark):
    rows = [("A", dt.date(2020, 1, 1), 0.0), ("A", dt.date(2020, 1, 6), 10.0)]
    df = spark.createDataFrame(rows, "station_id string, date date, tmax double")
    out = S.regularize_daily(df, "tmax")
    assert ordered(out, "value") == [0.0, 2.0, 4.0, 6.0, 10.0]


def test_purge_split_edges(spark):
    df = seq(spark, "split", ["train", "train", "train", "val", "val"], "string")
    kept = S.purge_split_edges(df, 1)
    assert [r["split"] for r in kept.orderBy("date").collect()] == ["train", "train", "val"]
    assert sorted(r["date"].day for r in kept.collect()) == [1, 2, 4]


def test_later_rows_never_change_earlier_features(spark):
    a = seq(spark, "tmax", [1.0, 5.0, 2.0, 8.0, 3.0, 4.0])
    b = seq(spark, "tmax", [1.0, 5.0, 2.0, 8.0, 30.0, -4.0])
    cols = {**S.rolling_columns(["tmax"], [3]), **S.lag_columns(["tmax"], [1])}
    fa = a.select("date", *[c.alias(n) for n, c in cols.items()]).orderBy("date").collect()[:4]
    fb = b.select("date", *[c.alias(n) for n, c in cols.items()]).orderBy("date").collect()[:4]
    assert fa == fb
    ea = S.add_ewma(a, ["tmax"], [7]).orderBy("date").collect()[:4]
    eb = S.add_ewma(b, ["tmax"], [7]).orderBy("date").collect()[:4]
    assert [r["tmax_ewma_7"] for r in ea] == [r["tmax_ewma_7"] for r in eb]


def test_ewma_matches_its_definition_over_long_gaps(spark):
    values = [float(i % 7) if i < 40 or i % 5 else None for i in range(700)]
    values[100:420] = [None] * 320
    out = ordered(S.add_ewma(seq(spark, "tmax", [None, *values]), ["tmax"], [14]), "tmax_ewma_14")
    r, total, weight, expected = 1 - 2 / 15, 0.0, 0.0, [None]
    for v in values:
        total, weight = r * total + (v or 0.0), r * weight + (v is not None)
        expected.append(total / weight)
    assert out[0] is None
    assert out[1:] == pytest.approx(expected[1:], rel=1e-12)


def test_outages_lie_between_a_stations_rows(spark):
    days = [("A", dt.date(2021, 3, d)) for d in (1, 2, 5, 7)] + [("B", dt.date(2020, 12, 30)), ("B", dt.date(2021, 1, 2)), ("C", dt.date(2021, 1, 1))]
    out = S.station_outages(spark.createDataFrame(days, "station_id string, date date"))
    assert sorted(map(tuple, out.collect())) == [
        ("A", dt.date(2021, 3, 3), dt.date(2021, 3, 4), 2),
        ("A", dt.date(2021, 3, 6), dt.date(2021, 3, 6), 1),
        ("B", dt.date(2020, 12, 31), dt.date(2021, 1, 1), 2),
    ]
