import pytest
from pyspark.sql import functions as F

from stormcast.functions import parse as P


def one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_decimal_comma(spark):
    got = one(spark, ["12,5", "-0,4", " 3,0 ", "x", "nan", "", " ", "-", "--,-", "9999,9999,9", None, "7"],
              P.decimal_comma)
    assert got == [12.5, -0.4, 3.0, None, None, None, None, None, None, None, None, 7.0]


def test_precipitation(spark):
    df = spark.createDataFrame([(" Ip ",), ("Acum",), ("3,2",), (None,), ("ip",), ("x",)], "p string")
    v, t, a = P.precipitation("p")
    rows = [tuple(r) for r in df.select(v, t, a).collect()]
    assert rows == [(0.0, 1, 0), (None, 0, 1), (3.2, 0, 0), (None, 0, 0), (0.0, 1, 0), (None, 0, 0)]


def test_clock_and_hour(spark):
    assert one(spark, ["14:30", "00:00", "23:59", "24:00", "Varias", None, "7:05"], P.clock_minutes) == \
        [870, 0, 1439, None, None, None, 425]
    assert one(spark, ["00", "24", "25", "Varias", "7"], P.hour_minutes) == [0, 1440, None, None, 420]
    assert one(spark, ["Varias", "14:30", None], P.several_times) == [1, 0, 0]


def test_dms(spark):
    got = one(spark, ["385706N", "015145W", "0092419W", "38A706N", "385706", None, "0015145E"], P.dms_degrees)
    assert got[0] == pytest.approx(38.951667, abs=1e-6)
    assert got[1] == pytest.approx(-1.8625, abs=1e-9)
    assert got[2] == pytest.approx(-(9 + 24 / 60 + 19 / 3600))
    assert got[3:6] == [None, None, None]
    assert got[6] == pytest.approx(1.8625)


def test_wind_direction(spark):
    df = spark.createDataFrame([("88",), ("99",), ("35",), (None,), ("x",)], "d string")
    v, f = P.wind_direction("d")
    assert [tuple(r) for r in df.select(v, f).collect()] == [(None, 0), (None, 1), (35.0, 0), (None, 0), (None, 0)]


def test_strict_date_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2024-01-05",)], "d string")
    assert df.select(P.strict_date("d")).first()[0].isoformat() == "2024-01-05"
    bad = spark.createDataFrame([("2024-02-30",)], "d string")
    with pytest.raises(Exception):
        bad.select(P.strict_date("d")).collect()


def test_canonical_province(spark):
    got = one(spark, ["ILLES BALEARS", "STA. CRUZ DE TENERIFE", "illes balears", "TOLEDO"], P.canonical_province)
    assert got == ["BALEARES", "SANTA CRUZ DE TENERIFE", "illes balears", "TOLEDO"]


AWKWARD_TEXT = [
    "1", "1.", ".5", "+.5", "-.5", "-0", "007", "1.2.3", "+", "-", ".", "", "+-1", "1-", "1e5", "1E5", "1d", "1f",
    "NaN", "Infinity", "0x1p3", "1 2", "12,5", "١٢", "12:30", "1:05", "9:5", "123:45", "1::2", ":123", "24:00",
    "23:59", "00:00", "12:3a", "1:234", "12:345", None,
]


def test_character_checks_accept_exactly_the_patterns(spark):
    import re

    df = spark.createDataFrame([(t,) for t in AWKWARD_TEXT], "t string")
    rows = df.select("t", P.decimal_comma("t").alias("d"), P.clock_minutes("t").alias("m")).collect()
    for r in rows:
        s = None if r.t is None else r.t.strip().replace(",", ".")
        want_d = float(s) if s is not None and re.fullmatch(P.DECIMAL_PATTERN[1:-1], s) else None
        assert r.d == want_d, r
        c = None if r.t is None else re.fullmatch(P.CLOCK_PATTERN[1:-1], r.t.strip())
        want_m = None
        if c and int(c.group(1)) <= 23 and int(c.group(2)) <= 59:
            want_m = int(c.group(1)) * 60 + int(c.group(2))
        assert r.m == want_m, r
