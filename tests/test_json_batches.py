"""JSON batch files with awkward text, unknown keys and broken ends. All records are made up for the tests."""

import json

import pytest

from stormcast.sources.tables import RAW_TEXT_FIELDS, ingest_json_batches

RECORDS = [
    {"fecha": "2024-01-01", "indicativo": "0016A", "nombre": ' PEÑA "ALTA", N. ', "tmax": "12,5", "prec": "Ip", "dir": "99"},
    {"tmax": "", "extra": {"deep": [1]}, "indicativo": "0016A", "prec": "nan", "sol": None, "fecha": "2024-01-02"},
]


def test_text_stays_as_delivered(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "daily_a.json").write_text(json.dumps([*RECORDS, RECORDS[0]], ensure_ascii=False, indent=1))
    (tmp_path / "landed" / "daily_b.json").write_text(json.dumps(RECORDS[:1]))
    (tmp_path / "landed" / "daily_c.json").write_text("[]")
    found = ingest_json_batches(spark, f"{tmp_path}/landed", f"{tmp_path}/table")
    assert found.columns == [*RAW_TEXT_FIELDS, "batch_file"]
    want = [(r, "daily_a.json") for r in [*RECORDS, RECORDS[0]]] + [(RECORDS[0], "daily_b.json")]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((*(r.get(c) for c in RAW_TEXT_FIELDS), f)) for r, f in want)


@pytest.mark.parametrize("broken", ['[{"fecha": "2024-01-01"}, {"fecha": "2024', '[{"fecha": "2024-01-01"} {"fecha": "2024-01-02"}]', "<html>busy</html>"])
def test_a_broken_file_stops_the_job(spark, tmp_path, broken):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "daily_a.json").write_text(json.dumps(RECORDS))
    (tmp_path / "landed" / "daily_b.json").write_text(broken)
    with pytest.raises(Exception, match="(?i)malformed"):
        ingest_json_batches(spark, f"{tmp_path}/landed", f"{tmp_path}/table").count()
