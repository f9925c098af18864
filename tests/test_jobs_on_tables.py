"""Whole-table properties of the jobs on the small landed tables."""

import os

import pytest
from pyspark.sql import functions as F

from stormcast.operators import grid as G
from stormcast.plans import jobs
from stormcast.plans.pipelines import Pipeline


def test_panel_has_one_row_per_key_and_latest_delivery(spark, odd_dir):
    p = Pipeline(spark, odd_dir)
    panel = p.panel
    assert panel.count() == panel.select("station_id", "date").distinct().count()
    raw_keys = p.records.select("indicativo", "fecha").distinct().count()
    assert panel.count() == raw_keys
    assert len(panel.columns) == 40


def test_labelled_rows_equal_panel_rows(spark, tiny_dir):
    p = Pipeline(spark, tiny_dir)
    assert p.labelled.count() == p.panel.count()


def test_regional_panel_is_gapless_and_keeps_observations(spark, data_root):
    p = Pipeline(spark, os.path.join(data_root, "sf0.01"))
    reg = p.regional
    spine = p.region_spine
    assert reg.count() == spine.count() == reg.select("station_id", "date").distinct().count()
    obs = p.region_observed.select("station_id", "date", F.col("tmax").alias("o"))
    joined = reg.filter(F.col("source") == "station").join(obs, ["station_id", "date"])
    assert joined.filter(F.col("o").isNotNull() & (F.col("o") != F.col("tmax"))).count() == 0


def test_disagreeing_grid_copies_stop_the_job(spark, odd_dir):
    # The odd tables repeat some grid keys with different values.
    with pytest.raises(Exception, match="grid copies disagree"):
        jobs.combine_grid_shards(spark, odd_dir).count()


def test_fill_never_changes_observed_values(spark, tiny_dir):
    p = Pipeline(spark, tiny_dir)
    filled = G.fill_missing_values(p.region_observed, p.region_grid)
    j = filled.alias("f").join(p.region_observed.alias("o"), ["station_id", "date"])
    for m in G.FILLED_MEASURES:
        assert j.filter(F.col(f"o.{m}").isNotNull() & (F.col(f"o.{m}") != F.col(f"f.{m}"))).count() == 0


def test_feature_views(spark, tiny_dir):
    kinds = jobs.feature_view(spark, tiny_dir)
    counts = {r["view"]: r["count"] for r in kinds.groupBy("view").count().collect()}
    assert counts == {"minimal": 28, "curated": 100}
    minimal = {r["column"] for r in kinds.filter("view = 'minimal'").collect()}
    curated = {r["column"] for r in kinds.filter("view = 'curated'").collect()}
    assert minimal <= curated


def test_parquet_roundtrip_keeps_types(spark, tiny_dir):
    p = Pipeline(spark, tiny_dir)
    back = jobs.parquet_roundtrip(spark, tiny_dir)
    assert back.dtypes == p.panel.dtypes
    assert back.exceptAll(p.panel).count() == 0 and p.panel.exceptAll(back).count() == 0


def test_incremental_append_converges(spark, tiny_dir, tmp_path):
    from stormcast.sources.incremental import incremental_append
    p = Pipeline(spark, tiny_dir)
    store = str(tmp_path / "store")
    files = [r[0] for r in p.records.select("batch_file").distinct().collect()]
    half = set(files[: len(files) // 2])
    first = p.records.filter(F.col("batch_file").isin(list(half)))
    rest = p.records.filter(~F.col("batch_file").isin(list(half)))
    incremental_append(spark, rest, p.stations, store)
    incremental_append(spark, first, p.stations, store)
    out = incremental_append(spark, p.records, p.stations, store)
    assert out.count() == out.select("station_id", "date").distinct().count()
    assert out.select("station_id", "date").exceptAll(p.panel.select("station_id", "date")).count() == 0
    assert p.panel.select("station_id", "date").exceptAll(out.select("station_id", "date")).count() == 0


def test_stream_ingest_equals_batch(spark, tiny_dir, tmp_path):
    from stormcast.streaming.ingest import ingest_stream
    p = Pipeline(spark, tiny_dir)
    src = str(tmp_path / "landed")
    p.records.repartition(4, "batch_file").write.parquet(src)
    out = ingest_stream(spark, src, p.stations, str(tmp_path / "log"), str(tmp_path / "ckpt"), files_per_batch=1)
    again = ingest_stream(spark, src, p.stations, str(tmp_path / "log"), str(tmp_path / "ckpt"), files_per_batch=1)
    assert out.exceptAll(p.panel).count() == 0 and p.panel.exceptAll(out).count() == 0
    assert again.count() == out.count()
