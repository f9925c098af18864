"""Each job with a DuckDB formulation returns the same rows as that SQL."""

import math
import os

import duckdb
import pandas as pd
import pytest

from stormcast.operators.reference_sql import REFERENCE_SQL
from stormcast.plans import jobs

TABLES = ["daily_records", "station_inventory", "grid_shards", "climate_raster", "climate_legend"]


def connect(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return c


def reads_grid(name):
    return "grid_shards" in REFERENCE_SQL[name]


def normal(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, (bool, int, float)):
        return float(v)
    return v


def rows_of(df: pd.DataFrame, cols):
    out = [tuple(normal(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return str(a) == str(b)


# The odd tables hold grid copies that disagree, which stops every grid job by design,
# so statements over the grid are compared on the smallest regular tables instead.
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, odd_dir, tiny_dir, name):
    folder = tiny_dir if reads_grid(name) else odd_dir
    want = connect(folder).execute(REFERENCE_SQL[name]).df()
    got = getattr(jobs, name)(spark, folder).toPandas()
    cols = list(want.columns)
    assert set(cols) <= set(got.columns), set(cols) - set(got.columns)
    a, b = rows_of(got, cols), rows_of(want, cols)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert all(same(x, y) for x, y in zip(ra, rb)), (ra, rb)


def test_reference_sql_also_rejects_disagreeing_grid_copies(odd_dir):
    with pytest.raises(duckdb.Error, match="grid copies disagree"):
        connect(odd_dir).execute(REFERENCE_SQL["combine_grid_shards"]).fetchall()
