"""Exact top-k inner products: blocks of vectors visited in order of their upper bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormcast.llm.tables import corpus_table, written

BLOCK_ROWS = 2048
BLOCKS_PER_TASK = 32
SCALE = 64


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of up to ``BLOCK_ROWS`` rows as one row each: their ids and their whole-number vectors, end to end."""
    ids, vectors = [], []

    def block() -> pd.DataFrame:
        width = max(map(len, vectors))
        matrix = np.zeros((len(vectors), width))
        for row, vector in zip(matrix, vectors):
            row[: len(vector)] = np.floor(SCALE * vector.astype(np.float64))
        return pd.DataFrame({"ids": [np.array(ids, np.int64).tobytes()], "width": [width], "matrix": [matrix.tobytes()]})

    for batch in batches:
        for vec_id, vector in zip(batch["vec_id"], batch["embedding"]):
            ids.append(vec_id)
            vectors.append(np.asarray(vector))
            if len(ids) == BLOCK_ROWS:
                yield block()
                ids, vectors = [], []
    if ids:
        yield block()


def _matrix(row, width: int) -> np.ndarray:
    own = np.frombuffer(row.matrix).reshape(-1, row.width) if row.width else np.zeros((len(row.ids) // 8, 0))
    return np.pad(own, ((0, 0), (0, width - row.width)))


def _best(k: int):
    def best(queries: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        """Each query's ``k`` best of these blocks. A query stops at the first block whose bound is below its k-th score."""
        found = []
        width = int(max(queries["width"].max(), blocks["width"].max())) if len(queries) and len(blocks) else 0
        forward = [(np.frombuffer(b.ids, np.int64), _matrix(b, width)) for b in blocks.itertuples()] if len(queries) else []
        for group in queries.itertuples() if forward else ():
            q, query_ids = _matrix(group, width), np.frombuffer(group.ids, np.int64)
            high, low = np.array([m.max(0) for _, m in forward]), np.array([m.min(0) for _, m in forward])
            bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
            order = np.argsort(-bounds, axis=1, kind="stable")
            kth = np.full(len(q), -np.inf)
            top = np.empty((3, 0))
            kept_ids = np.empty(0, np.int64)
            for rank in range(len(forward)):
                block_of = order[:, rank]
                open_ = bounds[np.arange(len(q)), block_of] >= kth
                if not open_.any():
                    break
                parts, part_ids = [top], [kept_ids]
                for b in np.unique(block_of[open_]):
                    who = np.nonzero(open_ & (block_of == b))[0]
                    ids, vectors = forward[b]
                    scores = q[who] @ vectors.T
                    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(who), -np.inf)
                    i, j = np.nonzero(scores >= np.maximum(least, kth[who])[:, None])
                    parts.append(np.array([who[i], scores[i, j], np.zeros(len(i))]))
                    part_ids.append(ids[j])
                top, kept_ids = np.hstack(parts), np.concatenate(part_ids)
                sort = np.lexsort((kept_ids, -top[1], top[0]))
                top, kept_ids = top[:, sort], kept_ids[sort]
                place = np.arange(len(sort)) - np.searchsorted(top[0], top[0])
                top, kept_ids, place = top[:, place < k], kept_ids[place < k], place[place < k]
                full = place == k - 1
                kth[top[0, full].astype(int)] = top[1, full]
            who = top[0].astype(int)
            own = np.einsum("ij,ij->i", q, q)
            found.append(
                pd.DataFrame(
                    {"query_set": group.query_set, "query_row": who, "query_id": query_ids[who], "own_score": own[who].astype(np.int64), "vec_id": kept_ids, "score": top[1].astype(np.int64)}
                )
            )
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in _FOUND.replace(" long", "").split(", ")})

    return best


_FOUND = "query_set long, query_row long, query_id long, own_score long, vec_id long, score long"


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row marked by ``is_query`` the ``k`` best other rows.

    ``vectors`` has vec_id and embedding; the score is the inner product of the vectors
    scaled by 64 and rounded down, and must stay below 2 ** 53. Ties go to the smaller
    vec_id. Rows whose id or vector is null, or whose vector holds a null or non-finite
    component, take no part. A shorter vector counts as padded with zeros. Repeated
    rows are candidates, and queries, as often as they occur; only a query's own row is
    left out. Other columns are ignored.

    Rows are packed into blocks by ranges of vec_id. Sets of queries meet sets of blocks,
    so a task holds a bounded number of both.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(sound)
    packed = "ids binary, width int, matrix binary"
    ordered = rows.select("vec_id", "embedding").repartitionByRange("vec_id").sortWithinPartitions("vec_id")
    blocks = written(ordered.mapInPandas(_packed, packed).withColumn("block", F.monotonically_increasing_id()), "blocks")
    asked = rows.where(is_query).select("vec_id", "embedding")
    query_sets = asked.repartition(max(1, -(-asked.count() // BLOCK_ROWS)))
    queries = written(query_sets.mapInPandas(_packed, packed).withColumn("query_set", F.monotonically_increasing_id()), "queries")
    shards = max(1, -(-blocks.count() // BLOCKS_PER_TASK))
    sets = [r["query_set"] for r in queries.select("query_set").collect()]
    blocks = blocks.withColumn("shard", F.pmod(F.xxhash64("block"), F.lit(shards))).drop("block")
    blocks = blocks.withColumn("with_set", F.explode(F.lit(sets).cast("array<long>")))
    queries = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    near = queries.groupBy("query_set", "shard").cogroup(blocks.groupBy("with_set", "shard")).applyInPandas(_best(k + 1), _FOUND)
    query = Window.partitionBy("query_set", "query_row")
    near = near.withColumn("own", (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own_score")))
    near = near.withColumn("nth", F.row_number().over(query.orderBy(F.desc("own"), "vec_id"))).where("not (own and nth = 1)")
    near = near.withColumn("rank", F.row_number().over(query.orderBy(F.desc("score"), "vec_id")))
    return near.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
