"""Packing documents into token sequences of a fixed capacity, by minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormcast.llm.tables import corpus_table, written
from stormcast.llm.tokens import encoder, tokenizer_path

END_OF_DOCUMENT = 2


def fullest_combination(counts: dict[int, int], space: int) -> dict[int, int]:
    """Lengths, with how often to take each, whose sum is as near to ``space`` as any choice from ``counts`` gets.

    Bit s of ``reach`` says that some choice sums to s. Longer lengths come first and
    the search ends once ``space`` itself is reached, so short ones are left for later.
    """
    reach, full = 1, (1 << space + 1) - 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted((n for n in counts if n <= space), reverse=True):
        left, take = min(counts[length], space // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & full
            left -= take
            take *= 2
        if reach >> space:
            break
    chosen: dict[int, int] = {}
    total = reach.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Which pieces share sequences: rows of ``length, first, last, each, sequence, place``.

    The pieces of one length are numbered from 0. Those from ``first`` up to, not
    including, ``last`` lie ``each`` to a sequence, from sequence number ``sequence``
    on, the first of them at ``place``. Every combination holds the longest piece left
    and is repeated until one of its lengths runs short, so the plan has a few
    thousand rows at most, however many pieces there are.
    """
    left, used = dict(counts), dict.fromkeys(counts, 0)
    plan, sequence = [], 0
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = fullest_combination(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // each for n, each in chosen.items())
        place = 0
        for length, each in sorted(chosen.items(), reverse=True):
            plan.append((length, used[length], used[length] + each * times, each, sequence, place))
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
            place += each * length
        sequence += times
    return plan


def _cut(path: str, capacity: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = encoder(path).encode(text or "") + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc, part, seen[length]))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]).astype(
                {"doc_id": "Int64"}
            )

    return cut


def pack(docs: DataFrame, capacity: int = 1024, tokenizer_folder: str | None = None) -> DataFrame:
    """Per piece of each row of ``docs`` (doc_id, text): its ids' checksum and its place in a sequence.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A
    document is its ids and an end mark. One longer than ``capacity`` is cut into full
    pieces, the remainder first. Null text counts as empty and is one end mark.
    Repeated rows are packed as often as they occur; other columns are ignored.

    Only the number of pieces of each length, ``capacity`` numbers at most, goes to the
    driver, which plans the sequences; each piece then finds its place from its rank
    among the pieces of its length.
    """
    spark = docs.sparkSession
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    cut = docs.select("doc_id", "text").mapInPandas(_cut(tokenizer_path(tokenizer_folder), capacity), schema)
    pieces = written(cut, "pieces")
    by_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        packing_plan(counts, capacity), "length long, first long, last long, each long, sequence long, place long"
    )
    ranked = pieces.join(by_task, ["length", "part"]).withColumn("rank", F.col("nth") + F.col("earlier"))
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first and rank < last")
    return placed.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence + (rank - first) div each as sequence_id",
        "place + (rank - first) % each * length as offset",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    return pack(corpus_table(spark, data_dir, "documents"))
