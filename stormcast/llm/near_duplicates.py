"""Near-duplicate documents: an LSH forest and, where it is crowded, an exact join propose pairs; full shingle sets confirm them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcast.llm.components import connected_components
from stormcast.llm.shingles import SIGNATURE_SIZE, WordHashes, minhash, shingle_hashes
from stormcast.llm.tables import corpus_table, written

ORDERS = 40
"""Sorted orders of the signatures; each reads its own choice of ``DEPTH`` signature values."""
DEPTH = 8
LEAST_PREFIX = 4
"""Neighbours in an order are candidates when they share at least this many leading values."""
REACH = 16
"""How far along an order a document looks; crowded regions are thereby searched at greater depth."""
MOST_OPEN = 9
"""Orders in which a set may miss partners; the others find a pair 80 % alike but for 1 in 10 million. Beyond, the exact join looks."""
RANKED_SETS = 2_000
RANKED_SHINGLES = 100_000
"""Common shingles, counted over some sets, come last in the exact join. This saves time and changes no result."""
ESTIMATE_MARGIN = 0.18
"""Over four standard errors of the signature's estimate near a similarity of 0.8."""


def _sketches(width: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_hashes(text, width, words)
                if len(shingles):
                    rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), minhash(shingles).tobytes()))
                else:
                    rows.append((0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"]).assign(doc_id=batch["doc_id"].array)

    return sketch


def _sets(width: int):
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            found = [shingle_hashes(text, width, words) for text in batch["text"]]
            yield pd.DataFrame(
                {"set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in found], "shingles": [s.view(np.int64) for s in found]}
            )

    return sets


def _in_orders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per class and order: the order's number and its leading signature values as a sortable key."""
    chosen = [np.random.default_rng(i).permutation(SIGNATURE_SIZE)[:DEPTH] for i in range(ORDERS)]
    for batch in batches:
        if len(batch):
            signatures = np.frombuffer(b"".join(batch["signature"]), ">u2").reshape(len(batch), SIGNATURE_SIZE)
            for i, columns in enumerate(chosen):
                keys = np.ascontiguousarray(signatures[:, columns]).tobytes()
                step = 2 * DEPTH
                yield pd.DataFrame(
                    {"place": [bytes([i]) + keys[k : k + step] for k in range(0, len(keys), step)], "set_key": batch["set_key"]}
                )


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs at most ``REACH`` rows apart in the sorted rows that share a long enough prefix.

    Of rows that both share it with one farther away, only next neighbours are paired.
    Rows that share it with one farther away, or with the first or last row, whose
    neighbours may be in another partition, are returned with the order's number in ``open``.
    """
    tail = pd.DataFrame({"place": [], "set_key": []})
    least = 1 + 2 * LEAST_PREFIX
    first = None
    for batch in batches:
        rows = pd.concat([tail, batch], ignore_index=True)
        prefixes = np.array([p[:least] for p in rows["place"]], dtype=f"V{least}")
        keys = rows["set_key"].to_numpy()
        beyond = np.nonzero(prefixes[REACH + 1 :] == prefixes[: -REACH - 1])[0]
        crowded = np.isin(np.arange(len(rows)), np.union1d(beyond, beyond + REACH + 1))
        for step in range(1, min(REACH + 1, len(rows) - 1) + 1):
            at = np.nonzero(prefixes[step:] == prefixes[:-step])[0]
            at = at[at + step >= len(tail)]
            if 1 < step <= REACH:
                at = at[~(crowded[at] & crowded[at + step])]
            if len(at) and step <= REACH:
                yield pd.DataFrame({"a": keys[at], "b": keys[at + step], "open": None})
            elif len(at):
                yield _open(rows.iloc[np.union1d(at, at + step)])
        if len(rows):
            first = prefixes[0] if first is None else first
            yield _open(rows[prefixes == first])
        tail = rows.tail(REACH + 1)
    if len(tail):
        yield _open(tail[[p[:least] == tail["place"].iloc[-1][:least] for p in tail["place"]]])


def _open(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"a": rows["set_key"], "b": None, "open": [p[:1] for p in rows["place"]]})


def _searched(classes: DataFrame) -> DataFrame:
    """``(a, b, open)``: neighbouring classes with a < b, and the orders in which class ``a`` has more than it was compared with."""
    places = classes.select("set_key", "signature").mapInPandas(_in_orders, "place binary, set_key binary")
    places = written(places, "orders")
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        places.repartitionByRange(parts, "place", "set_key")
        .sortWithinPartitions("place", "set_key")
        .mapInPandas(_neighbours, "a binary, b binary, open binary")
        .select(F.least("a", "b").alias("a"), F.when(F.col("b").isNotNull(), F.greatest("a", "b")).alias("b"), "open")
        .distinct()
    )


def _candidates(pairs: DataFrame, classes: DataFrame, least_similarity: float) -> DataFrame:
    """``(a, b, estimate)`` for the pairs of classes whose signatures and sizes allow the similarity."""
    values = classes.select("set_key", "n_shingles", F.hex("signature").alias("signature"))
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("set_key").alias(side), F.struct("n_shingles", "signature").alias(f"of_{side}")), side)
    agreeing = " + ".join(
        f"int(substr(of_a.signature, {i}, 4) = substr(of_b.signature, {i}, 4))" for i in range(1, 4 * SIGNATURE_SIZE, 4)
    )
    return pairs.select(
        "a",
        "b",
        (F.expr(agreeing) / SIGNATURE_SIZE).alias("estimate"),
        (F.least("of_a.n_shingles", "of_b.n_shingles") / F.greatest("of_a.n_shingles", "of_b.n_shingles")).alias("ratio"),
    ).where((F.col("estimate") >= least_similarity - ESTIMATE_MARGIN) & (F.col("ratio") >= least_similarity - 1e-9)).drop("ratio")


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs whose full sets have 100 * intersection >= ``least_percent`` * union."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_key").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    pairs = pairs.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("both"))
    return pairs.where(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * least_percent).select("a", "b")


def _common_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of ``RANKED_SETS`` sets hold, sorted, and in how many they are."""
    some = sets.select("set_key").orderBy("set_key").limit(RANKED_SETS)
    counts = sets.join(F.broadcast(some), "set_key", "left_semi").select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    rows = counts.where("count > 2").orderBy(F.desc("count"), "shingle").limit(RANKED_SHINGLES).collect()
    found = np.array(sorted((r["shingle"], r["count"]) for r in rows), np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _rarest(common: tuple[np.ndarray, np.ndarray], least_percent: int):
    """The shingles of each set among which the first one shared with a similar set must be, rarest first."""
    known, counts = common

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group, shingles in zip(batch["set_key"], batch["group"], batch["shingles"]):
                shingles, n = np.asarray(shingles, np.int64), len(shingles)
                count = np.zeros(n, np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    count = np.where(known[at] == shingles, counts[at], 0)
                first = shingles[np.lexsort((shingles, count))][: n + 1 + -least_percent * n // 100]
                left = n - np.arange(len(first))
                yield pd.DataFrame({"shingle": first, "set_key": key, "group": group, "n": n, "left": left})

    return rarest


def _exact_candidates(sets: DataFrame, least_percent: int) -> DataFrame:
    """``(a, b)``: every pair of ``sets`` (set_key, group, shingles) in different groups that can be similar enough.

    With all shingles in one order, rarest first, two sets share at most what is left of
    either from their first common shingle on. So that shingle stands early in both, and
    earlier still in the smaller set. Groups are matched before their sets, so that a
    large group is not compared with itself.
    """
    schema = "shingle long, set_key binary, group binary, n long, left long"
    larger = written(sets.mapInPandas(_rarest(_common_shingles(sets), least_percent), schema), "rarest-shingles")
    smaller = larger.where(F.col("left") * (100 + least_percent) >= F.col("n") * 2 * least_percent)
    sides = []
    for side, rows in (("a", smaller), ("b", larger)):
        bounds = rows.groupBy("shingle", "group").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("left").alias("left"))
        sides.append(bounds.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("group", "least", "most", "left")]))
    allowed = f"least_a <= most_b and 100 * most_a >= {least_percent} * least_b and {100 + least_percent} * least(left_a, left_b) >= {least_percent} * (least_a + least_b)"
    pairs = sides[0].join(sides[1], "shingle").where(f"group_a <> group_b and {allowed}").select("shingle", "group_a", "group_b")
    for side, rows in (("a", smaller), ("b", larger)):
        names = {"set_key": side, "group": f"group_{side}", "n": f"n_{side}", "left": f"left_{side}"}
        pairs = pairs.join(rows.withColumnsRenamed(names), ["shingle", f"group_{side}"])
    pairs = pairs.where(re.sub("(least|most)_", "n_", allowed))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _merged(groups: DataFrame, pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """``groups`` (set_key, group) after joining those between which one of ``pairs`` is confirmed."""
    for side in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("set_key").alias(side), F.col("group").alias(f"group_{side}")), side)
    pairs = written(pairs.where("group_a <> group_b"), "open-pairs")
    links = pairs.join(_confirmed(pairs.select("a", "b"), sets, least_percent), ["a", "b"], "left_semi")
    return _renamed(groups, connected_components(links.select(F.col("group_a").alias("u"), F.col("group_b").alias("v"))))


def _renamed(groups: DataFrame, components: DataFrame) -> DataFrame:
    found = groups.join(components.withColumnRenamed("node", "group"), "group", "left")
    return written(found.select("set_key", F.coalesce("component", "group").alias("group")), "groups")


def near_duplicates(docs: DataFrame, width: int = 5, least_percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``least_percent`` / 100; ``component_id`` is the smallest
    doc_id reachable over links, and ``kept`` marks the document that bears it.

    Equal sets form one class first, so copies cost nothing further. Classes are sorted
    by several choices of their MinHash values; neighbours with a long common prefix
    are candidates. Each class is checked against its likeliest partner, then
    whatever candidates still lie in different components are checked too. Classes with
    more such neighbours than an order compares are joined exactly on their rarest shingles.

    Null, empty and blank texts have no shingles and are linked with nothing. Rows
    repeated under one doc_id share its component and are all kept or all dropped. A
    null doc_id never names a component that holds another id. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = written(
        docs.mapInPandas(_sketches(width), "n_shingles long, set_key binary, signature binary, doc_id long"), "sketches"
    )
    classes = written(
        sketches.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "classes",
    )
    searched = written(_searched(classes), "neighbours")
    pairs = written(_candidates(searched.where("b is not null").select("a", "b"), classes, least_percent / 100), "candidates")
    crowded = searched.where("b is null").groupBy(F.col("a").alias("set_key")).count().where(F.col("count") > MOST_OPEN).select("set_key")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).unionByName(crowded).distinct()
    ids = classes.join(needed, "set_key", "left_semi").select(F.col("first_id").alias("doc_id"))
    sets = docs.join(ids, "doc_id", "left_semi").mapInPandas(_sets(width), "set_key binary, shingles array<long>")
    sets = written(sets.groupBy("set_key").agg(F.first("shingles").alias("shingles")), "sets")

    likeliest = pairs.groupBy("b").agg(F.max_by("a", F.struct("estimate", "a")).alias("a"))
    links = _confirmed(likeliest, sets, least_percent).select(F.col("a").alias("u"), F.col("b").alias("v"))
    groups = _renamed(classes.select("set_key", F.col("set_key").alias("group")), connected_components(links))
    groups = _merged(groups, pairs.select("a", "b").join(likeliest, ["a", "b"], "left_anti"), sets, least_percent)
    crowded = written(sets.join(crowded, "set_key", "left_semi").join(groups, "set_key"), "crowded")
    if not crowded.isEmpty():
        groups = _merged(groups, _exact_candidates(crowded, least_percent), sets, least_percent)

    found = classes.select("set_key", "first_id").join(groups, "set_key")
    names = found.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = found.join(names, "group").select("set_key", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, on two-word shingles."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"), width=2)
