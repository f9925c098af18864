"""Repair of conversations whose turns are blank, repeated, cut off, missing or said by the wrong role."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcast.llm.edit_costs import cheapest_edits
from stormcast.llm.tables import written

WHITE_SPACE = " \t\n\x0b\f\r"
PART_BITS = 33
"""The ids that Spark numbers rows with hold the partition above these bits and a count within it below."""


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns in order, numbered by ``at``, each with the symbol of its role and fault.

    Equal turns of one conversation meet once, to tell the first from its copies. Then
    the rows are dealt out by ranges of conversation and turn, so a very long conversation
    spreads over many tasks.
    """
    blank = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("copy", F.row_number().over(copies))
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 16)).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    said, first = F.rtrim("text", F.lit(WHITE_SPACE)), F.substring("role", 1, 1)
    kind = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    fault = F.when(said == "", 3).when(F.col("copy") > 1, 2).when(F.right(said, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    symbol = F.lower(F.hex(4 * kind + fault))
    return written(rows.select("conv_id", "turn", "role", "text", symbol.alias("symbol"), F.monotonically_increasing_id().alias("at")), "turns")


def _sequences(rows: DataFrame) -> DataFrame:
    """Per conversation its turns' symbols as one string, and where in ``at`` they lie: one stretch for each partition."""
    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "symbol"))), lambda x: x.symbol), "")
    stretches = rows.groupBy("conv_id", F.shiftright("at", PART_BITS).alias("part")).agg(F.min("at").alias("first"), in_order.alias("symbols"))
    whole = stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "symbols"))).alias("stretches"))
    return whole.select(
        "conv_id",
        F.transform("stretches", lambda x: F.struct(x.first, F.length(x.symbols).alias("n"))).alias("stretches"),
        F.array_join(F.transform("stretches", lambda x: x.symbols), "").alias("symbols"),
    )


def _edits(symbols: pd.Series) -> pd.DataFrame:
    found = cheapest_edits(symbols)
    return pd.DataFrame([found[s] for s in symbols], columns=["cost", "audit"])


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every turn that a repaired conversation has: its place, where its text comes from, and its new role if any."""
    for batch in batches:
        owner, places, sources, roles = [], [], [], []
        for i, (stretches, symbols, audit) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("stretches", "symbols", "audit")))):
            edits = np.frombuffer(audit.encode(), "S1")
            stays, inserted = edits != b"D", edits == b"I"
            place, row = np.cumsum(stays) - 1, np.cumsum(~inserted) - 1
            at = np.concatenate([np.arange(s["first"], s["first"] + s["n"]) for s in stretches])
            source = np.where(inserted, -1 - at[0] - place, at[row.clip(0)])  # inserted turns match no row, each by a number of its own
            opener = int(stays.any() and edits[stays.argmax()] == b"K" and symbols[row[stays.argmax()]] in "0123")
            role = np.where(edits == b"K", None, np.array(["user", "assistant"], object)[(place + opener) % 2])
            owner.append(np.full(int(stays.sum()), i))
            places.append(place[stays])
            sources.append(source[stays])
            roles.append(role[stays])
        if owner:
            columns = [batch.column("conv_id").take(pa.array(np.concatenate(owner))), *(pa.array(np.concatenate(x), pa.int64()) for x in (places, sources))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(roles), pa.string())], ["conv_id", "position", "at", "new_role"])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finds the faults of conversations and repairs each at the lowest cost.

    ``turns`` has conv_id, turn, role and text; nulls in role and text count as one
    space, and other columns are ignored. Turns are taken in the order of their
    numbers, nulls first; those with one number in the order of role and text.

    A turn is blank without a visible character, else a duplicate if role and text were
    said before in the conversation, else truncated if it does not end in ``.``, ``!``
    or ``?``. Afterwards an optional system turn is followed by user and assistant by
    turns, or nothing is left. Giving a turn one of these two roles costs 2, deleting it 3, inserting an
    empty one 2; a truncated turn that stays costs 1. Blank turns and duplicates must go.

    Returns a report, ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``, and
    the repaired turns, ``conv_id, position, role, text``. ``gaps`` counts numbers missing
    between the first and the last turn, ``illegal`` neighbours whose roles may not follow each other,
    and ``audit`` spells the edits: K(eep), R(ole), D(elete), I(nsert). Both are empty for an empty table.

    Tasks work on stretches of turns, however long a conversation is. Only its symbols and
    edits, one byte for each turn, come together in one row.
    """
    rows = _ordered(turns)
    edits = F.pandas_udf(_edits, "cost long, audit string")
    repairs = written(_sequences(rows).withColumn("edits", edits("symbols")).select("conv_id", "stretches", "symbols", "edits.*"), "repairs")
    gaps = rows.groupBy(F.col("conv_id").alias("of")).agg(F.expr("coalesce(max(turn) - min(turn) + 1 - count(distinct turn), 0)").alias("gaps"))
    n_of = lambda symbols: f"cast(length(symbols) - length(translate(symbols, '{symbols}', '')) as long)"
    legal = "regexp_count(translate(symbols, '0123456789abcdef', 'ssssuuuuaaaa....'), '(?=su|ua|au)')"
    report = repairs.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).selectExpr(
        "conv_id",
        "gaps",
        f"{n_of('37bf')} as blank",
        f"{n_of('26ae')} as duplicate",
        f"{n_of('159d')} as truncated",
        f"cast(length(symbols) - 1 - {legal} as long) as illegal",
        "cost",
        "audit",
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    placed = repairs.select("conv_id", "stretches", "symbols", "audit").mapInArrow(_placed, f"conv_id {id_type}, position long, at long, new_role string")
    repaired = placed.join(rows.select("at", "role", "text"), "at", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, repaired


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], id_type), pa.array([h.hexdigest() for _, h in done])], ["conv_id", "sha256"])

    last: list = []
    for batch in batches:
        id_type, done = batch.column("conv_id").type, []
        for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if last and last[0][0] == conv_id:
                last[0][1].update(b"\n" + line.encode())
            else:
                done += last
                last = [(conv_id, hashlib.sha256(line.encode()))]
        if done:
            yield emit(done)
    if last:
        yield emit(last)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines in the order of ``position``.

    A digest needs its lines one after another, so a conversation's turns stream through one task, which keeps none of them.
    """
    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
    return ordered.mapInArrow(_digests, f"conv_id {id_type}, sha256 string")
