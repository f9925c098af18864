"""Fill-in-the-middle training texts: a span is cut out of each text and moved to its end."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcast.llm.position_set import PositionSet
from stormcast.llm.tables import corpus_table

MARKERS = ("<P>", "<S>", "<M>")
"""Stand before the prefix, the suffix and the middle."""
ROWS_AT_ONCE = 500


def word_ends(codes: np.ndarray) -> np.ndarray:
    """Ends of words with the white space before them; white space that ends the text is a unit too."""
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(codes)) if len(codes) and space[-1] else ends


def line_ends(codes: np.ndarray) -> np.ndarray:
    """Ends of lines with their line feed."""
    ends = np.flatnonzero(codes == 10) + 1
    return np.append(ends, len(codes)) if len(codes) and codes[-1] != 10 else ends


def character_ends(codes: np.ndarray) -> np.ndarray:
    return np.arange(1, len(codes) + 1)


UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {"word": word_ends, "line": line_ends, "character": character_ends}


def boundaries(text: str, unit: str = "word") -> PositionSet:
    """Where the text may be cut: its start and the end of each unit."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return PositionSet(np.concatenate(([0], UNITS[unit](codes))))


def _rearrange(unit: str, markers: tuple[str, str, str]):
    p, s, m = markers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(k, ROWS_AT_ONCE)
                rows = []
                for text, form, *draws in zip(*(batch.column(c).to_pylist() for c in ("text", "form", "draw_a", "draw_b"))):
                    places = boundaries(text, unit)
                    if form == "plain":
                        rows.append((len(places) - 1, None, None, text))
                        continue
                    a, b = (places.select(k) for k in sorted(draw % len(places) for draw in draws))
                    prefix, middle, suffix = text[:a], text[a:b], text[b:]
                    front = p + prefix + s + suffix if form == "psm" else s + suffix + p + prefix
                    rows.append((len(places) - 1, a, b - a, front + m + middle))
                n, before, inside, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n, pa.int64()), batch.column("form"), *(pa.array(x, pa.int64()) for x in (before, inside)), pa.array(output, pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(
    docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80, unit: str = "word", markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, n, form, prefix_chars, middle_chars, output``.

    About ``percent`` of the texts are cut at two of their ``n + 1`` unit boundaries and
    put together as suffix, prefix, middle (form ``spm``, ``spm_percent`` of them) or
    as prefix, suffix, middle (``psm``). The others stay as they are (``plain``, without lengths),
    and so do empty texts and those that hold a marker. ``unit`` is word, line or character.

    All draws come from a hash of seed and doc_id, so a rerun gives the same rows.
    Null text counts as empty, a null id as an empty one. Repeated rows give repeated
    results; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = docs.select("doc_id", text.alias("text"), digest.alias("digest")).select(
        "doc_id", "text", *[F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{x}") for i, x in enumerate("abcd")]
    )
    plain = (F.col("text") == "") | (F.col("draw_c") % 100 >= percent)
    for marker in markers:
        plain |= F.col("text").contains(marker)
    form = F.when(plain, "plain").when(F.col("draw_d") % 100 < spm_percent, "spm").otherwise("psm")
    out = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"
    return draws.select("doc_id", "text", form.alias("form"), "draw_a", "draw_b").mapInArrow(_rearrange(unit, markers), out)


def restored_text(markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text, from the columns ``form`` and ``output`` alone."""
    parts = F.split("output", "|".join(map(re.escape, markers)))
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(F.col("form") == "plain", F.col("output")).when(F.col("form") == "psm", psm).otherwise(spm)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged by words, with digests of the result and of the text restored from it."""
    done = fill_in_middle(corpus_table(spark, data_dir, "documents"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256")
    )
