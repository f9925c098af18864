"""Quality rules: a table of thresholds compiled into one projection of text statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcast.llm.tables import corpus_table

SPACE = r"[\x20\x09-\x0D]+"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine für ist im mit nicht sich und von zu "
    "au avec dans de des du elle en est et la le les ou par pas pour que qui sur un une "
    "con del el en es la las los no para por que se su un una y"
).split()

#: Statistic, least and greatest value allowed; None leaves that side open.
THRESHOLDS: list[tuple[str, float | None, float | None]] = [
    ("n_words", 50, None),
    ("mean_word_chars", 2, 25),
    ("symbols_per_word", None, 0.5),
    ("stop_word_share", 0.02, None),
    ("dup_line_share", None, 0.5),
    ("repeat_word_share", None, 0.5),
]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the counts that the rules read, from built-in expressions alone.

    Repeated windows are found by sorting: every three-word window becomes a number of
    hash bits and its position, and equal windows then stand side by side. Only
    windows whose bits agree are compared as text, again side by side after a sort.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    docs = docs.withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
    docs = docs.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    docs = docs.withColumn("n_words", F.size("words").cast("long"))
    docs = docs.withColumn(
        "windows",
        F.expr(
            "if(n_words < 3, array(), sort_array(transform(sequence(0, int(n_words) - 3), i -> "
            "(xxhash64(words[i], words[i + 1], words[i + 2]) & -4294967296L) + i)))"
        ),
    )
    docs = docs.withColumn(
        "suspects",
        F.expr(
            "filter(windows, (x, i) -> (i > 0 and shiftright(x, 32) = shiftright(windows[i - 1], 32)) or "
            "(i < size(windows) - 1 and shiftright(x, 32) = shiftright(windows[i + 1], 32)))"
        ),
    )
    docs = docs.withColumn(
        "spelled",
        F.expr(
            "sort_array(transform(transform(suspects, x -> int(x & 4294967295L)), "
            "i -> concat(words[i], ' ', words[i + 1], ' ', words[i + 2], ' ', lpad(i, 10, '0'))))"
        ),
    )
    docs = docs.withColumn(
        "repeated",
        F.expr(
            "sort_array(transform(filter(spelled, (x, i) -> (i > 0 and left(x, length(x) - 10) = left(spelled[i - 1], "
            "length(spelled[i - 1]) - 10)) or (i < size(spelled) - 1 and left(x, length(x) - 10) = "
            "left(spelled[i + 1], length(spelled[i + 1]) - 10))), x -> int(right(x, 10))))"
        ),
    )
    return docs.select(
        "doc_id",
        "n_words",
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.expr(
            "aggregate(transform(repeated, (p, i) -> if(i = size(repeated) - 1, 3, least(3, repeated[i + 1] - p))), "
            "0L, (total, n) -> total + n)"
        ).alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def _within(thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    rules = [F.col(name) >= least for name, least, _ in thresholds if least is not None]
    rules += [F.col(name) <= most for name, _, most in thresholds if most is not None]
    return reduce(Column.__and__, rules, F.lit(True))


def quality_rules(docs: DataFrame, thresholds: list[tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its statistics, ``base_failed`` and the verdict ``kept``.

    ``base_failed`` marks texts of fewer than 50 words, or with over half of their words
    in three-word windows that occur more than once. ``kept`` also asks for every ratio
    to lie within ``thresholds``. A null or blank text has no words and fails.
    Repeated rows give repeated results; other columns are ignored.
    """
    share = lambda name, of: F.col(name) / F.greatest(F.col(of), F.lit(1))
    ratios = {
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
    }
    base_failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    found = text_statistics(docs).withColumns(ratios | {"base_failed": base_failed})
    return found.withColumn("kept", ~F.col("base_failed") & _within(thresholds or THRESHOLDS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality_rules(corpus_table(spark, data_dir, "documents"))
