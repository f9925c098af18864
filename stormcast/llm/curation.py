"""Corpus curation steps: each takes and returns documents with all their columns, the last one packs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcast.llm import near_duplicates, packing, personal_data, quality_rules, toxicity
from stormcast.llm.tables import corpus_table, where_computed


def _carried(docs: DataFrame) -> DataFrame:
    """``docs`` with the whole row in place of doc_id, so that an operator hands every column through."""
    return docs.select(F.struct("*").alias("doc_id"), "text")


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the toxicity model scores at 0.5 or more; it learns from the labels table."""
    model = toxicity.fit(docs, corpus_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score(spark, model, F.col("text")) < 0.5)


def of_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return where_computed(quality_rules.quality_rules(_carried(docs)), F.col("kept")).select("doc_id.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, on five-word shingles; rows without an id all stay."""
    kept = near_duplicates.near_duplicates(docs.where("doc_id is not null")).where("kept").groupBy("doc_id").agg(F.count("*").alias("copies"))
    once = docs.join(kept.where("copies = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("copies > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind in brackets; null texts stay null."""
    found = personal_data.find_personal_data(_carried(docs)).withColumn("masked", personal_data.masked_text())
    text = F.when(F.col("doc_id.text").isNotNull(), F.col("masked"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[changed.get(c, F.col(f"doc_id.`{c}`")).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of 1,024."""
    return packing.pack(docs)
