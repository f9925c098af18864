"""Corpus curation from raw documents to packed token sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormcast.llm import curation
from stormcast.llm.tables import corpus_table, written

STAGES = [
    ("toxicity", curation.without_toxic),
    ("quality rules", curation.of_quality),
    ("near duplicates", curation.without_near_copies),
    ("personal data", curation.without_personal_data),
    ("packing", curation.packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies every stage to the documents table; each one's result is written and reread before the next."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
