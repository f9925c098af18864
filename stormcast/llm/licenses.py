"""Licence statements in texts: a trained paragraph classifier, confirmed against licence templates."""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormcast.llm.tables import corpus_table, where_computed, written

#: Statements by which works name their licence.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("Apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Use of this source code is governed by a BSD-style license."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC", "Licensed under CC BY-NC 4.0."),
    ("CC", "Licensed under CC BY-SA 4.0."),
    ("CC", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]
#: Names of licences, as notices of any wording give them.
NAMES = [
    ("MIT", "the MIT License"),
    ("Apache", "the Apache License"),
    ("Apache", "Apache-2.0"),
    ("GPL", "the GNU GPL"),
    ("GPL", "GPL v3"),
    ("GPL", "GPL-3.0"),
    ("GPL", "GNU General Public License"),
    ("LGPL", "GNU Lesser General Public License"),
    ("LGPL", "LGPL-2.1"),
    ("BSD", "BSD 3-Clause License"),
    ("BSD", "BSD 2-Clause License"),
    ("MPL", "Mozilla Public License"),
    ("MPL", "MPL-2.0"),
    ("ISC", "the ISC License"),
    ("EPL", "the Eclipse Public License"),
    ("CC", "CC BY 4.0"),
    ("CC", "Creative Commons Attribution"),
]
#: Words that introduce a licence's name; with each name they make a notice to learn from.
LEADS = ["released under", "licensed under", "distributed under", "available under the terms of", "is governed by", "SPDX-License-Identifier:"]
UNKNOWN = "unknown"
BUCKETS = 1 << 12
UNKNOWN_DOCUMENTS = 2_000
"""Documents whose other paragraphs teach the unknown class, at most."""
LEAST_PROBABILITY = 0.5
LEAST_COVERAGE = 0.6
RUNS = ((12, 3), (24, 4))
"""Lengths in words, and steps, of the runs by which a block of lines is classified, for short and long templates."""


def _words(text: str) -> Column:
    """Lower-case words, with one spelling for "licence" and "license"."""
    plain = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.filter(F.split(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")


def _pairs(words: str) -> Column:
    return F.expr(f"if(size({words}) < 2, {words}, transform(sequence(0, size({words}) - 2), i -> concat({words}[i], ' ', {words}[i + 1])))")


def wrapped_paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, row, block, paragraph, whole, words`` for each line with a word, and for all lines of a block together.

    Lines without a word part the blocks. ``block`` and ``paragraph`` are numbers of first lines.
    """
    lines = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.split("text", "\n").alias("lines"))
    lines = lines.where("lines is not null").withColumn("filled", F.expr(r"transform(lines, x -> x rlike r'[\p{L}\p{N}]')"))
    edge = "filter(sequence(0, size(lines) - 1), i -> filled[i] and not coalesce(get(filled, i {} 1), false))"
    blocks = F.expr(f"zip_with({edge.format('-')}, {edge.format('+')}, (first, last) -> struct(first, last))")
    lines = lines.select("doc_id", "row", "lines", F.explode(blocks).alias("b"))
    parts = F.expr(
        """concat(transform(sequence(b.first, b.last), i -> struct(i as paragraph, false as whole, lines[i] as line)),
            if(b.last = b.first, array(), array(struct(b.first as paragraph, true as whole,
                array_join(slice(lines, b.first + 1, b.last - b.first + 1), ' ') as line))))"""
    )
    lines = lines.select("doc_id", "row", F.col("b.first").alias("block"), F.inline(parts))
    return lines.select("doc_id", "row", "block", "paragraph", "whole", _words("line").alias("words"))


def _table(spark: SparkSession, statements: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(statements, "family string, statement string").select("family", _words("statement").alias("words"))


def _template_pairs() -> list[tuple[str, list[str]]]:
    """Each template's and each name's family and distinct word pairs."""
    split = [(family, re.sub(r"[^a-z0-9]+", " ", text.lower()).split()) for family, text in TEMPLATES + NAMES]
    return [(family, sorted({f"{a} {b}" for a, b in zip(words, words[1:])})) for family, words in split]


def _known_pairs() -> Column:
    """Those of a text's ``words`` pairs that stand in any template: all that a comparison needs."""
    return F.array_intersect(_pairs("words"), F.lit(sorted({p for _, pairs in _template_pairs() for p in pairs})))


def _coverage(of_family: Column | None = None) -> Column:
    """The largest share of a template's word pairs in ``pairs``, over all templates or those of one family."""
    shares = []
    for family, pairs in _template_pairs():
        share = F.size(F.array_intersect(F.lit(pairs), "pairs")) / len(pairs)
        shares.append(share if of_family is None else F.when(of_family == family, share))
    return F.when(F.size("pairs") > 0, F.greatest(*shares)).otherwise(0.0)


def fit(docs: DataFrame) -> PipelineModel:
    """Logistic regression over single words and word pairs, one class for each licence family and one for the rest.

    Families are learned from runs of at least three fifths of their templates and from
    notices made of ``LEADS`` and ``NAMES``; the
    unknown class from lines of ``UNKNOWN_DOCUMENTS`` documents at most, from blocks that hold no
    half of any template's word pairs.
    """
    spark = docs.sparkSession
    templates = _table(spark, TEMPLATES)
    runs = templates.withColumn("n", F.greatest(F.lit(3), F.ceil(F.size("words") * 0.6)).cast("int"))
    runs = runs.withColumn("length", F.explode(F.expr("sequence(least(n, size(words)), size(words))")))
    runs = runs.withColumn("start", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
    known = runs.select("family", F.slice("words", F.col("start"), F.col("length")).alias("words"))
    known = known.unionByName(_table(spark, [(family, f"{lead} {name}") for family, name in NAMES for lead in ["", *LEADS]]))
    ids = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(UNKNOWN_DOCUMENTS)
    others = wrapped_paragraphs(docs.join(F.broadcast(ids.distinct()), "doc_id", "left_semi"))
    others = written(others.select("row", "block", "whole", "words"), "other-lines").withColumn("pairs", _known_pairs())
    most = F.max("coverage").over(Window.partitionBy("row", "block"))
    others = others.withColumn("coverage", _coverage()).withColumn("most", most).where("most < 0.5 and not whole")
    rows = written(known.unionByName(others.select(F.lit(UNKNOWN).alias("family"), "words")), "licence-lines")
    steps = [
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        *_features(),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", regParam=1e-4, maxIter=60),
    ]
    return Pipeline(stages=steps).fit(rows)


def _features() -> list:
    return [
        NGram(n=2, inputCol="words", outputCol="word_pairs"),
        HashingTF(numFeatures=BUCKETS, binary=True, inputCol="words", outputCol="word_vector"),
        HashingTF(numFeatures=BUCKETS, binary=True, inputCol="word_pairs", outputCol="pair_vector"),
        VectorAssembler(inputCols=["word_vector", "pair_vector"], outputCol="features"),
    ]


def _in_runs(parts: DataFrame) -> DataFrame:
    """Lines as they are; of a block that covers a template its runs of words, so that what else it says doesn't hide the statement."""
    parts = parts.withColumn("pairs", F.when(F.col("whole"), _known_pairs())).withColumn("covered", _coverage())
    runs = [f"transform(sequence(0, greatest(size(words) - {n} + {step} - 1, 0), {step}), i -> slice(words, i + 1, {n}))" for n, step in RUNS]
    kept = F.expr(f"case when not whole then array(words) when covered >= {LEAST_COVERAGE} then concat({', '.join(runs)}) end")
    return parts.select("doc_id", "row", "block", "paragraph", "whole", F.explode(kept).alias("words"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, family, probability, coverage`` for every licence statement in ``docs`` (doc_id, text).

    A line, or a block of lines between blank ones, counts when the classifier gives its family a probability of at least
    ``LEAST_PROBABILITY`` and it holds ``LEAST_COVERAGE`` of the word pairs of one of the
    family's templates or names. A block is named by its first line, and only if none of its lines
    counts for that family. Null and empty texts have none. Repeated rows give repeated
    results; other columns are ignored. No lines at all give an empty table.
    """
    docs = docs.select("doc_id", "text")
    model = fit(docs)
    families = F.lit(list(model.stages[0].labels))
    scored = PipelineModel(model.stages[1:]).transform(_in_runs(wrapped_paragraphs(docs))).withColumn("p", vector_to_array("probability"))
    scored = scored.select("doc_id", "row", "block", "paragraph", "whole", "words", F.element_at(families, F.col("prediction").cast("int") + 1).alias("family"), F.array_max("p").alias("probability"))
    likely = where_computed(scored, (F.col("family") != UNKNOWN) & (F.col("probability") >= LEAST_PROBABILITY))
    compared = likely.withColumn("pairs", _known_pairs()).withColumn("coverage", _coverage(F.col("family")))
    found = compared.where(F.col("coverage") >= LEAST_COVERAGE).drop("words", "pairs")
    same = Window.partitionBy("row", "block", "family").orderBy("whole", F.desc("coverage"), F.desc("probability"))
    return found.withColumn("nth", F.row_number().over(same)).where("not whole or nth = 1").drop("row", "block", "whole", "nth")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in every document."""
    return find_licenses(corpus_table(spark, data_dir, "documents"))
