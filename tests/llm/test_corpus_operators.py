"""Near duplicates, exact search, and the trained classifiers, against brute force or held-out rows that the tests make up."""

import random

import numpy as np
from pyspark.sql import functions as F

from stormcast.llm import exact_search, language, licenses, toxicity
from stormcast.llm.components import connected_components
from stormcast.llm.near_duplicates import near_duplicates


def _words(rng, n, letters="abcdefghij"):
    return ["".join(rng.choices(letters, k=5)) for _ in range(n)]


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5), (9, 8), (7, 7)], "u long, v long")
    assert dict(connected_components(edges).collect()) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 8, 9: 8}
    assert connected_components(edges.where("u > 100")).count() == 0


def test_near_duplicates_equal_brute_force(docs, odd_rows):
    rng, rows = random.Random(4), []
    for base in range(12):
        words = _words(rng, 80)
        for copy in range(4):
            changed = list(words)
            for i in rng.sample(range(80), copy * 3):
                changed[i] = "changed"
            rows.append((1000 + base * 10 + copy, " ".join(changed)))
    rows += odd_rows
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 2]) for i in range(max(len(w) - 1, 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    want = sorted((rows[k][0] or -1, len(sets[k]), lowest[group[k]] or -1) for k in range(len(rows)))
    found = near_duplicates(docs(rows), width=2).collect()
    assert sorted((r["doc_id"] or -1, r["n_shingles"], r["component_id"] or -1) for r in found) == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_among_texts_of_one_template(docs):
    """Made-up texts, all 78 % alike; only texts 2k and 2k + 1 also share words of their own and are 81 % alike."""
    template = [f"t{i}" for i in range(280)]
    own = lambda k: [f"p{k // 2}x{i}" for i in range(7)] + [f"o{k}x{i}" for i in range(32)]
    rows = [(k, " ".join(template + own(k))) for k in range(300)]
    found = near_duplicates(docs(rows), width=1).collect()
    assert [r["doc_id"] for r in found if r["component_id"] != r["doc_id"] // 2 * 2] == []


def test_few_near_duplicates_in_many_partitions(spark, docs):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "more"])), (3, "another text")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = near_duplicates(docs(rows)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, 2: 1, 3: 3}


def test_exact_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=6).round(1).tolist()) for i in range(90)] + [(5, [0.5] * 6), (5, [0.5] * 6), (6, [1.0, 2.0])]
    odd = [(200, None), (None, [1.0] * 6), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")])]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors + odd], "vec_id long, embedding array<float>, rank int")
    whole = [np.floor(64 * np.pad(np.array(v, np.float32).astype(float), (0, 6 - len(v)))) for _, v in vectors]
    want = []
    for q, (query_id, _) in enumerate(vectors):
        if query_id % 5 == 0:
            scored = sorted((-int(whole[q] @ whole[k]), vectors[k][0]) for k in range(len(vectors)) if k != q)[:7]
            want += [(query_id, r, i, -s) for r, (s, i) in enumerate(scored, 1)]
    found = exact_search.top_k(table, F.col("vec_id") % 5 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert exact_search.top_k(table.where("vec_id < 0"), F.col("vec_id") % 5 == 0).count() == 0


def test_languages_are_told_apart(spark, docs, odd_rows):
    rng = random.Random(1)
    rows = [(i, " ".join(_words(rng, 30, "abcdef" if i % 2 else "uvwxyz")), "ab" if i % 2 else "uz") for i in range(60)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = [(100, " ".join(_words(rng, 9, "abcdef"))), (101, " ".join(_words(rng, 9, "uvwxyz"))), (102, "12 !")]
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs(odd_rows + unseen), model).collect()}
    assert (found[100], found[101], found[102], found[1], found[2]) == ("ab", "uz", "und", "und", "und")
    nothing = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language.identify(docs(unseen), nothing).collect()} == {"und"}


def test_toxicity_tolerates_gaps_and_insertions(spark, docs, odd_rows):
    """The insult is a made-up word; half of the documents hold it."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(200):
        words = _words(rng, 25)
        words[3:3] = ["zworpel"] * (i % 2)
        rows.append((i, " ".join(words) + ". " + " ".join(_words(rng, 10))))
        labels.append((i, i % 2))
    common = " ".join(_words(rng, 12))
    model = toxicity.fit(docs([(i, t + " " + common) for i, t in rows]), spark.createDataFrame(labels, "doc_id long, toxic int"))
    unseen = [common + " zworpel", common + " zwor*pel!", common + " z w o r p e l", common + " zworrpel", common, "", None]
    scores = model.scores(unseen)
    assert (scores[:4] >= 0.5).all() and (scores[4:] < 0.5).all()
    scored = docs(odd_rows).select(toxicity.toxicity_score(spark, model, F.col("text")).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scored)
    untaught = toxicity.fit(docs(rows), spark.createDataFrame([], "doc_id long, toxic int"))
    assert untaught.scores(["zworpel"])[0] < 0.5


def test_licence_statements(docs, odd_rows):
    rng = random.Random(5)
    rows = [(i, "\n".join(" ".join(_words(rng, 8)) for _ in range(4))) for i in range(20, 60)]
    rows += [(100, "some text\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0"), (102, "The licence fee of the city was raised again")]
    mit = """Copyright (c) the authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    rows.append((103, mit))
    found = licenses.find_licenses(docs(rows + [r for r in odd_rows if r[0] != 6])).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [(100, 1, "MIT"), (101, 0, "Apache"), (103, 2, "MIT")]


def test_licence_notices_of_unseen_wording(docs):
    """Notices that are worded as none of the statements learned from, among lines of other prose."""
    rng = random.Random(6)
    rows = [(i, "\n".join(" ".join(_words(rng, 8)) for _ in range(4))) for i in range(20, 60)]
    notices = {
        "MIT": "The tools were made available under the terms of the MIT licence",
        "GPL": "Distributed under the GNU GPL v3 or later",
        "BSD": "Its source is published under the BSD 3-Clause License",
        "Apache": "These files come as Apache-2.0 software",
        "ISC": "You may use this under the ISC licence.",
        "EPL": "All of it comes under the Eclipse Public License 2.0",
        "CC": "Pictures: CC BY 4.0",
    }
    rows += [(100 + i, f"some text\n{notice}") for i, notice in enumerate(notices.values())]
    rows += [(200, "the driving licence was published under the old law"), (201, "the general public heard of it")]
    found = {(r["doc_id"], r["family"]) for r in licenses.find_licenses(docs(rows)).collect()}
    assert found == {(100 + i, family) for i, family in enumerate(notices)}
