"""Toxicity of texts: a support vector machine over a gap-tolerant string kernel, with Nyström landmarks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcast.llm.tables import corpus_table, written

TRAINING_DOCUMENTS = 16_000
"""Labelled documents that a fit reads at most, chosen by a hash of their ids."""
LANDMARKS = 192
LEAST_SENTENCES = 3
"""Words in fewer training sentences are too rare to learn from."""
MOST_WORDS = 40_000
DECAY = 0.6
"""What each skipped character takes from the weight of a subsequence."""
SPAN = 5
BUCKETS = 1 << 16
WORD_CACHE_ENTRIES = 600_000
#: Letters set apart by spaces, as in "i d i o t".
SPELLED_OUT = re.compile(r"(?<!\S)(?:[^\W\d_]\s){3,}[^\W\d_](?!\S)")
NOT_LETTERS = re.compile(r"[\W\d_]+")


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, weight and word number of every three-letter subsequence within ``SPAN`` letters.

    Words carry a mark at both ends. Each word's weights have the Euclidean norm 1.
    """
    gap = "\0" * SPAN
    marked = [f"^{w}${gap}" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(m) for m in marked])
    ends = len(codes) - SPAN
    buckets, weights, owners = [], [], []
    for last in range(2, SPAN):
        for middle in range(1, last):
            a, b, c = codes[:ends], codes[middle : ends + middle], codes[last : ends + last]
            at = np.nonzero((a > 0) & (b > 0) & (c > 0))[0]
            h = ((a[at] * np.uint32(0x9E3779B1) ^ b[at]) * np.uint32(0x85EBCA6B) ^ c[at]) * np.uint32(0xC2B2AE35)
            buckets.append((h >> np.uint32(16)).astype(np.int64))
            weights.append(np.full(len(at), DECAY ** (last - 2), np.float32))
            owners.append(owner[at])
    bucket, weight, owner = np.concatenate(buckets), np.concatenate(weights), np.concatenate(owners)
    norm = np.sqrt(np.bincount(owner, weight**2, minlength=len(words)))
    return bucket, weight / norm[owner].astype(np.float32), owner


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """String kernel values of each word with each landmark."""
    table = np.zeros((BUCKETS, len(landmarks)), np.float32)
    bucket, weight, owner = subsequences(landmarks)
    np.add.at(table, (bucket, owner), weight)
    values = np.empty((len(words), len(landmarks)), np.float32)
    for k in range(0, len(words), 2000):
        bucket, weight, owner = subsequences(words[k : k + 2000])
        order = np.argsort(owner, kind="stable")
        starts = np.searchsorted(owner[order], np.arange(len(words[k : k + 2000])))
        values[k : k + 2000] = np.add.reduceat(table[bucket[order]] * weight[order, None], starts)
    return values


def train_machine(features: np.ndarray, positive: np.ndarray, negative: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear machine with squared hinge loss, by Newton steps.

    Each row counts ``positive`` times as a toxic example and ``negative`` times as another.
    """
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)]).astype(np.float64)
    w, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(steps):
        margin = x @ w
        up, down = positive * (margin < 1), negative * (margin > -1)
        hessian = (x * (up + down)[:, None]).T @ x + ridge
        w = 0.3 * w + 0.7 * np.linalg.solve(hessian, x.T @ (up - down))
    return w[:-1], float(w[-1])


@dataclass
class ToxicityModel:
    """``table`` holds the machine folded into one weight for each subsequence bucket; ``scale`` turns margins to scores."""

    table: np.ndarray
    offset: float
    scale: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 0.0, -10.0]))
    cache: dict[str, float] = field(default_factory=dict)

    def __getstate__(self):
        return {**self.__dict__, "cache": {}}

    def _learn(self, tokens: set[str]) -> None:
        if len(self.cache) + len(tokens) > WORD_CACHE_ENTRIES:
            self.cache.clear()
        new = [t for t in tokens if t not in self.cache]
        letters = [NOT_LETTERS.sub("", t) for t in new]
        bucket, weight, owner = subsequences(letters)
        margins = np.bincount(owner, self.table[bucket] * weight, minlength=len(new)) + self.offset
        self.cache.update(zip(new, [m if len(w) > 2 else -2.0 for m, w in zip(margins.tolist(), letters)]))

    def margins(self, texts: list[str | None]) -> np.ndarray:
        """Per text: its two highest word margins and the logarithm of its number of words."""
        out = np.full((len(texts), 3), -2.0)
        for i, text in enumerate(texts):
            lowered = (text or "").lower()
            tokens = lowered.split() + [re.sub(r"\s", "", m) for m in SPELLED_OUT.findall(lowered)]
            distinct = set(tokens)
            if not distinct <= self.cache.keys():
                self._learn(distinct)
            top = sorted(map(self.cache.__getitem__, tokens), reverse=True)[:2] if len(tokens) < 3 else _two_highest(
                np.fromiter(map(self.cache.__getitem__, tokens), np.float64, len(tokens))
            )
            out[i, : len(top)] = top
            out[i, 2] = np.log1p(len(tokens))
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.margins(texts) @ self.scale[:3] + self.scale[3]).clip(-50, 50)))


def _two_highest(values: np.ndarray) -> np.ndarray:
    return np.sort(np.partition(values, len(values) - 2)[-2:])[::-1]


def _score_scale(margins: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the margins, by Newton steps; both labels weigh as they occur."""
    x = np.hstack([margins, np.ones((len(margins), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), x.T @ (p - toxic) + 1e-3 * w)
    return w


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), ``TRAINING_DOCUMENTS`` of them at most.

    A sentence has its document's label. Landmarks are the words most peculiar to
    toxic sentences beside the commonest others. The machine sees each word as often as
    it stands in toxic and in other sentences. Without labels of both kinds the model
    finds nothing toxic.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = written(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    sentences = sample.select(F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence"), "toxic")
    words = sentences.select(F.explode(F.array_distinct(F.split(F.regexp_replace("sentence", r"[^\p{L}\s]", ""), r"\s+"))).alias("word"), "toxic")
    counts = (
        words.where(F.length("word").between(3, 40))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .where(F.col("n") >= LEAST_SENTENCES)
        .orderBy(F.desc("n"), "word")
        .limit(MOST_WORDS)
        .toPandas()
    )
    share = counts["toxic"].sum() / max(counts["n"].sum(), 1)
    if counts.empty or share in (0, 1):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -1.0)
    counts["peculiar"] = counts["toxic"] * np.log((counts["toxic"] + share) / (counts["n"] + 1) / share)
    landmarks = counts.nlargest(LANDMARKS * 2 // 3, "peculiar")["word"].tolist()
    landmarks += counts[~counts["word"].isin(landmarks)].nlargest(LANDMARKS // 3, "n")["word"].tolist()
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    toxic, n = counts["toxic"].to_numpy(float), counts["n"].to_numpy(float)
    weights, offset = train_machine(kernel(counts["word"].tolist(), landmarks) @ root, toxic / n * np.sqrt(n), (1 - toxic / n) * np.sqrt(n))
    bucket, weight, owner = subsequences(landmarks)
    model = ToxicityModel(np.bincount(bucket, weight * (root @ weights)[owner], minlength=BUCKETS).astype(np.float32), offset)

    def margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(model.margins(batch["text"].tolist()), columns=["a", "b", "c"]).assign(toxic=batch["toxic"].array)

    seen = sample.mapInPandas(margins, "a double, b double, c double, toxic int").toPandas()
    model.scale = _score_scale(seen[["a", "b", "c"]].to_numpy(), seen["toxic"].to_numpy(float))
    return model


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """A score from 0 to 1 for each text; null and empty texts get the score of a text without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document, learned from four fifths of the labels; ``held_out`` marks the others."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = fit(docs, corpus_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
