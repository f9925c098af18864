"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcast.llm.tables import corpus_table

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
BLOCK_CHARS = 2_000_000
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
_FOLD = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def ngram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram length, the bucket at every character of the joined texts; and where each text starts.

    Texts are lower-cased, ASCII characters other than letters become spaces, and a
    space ends each text, so no text is empty here.
    """
    lowered = [t.lower() + " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    codes = np.where(codes < 128, _FOLD[np.minimum(codes, 127)], codes)
    starts = np.cumsum([0] + [len(t) for t in lowered[:-1]])
    rolled, found = np.zeros(len(codes), np.uint32), []
    for n in range(1, max(ORDERS) + 1):
        shifted = np.zeros_like(codes)
        shifted[n - 1 :] = codes[: len(codes) - n + 1]
        rolled = (rolled ^ shifted) * np.uint32(0x9E3779B1) + np.uint32(n)
        if n in ORDERS:
            found.append((rolled >> np.uint32(17)).astype(np.int64))
    return found, starts


def _blocks(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The batch in runs of about ``BLOCK_CHARS`` characters, which bounds the arrays made from them."""
    block = batch["text"].str.len().cumsum() // BLOCK_CHARS
    for _, rows in batch.groupby(block, sort=False):
        yield rows


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            docs[lang] = docs.get(lang, 0) + len(rows)
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for block in _blocks(rows):
                for buckets in ngram_buckets(block["text"].tolist())[0]:
                    total += np.bincount(buckets, minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.nonzero(total)[0]
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})
        yield pd.DataFrame({"lang": [lang], "bucket": [-1], "n": [docs[lang]]})


def fit(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log probabilities by bucket and language, and log priors, counted over all of ``docs`` (text, lang).

    The counts that reach the driver are ``BUCKETS`` numbers for each language.
    """
    known = docs.select("text", "lang").where("text is not null and lang is not null")
    sums = known.mapInPandas(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = sums.toPandas()
    if counts.empty:
        return [], np.zeros((BUCKETS, 0), np.float32), np.zeros(0)
    table = counts.pivot(index="lang", columns="bucket", values="n").sort_index().fillna(0)
    priors = np.log(table[-1].to_numpy() / table[-1].sum())
    grams = table.drop(columns=-1).reindex(columns=range(BUCKETS), fill_value=0).to_numpy() + SMOOTHING
    return list(table.index), np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32), priors


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, lang_pred`` and ``score``, the language's posterior probability.

    A null text, one without a letter, and any text under a model that learned no
    language are ``und`` with score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        langs, log_likelihood, priors = shared.value
        for batch in batches:
            batch = batch.assign(text=batch["text"].fillna(""), lang_pred=UNKNOWN, score=0.0)
            for rows in _blocks(batch) if langs else ():
                grams, starts = ngram_buckets(rows["text"].tolist())
                total = np.zeros((len(rows), len(langs))) + priors
                for k in range(len(langs)):
                    column = np.ascontiguousarray(log_likelihood[:, k])
                    for buckets in grams:
                        total[:, k] += np.add.reduceat(column[buckets], starts, dtype=np.float64)
                best = total.argmax(axis=1)
                posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                lettered = np.array([bool(LETTER.search(t)) for t in rows["text"]])
                batch.loc[rows.index, "lang_pred"] = np.where(lettered, np.array(langs, object)[best], UNKNOWN)
                batch.loc[rows.index, "score"] = np.where(lettered, posterior, 0.0)
            yield batch[["doc_id", "lang_pred", "score"]]

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    return identify(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
