"""BPE encoding and decoding that reuses content-defined chunks across documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from stormcast.llm.tables import corpus_table
from stormcast.llm.tokens import encoder, tokenizer_path

WINDOW_DOUBLINGS = 4
"""The rolling hash covers 2 ** 4 characters."""
CUT_MASK = np.uint32(0x1FF << 20)
"""A chunk ends where these hash bits are zero, every 512 characters on average."""
CHUNK_CACHE_ENTRIES = 150_000


def cuts(codes: np.ndarray) -> np.ndarray:
    """Positions where the rolling hash of the characters before them ends a chunk; equal passages are cut alike."""
    h = codes * np.uint32(0x9E3779B1) + np.uint32(0x7F4A7C15)
    base = np.uint32(0x01000193)
    for i in range(WINDOW_DOUBLINGS):
        h[1 << i :] += h[: -(1 << i)] * base if len(h) > 1 << i else np.uint32(0)
        base = np.uint32(int(base) ** 2 & 0xFFFFFFFF)
    return np.nonzero(h & CUT_MASK == 0)[0] + 1


def anchors(codes: np.ndarray) -> np.ndarray:
    """Positions of single spaces between two visible characters. A word always starts there, whatever surrounds it."""
    visible = (codes > 32) & (codes != 0x85) & (codes != 0xA0) & ((codes < 0x1680) | (codes > 0x3000))
    return np.nonzero((codes[1:-1] == 32) & visible[:-2] & visible[2:])[0] + 1


def pieces(text: str) -> list[str]:
    """The text cut into chunks and joins, which can each be encoded without its surroundings.

    The rolling hash may cut inside a word. From the last anchor before a cut to the
    first one after it the text is a join, encoded anew; what lies between joins is
    the part of a chunk whose ids are the same in every document.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if len(codes) < 3:
        return [text] if text else []
    at, safe = cuts(codes), np.concatenate(([0], anchors(codes), [len(codes)]))
    after = np.searchsorted(safe, at, side="left").clip(1)
    bounds = np.unique(np.concatenate(([0, len(codes)], safe[after - 1], safe[after]))).tolist()
    return [text[a:b] for a, b in zip(bounds, bounds[1:])]


class ChunkCodec(dict):
    """``piece -> (ids, bytes decoded from those ids)``, each worked out once per worker while the cache has room."""

    def __init__(self, path: str):
        super().__init__()
        self.encoder = encoder(path)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.encoder.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def __missing__(self, piece: str) -> tuple[bytes, bytes]:
        if len(self) >= CHUNK_CACHE_ENTRIES:
            self.clear()
        ids = self.encoder.encode(piece)
        coded = self[piece] = ids, self.decode(ids)
        return coded

    def round_trip(self, text: str) -> tuple[bytes, str]:
        """The whole text's ids and the text decoded from them."""
        if self.encoder.is_plain(text):
            coded = [self[piece] for piece in pieces(text)]
            ids, spelled = b"".join(c[0] for c in coded), b"".join(c[1] for c in coded)
        else:
            ids = self.encoder.encode(text)
            spelled = self.decode(ids)
        return ids, spelled.decode("utf-8", errors="replace")


@cache
def codec(path: str) -> ChunkCodec:
    return ChunkCodec(path)


def encode_decode(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, ids, decoded``, the ids as little-endian unsigned 32-bit bytes.

    Null text counts as empty: no ids, empty decoded text. Repeated rows give
    repeated results; other columns are ignored. The vocabulary file must be at the
    same path on every machine.
    """
    path = tokenizer_path(tokenizer_folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.iloc[k : k + 500]
                done = [codec(path).round_trip(text or "") for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": [d[0] for d in done], "decoded": [d[1] for d in done]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids binary, decoded string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    coded = encode_decode(corpus_table(spark, data_dir, "documents"))
    return coded.selectExpr(
        "doc_id", "length(ids) div 4 as n_tokens", "sha2(ids, 256) as ids_sha256", "sha2(decoded, 256) as decoded_sha256"
    )
