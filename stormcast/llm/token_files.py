"""Token ids of a corpus in ORC files, sorted by document, for parallel reading and lookups by document id."""

from __future__ import annotations

import string
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormcast.llm.tables import corpus_table
from stormcast.llm.tokens import byte_of_character, tokenizer_path
from stormcast.session import output_dir

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
WORD_END = "</w>"
CACHED_CHARACTERS = 2_500_000
"""Words that a worker remembers, by their total length: some 350,000 words and 100 MB."""
ROWS_AT_ONCE = 500

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
}
"""A reader skips stripes, and groups of 1,000 documents in them, that cannot hold the ids it looks for."""


class WordEncoder:
    """Encodes texts with vocabularies that encode each word by itself and drop white space.

    Most words of a corpus occur again and again, so a text is split at white space and
    only unseen words are encoded. Those of letters go through tiktoken together, with
    the ranks of the same vocabulary, where a space stands for the end of a word; the
    tokenizers library encodes the others. Use :func:`word_encoder` to share one per worker.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        of, ranks = byte_of_character(), {}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if set(token) <= of.keys():
                ranks[bytes(of[c] for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END)] = i
        self.fast = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[i for spelled, i in ranks.items() if spelled.endswith(b" ") and len(spelled) > 1]] = True
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        letters = list(filter(str.isalpha, words))
        # A capital sigma is lowered alike at the end of a word and inside it.
        lowered = unicodedata.normalize("NFC", " ".join(letters)).replace("\u03a3", "\u03c3").lower()
        if letters and lowered.replace(" ", "").isalpha():
            ids = self.fast.encode_to_numpy(lowered + " ", disallowed_special=()).astype("<u4")
            raw, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            self.known.update(zip(letters, [raw[a:b] for a, b in zip([0, *ends], ends)], strict=True))
            words = words.difference(letters)
        self.known.update({w: self._ids(w) for w in words})

    def encode(self, text: str) -> bytes:
        """The whole text's ids as little-endian unsigned 32-bit integers."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python, but not to the tokenizer
            return self._ids(text)
        if self.held > CACHED_CHARACTERS:
            self.known.clear()
            self.held = 0
        words, known = text.split(), self.known
        unseen = set(words).difference(known)
        if unseen:
            marked = {w: b for w in unseen.difference(filter(str.isalpha, unseen)) if (b := w.rstrip(string.punctuation)).isalpha()}
            parts = unseen.difference(marked).union(marked.values(), [w[len(b) :] for w, b in marked.items()])
            self._learn(parts.difference(known))
            known.update({w: known[b] + known[w[len(b) :]] for w, b in marked.items()})
            self.held += sum(map(len, unseen))
        return b"".join(map(known.__getitem__, words))


@cache
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, part, start = np.array([END_OF_DOCUMENT], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(k, ROWS_AT_ONCE)
                coded = [word_encoder(path).encode(text) + end for text in batch.column("text").to_pylist()]
                bounds = np.cumsum([0, *(len(c) // 4 for c in coded)])
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
                columns = [batch.column("doc_id"), pa.array(np.full(len(coded), part, np.int32)), pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "start", "n_tokens", "ids"])
                start += int(bounds[-1])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_folder: str | None = None) -> None:
    """Writes the token ids of ``docs`` (doc_id, text) to the new folder ``path``, in ascending order of doc_id.

    Each document is its ids and an end mark. Null text counts as empty. Rows without an
    id come first; rows that share one lie together, in the order of a hash of their texts.
    Repeated rows are written as often as they occur; other columns are left out.

    The ids are an integer column, which ORC run-length encodes. ``part`` numbers the
    files and ``start`` counts the ids before a document in its file.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    schema = f"doc_id {id_type}, part int, start long, n_tokens long, ids array<int>"
    coded = ordered.mapInArrow(_encode(tokenizer_path(tokenizer_folder, WORD_TOKENIZER_FILE)), schema)
    coded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from the files in ``path``; ``start`` counts the ids of all documents before.

    Stripes are read in parallel, and a filter on doc_id reaches their indexes and Bloom
    filters. Only the number of ids in each file goes to the driver.
    """
    files = spark.read.schema(f"doc_id {id_type}, part int, start long, n_tokens long, ids array<int>").orc(path)
    sizes = sorted(map(tuple, files.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens"))).collect()))
    earlier = zip([part for part, _ in sizes], accumulate((size for _, size in sizes), initial=0))
    before = F.broadcast(spark.createDataFrame(list(earlier), "part int, before long"))
    return files.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        raw, bounds = ids.values.to_numpy().astype("<u4").data.cast("B"), (4 * ids.offsets.to_numpy().astype(np.int64)).tolist()
        crc = [zlib.crc32(raw[a:b]) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's ids to token files and returns each one's place and checksum as read back."""
    path = output_dir(spark, "token-files")
    write_token_files(corpus_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
