"""Token files against the tokenizers library, and what their indexes let a reader skip."""

import os
import zlib

import numpy as np
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormcast.llm.token_files import WORD_TOKENIZER_FILE, read_token_files, token_file_digests, word_encoder, write_token_files
from stormcast.llm.tokens import tokenizer_path

#: Made-up texts that a split at white space could get wrong.
AWKWARD = [
    "Don't STOP, it's 42nd(st.) à la carte!?",
    "été İstanbul ΣΑΣ straße ẞ ﬁn",
    "one\x1ctwo\x1fthree\x85four\xa0five　six seven",
    "<|startoftext|>a<|endoftext|> b <|ENDOFTEXT|>",
    "你好世界 한국어 ไทย \U0001f600\U0001f600 a​b ﻿c x̀́",
    "under_score 's 't s' ... --- ²½ Ⅷ 'tis</w> </w>",
    "word" * 500 + ", " + "." * 300,
]


def _ids(text):
    tokenizer = Tokenizer.from_file(tokenizer_path(None, WORD_TOKENIZER_FILE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_words_are_encoded_as_whole_texts_are():
    encoder = word_encoder(tokenizer_path(None, WORD_TOKENIZER_FILE))
    for text in [*AWKWARD, " ".join(AWKWARD), *AWKWARD]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == _ids(text)[:-1], text


def test_files_hold_every_document_in_order(spark, docs, odd_rows, tmp_path):
    rows = [(100 + i, t) for i, t in enumerate(AWKWARD)] + [r for r in odd_rows if r[0] != 6] + [(7, "one id"), (7, "two texts"), (-3, "first")]
    docs(rows[::-1]).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(token_file_digests(spark, str(tmp_path)).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    want = sorted(((i, len(ids := _ids(t)), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, t in rows), key=str)
    assert sorted(((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found), key=str) == want


def test_no_documents(spark, docs, tmp_path):
    docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_file_digests(spark, str(tmp_path)).count() == 0


def test_readers_skip_what_cannot_match(spark, docs, tmp_path):
    path = f"{tmp_path}/tokens"
    write_token_files(docs([(2 * i, f"text {i}") for i in range(5000)]).coalesce(1), path)
    files = [orc.ORCFile(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".orc")]
    assert sum(f.nrows for f in files) == 5000 and {f.row_index_stride for f in files} == {1000}

    def rows_scanned(doc_id):
        looked_up = spark.read.orc(path).where(F.col("doc_id") == doc_id).select("ids")
        plan = looked_up._jdf.queryExecution().executedPlan()
        plan.executeCollectPublic()
        return plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    assert 0 < rows_scanned(4000) <= 1000  # row indexes leave one group
    assert sum(rows_scanned(i) for i in range(3001, 3041, 4)) <= 1000  # inside the range of a group, but not in its Bloom filter
    assert [r["ids"] for r in read_token_files(spark, path).where("doc_id = 4000").collect()] == [_ids("text 2000")]
