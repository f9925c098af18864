"""Byte-level BPE ids of whole texts, equal to the tokenizers library's."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

#: The split pattern of byte-level BPE vocabularies of this family.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters outside these long-settled blocks may be classed differently by two Unicode versions,
#: and very long runs of white space exceed what one library's pattern search allows.
UNSETTLED = regex.compile(r"\s{10000}|[^\x00-\u052f\u2010-\u2060\u20ac\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]")


def tokenizer_path(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def byte_of_character() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, inverted."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with one vocabulary file. Use :func:`encoder` to share one per worker.

    Ordinary texts go through tiktoken, several times as fast, with the ranks taken
    from the same file; texts that the two libraries might split differently do not.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = self.tokenizer.get_added_tokens_decoder()
        self.specials = [t.content for t in special.values()]
        of = byte_of_character()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.spelled = {i: t.encode() if i in special else bytes(of[c] for c in t) for t, i in vocabulary.items()}
        ranks = {spelled: i for i, spelled in self.spelled.items() if i not in special}
        self.fast = tiktoken.Encoding("ordinary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def is_plain(self, text: str) -> bool:
        """Whether both libraries give this text the same ids."""
        return not any(s in text for s in self.specials) and not UNSETTLED.search(text)

    def encode(self, text: str) -> bytes:
        """The whole text's ids as little-endian unsigned 32-bit integers."""
        if self.is_plain(text):
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@cache
def encoder(path: str) -> Encoder:
    return Encoder(path)
