"""Quality rules, personal data, tokens, packing and page text, against plain versions on small made-up rows."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stormcast.llm import chunked_bpe, packing, personal_data, quality_rules
from stormcast.llm.html_text import extract_text, page_text
from stormcast.llm.tokens import encoder, tokenizer_path

TEXTS = [
    "a b c a b c",
    "the cat sat the cat sat the cat sat on",
    "x\ny\nx\n\n \nx # $%",
    "Ünï cödé joined wörds 　 wide",
    " ".join(["the quick brown fox and the lazy dog of a town"] * 1 + [f"w{i}" for i in range(60)]),
    "# " * 80,
]


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    at = defaultdict(list)
    for i in range(len(words) - 2):
        at[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_a_plain_version(docs, odd_rows):
    rows = odd_rows + list(enumerate(TEXTS, 100))
    found = quality_rules.quality_rules(docs(rows)).collect()
    got = sorted((r["doc_id"] or -1, r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in found)
    assert got == sorted((i or -1, *_plain_counts(t or "")) for i, t in rows)
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert kept[104] and not kept[105] and not kept[1]
    assert quality_rules.quality_rules(docs([])).count() == 0


def test_personal_data_spans(docs, odd_rows):
    """The addresses and numbers are made up for the test."""
    text = "Ask é ann@mail.example.org or 10.0.0.256, 10.0.0.25; card 4111 1111 1111 1111 tel +1 (555) 010-9999."
    long_run = "a" * 50_000 + "@"
    found = personal_data.find_personal_data(docs([*odd_rows, (10, text), (11, long_run)]))
    rows = {r["doc_id"]: r for r in found.withColumn("masked", personal_data.masked_text()).collect()}
    spans = {k: [text[s["start"] : s["end"]] for s in rows[10][k]] for k in ("email", "ip", "card", "phone")}
    assert spans == {
        "email": ["ann@mail.example.org"],
        "ip": ["10.0.0.25"],
        "card": ["4111 1111 1111 1111"],
        "phone": ["+1 (555) 010-9999"],
    }
    assert rows[10]["masked"] == "Ask é [email] or 10.0.0.256, [ip]; card [card] tel [phone]."
    assert rows[11]["email"] == [] and rows[1]["masked"] == ""


def test_identifiers_after_telling_words(docs):
    """Made-up rows: the word before known addresses also finds a number of no known format."""
    rows = [(i, f"contact: user{i}12345@mail.example.org now") for i in range(30)]
    rows += [(100, "contact: AB-998877-Q now"), (101, "weight 12345678 grams")]
    found = {r["doc_id"]: r["id"] for r in personal_data.find_personal_data(docs(rows)).select("doc_id", "id").collect()}
    assert [s["x"] for s in found[100]] == ["AB-998877-Q"] and found[101] == []


def card_number(i):
    """A made-up number in groups of four whose last digit makes its checksum right."""
    digits = f"41111111111{i:04d}"
    doubled = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(digits))
    number = digits + str(-doubled % 10)
    return " ".join(number[k : k + 4] for k in range(0, 16, 4))


@pytest.mark.parametrize("seeds", [
    [f"{a}{b}@mail.example.org" for a in "abcdef" for b in "xyz"],
    [card_number(i) for i in range(9)],
    [f"+1 (017) 555-77{i}" for i in range(10, 28)],
    [f"10.0.0.{i}" for i in range(9)],
], ids=["email", "card", "phone", "ip"])
def test_every_kind_of_seed_teaches_its_word(docs, seeds):
    """The addresses and numbers are made up for the test."""
    rows = [(i, f"write to {s}") for i, s in enumerate(seeds)]
    rows += [(100, "write to AB-998877-Q, or to 555 010 9999."), (101, "about 12345678 grams"), (102, "write to 12 people")]
    found = {r["doc_id"]: [s["x"] for s in r["id"]] for r in personal_data.find_personal_data(docs(rows)).select("doc_id", "id").collect()}
    assert found[100] == ["AB-998877-Q", "555 010 9999"] and found[101] == found[102] == []


def test_more_telling_words_than_fit_a_list(docs):
    """Made-up rows: 600 words each stand before six addresses and one number of no known format."""
    rows = [(w, " ".join(f"word{w}x user{i}@mail.example.org" for i in range(6)) + f" word{w}x 99-{w:05d}-7") for w in range(600)]
    found = personal_data.find_personal_data(docs(rows)).select("doc_id", "id").collect()
    assert all(len(r["id"]) == 1 for r in found) and len(found) == 600


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_chunked_ids_and_round_trip(docs, odd_rows, tokenizer):
    passage = " ".join(f"shared passage number {i}, it's long" for i in range(300))
    rows = odd_rows + [(20, "one " + passage), (21, "two\n\n" + passage + "  end "), (22, "a<|endoftext|>b"), (23, "՘ 日本語 ٣٤ 're")]
    got = sorted((r["doc_id"] or -1, r["ids"], r["decoded"]) for r in chunked_bpe.encode_decode(docs(rows)).collect())
    want = []
    for i, t in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        want.append((i or -1, bytearray(np.array(ids, "<u4").tobytes()), tokenizer.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want)


def test_shared_passages_share_chunks():
    passage = " ".join(f"shared passage number {i}, it is long" for i in range(300))
    first, second = chunked_bpe.pieces("one " + passage), chunked_bpe.pieces("another start " + passage)
    assert "".join(first) == "one " + passage
    assert len(set(first) & set(second)) > 0.8 * len(set(first))


def test_packing_places_every_token_once(docs, odd_rows):
    rows = odd_rows + [(i, "word " * (i % 37)) for i in range(30, 90)]
    found = packing.pack(docs(rows), capacity=64).collect()
    total = sum(len(encoder(tokenizer_path()).encode(t or "")) // 4 + 1 for _, t in rows)
    by_sequence = defaultdict(list)
    for r in found:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r["length"] for r in found) == total
    assert len(by_sequence) <= -(-total // 64) * 1.02 + 1
    assert packing.pack(docs([]), capacity=64).count() == 0


def test_fullest_combination():
    assert packing.fullest_combination({7: 2, 5: 1, 3: 1}, 12) == {7: 1, 5: 1}
    assert packing.fullest_combination({9: 1}, 8) == {}
    assert sum(n * c for n, c in packing.fullest_combination({6: 5, 4: 1}, 15).items()) == 12


def test_page_text(spark):
    page = """<title>no</title><body><h1>Head</h1><p>one<p>two <b>bold</b><ul><li>a<li>b<ol><li>c</ol></ul>
    <div style="display: none">gone<p>also</div><script>var t="</p>";</script>
    <table><tr><td>x<td>longer<tr><td>wide cell<td>y</table>tail<br>end&amp;"""
    assert page_text(page) == (
        "Head\n\none\n\ntwo bold\n\n- a\n- b\n  1. c\n\nx          longer\nwide cell  y\n\ntail\nend&"
    )
    assert page_text("<html><head><title>no</title><meta charset=utf-8><p>one<p>two") == "one\n\ntwo"
    assert page_text("<head><style>p {}</style>\n plain text") == "plain text"
    drawing = "<p>a <svg><title>no</title><defs><text>no</text></defs><text>left</text><text>right</text></svg><p><math><mi>x</mi></math>"
    assert page_text(drawing) == "a\nleft\nright\n\nx"
    assert page_text(None) == page_text("") == ""
    assert page_text("<div>" * 20_000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, None, "t"), (1, "<p>a", "t")], "page_id long, html string, text string")
    assert sorted(r["text"] for r in extract_text(pages).collect()) == ["", "a"]
