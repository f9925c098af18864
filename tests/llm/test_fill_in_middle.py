"""Fill-in-the-middle texts against a plain rewriting with regular expressions."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormcast.llm.fill_in_middle import boundaries, fill_in_middle, rearranged_documents, restored_text
from stormcast.llm.position_set import Bitmap, Positions, PositionSet, Runs

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize(
    ("members", "kind"),
    [
        (np.arange(0, 60_000, 37), Positions),
        (np.flatnonzero(np.random.default_rng(1).random(65_536) < 0.4), Bitmap),
        (np.concatenate([np.arange(10, 9_000), np.arange(20_000, 65_536)]), Runs),
    ],
)
def test_every_member_is_found_by_its_rank(members, kind):
    whole = np.concatenate([members, members + (1 << 16), members + (5 << 16)])
    places = PositionSet(whole)
    assert len(places) == len(whole) and {type(c) for c in places.containers} == {kind}
    ranks = [0, 1, 63, 64, len(members) - 1, len(members), 2 * len(members) + 7, len(whole) - 1]
    assert [places.select(k) for k in ranks] == whole[ranks].tolist()


def test_units():
    text = "\n one  two\nthree \t"
    places = {unit: boundaries(text, unit) for unit in ("word", "line", "character")}
    ends = lambda unit: [places[unit].select(k) for k in range(len(places[unit]))]
    assert ends("word") == [0, 5, 10, 16, 18]
    assert ends("line") == [0, 1, 11, 18]
    assert ends("character") == list(range(19))


def _by_hand(doc_id, text):
    """Rewrites one text as the docstring says, with word units and the default settings."""
    text, digest = text or "", hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if d % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_plain_python(docs, odd_rows):
    rows = odd_rows + [(i, f" ünit {i}\n\n𝒳 < P>  <S {i * 'x '}") for i in range(20, 120)] + [(i, f"a <M> {i}") for i in range(200, 210)]
    found = fill_in_middle(docs(rows))
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted((_by_hand(*r) for r in rows), key=key)
    assert {r["form"] for r in found.collect()} == {"plain", "psm", "spm"}
    back = [(r["doc_id"], r["text"]) for r in found.select("doc_id", restored_text().alias("text")).collect()]
    assert sorted(back, key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert fill_in_middle(docs([])).count() == 0


def test_other_markers_and_units(docs):
    markers = ("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    rows = [(i, f"first {i}\nsecond\nthird (a|b)\n") for i in range(40)]
    found = fill_in_middle(docs(rows), percent=100, unit="line", markers=markers)
    assert {r["text"] for r in found.select(restored_text(markers).alias("text")).collect()} == {t for _, t in rows}
    assert {r["n"] for r in found.collect()} == {3} and "plain" not in {r["form"] for r in found.collect()}


def test_digests_of_a_folder(spark, docs, odd_rows, tmp_path):
    docs(odd_rows).write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(*(row := _by_hand(i, t))[:5], sha(row[5]), sha(t or "")) for i, t in odd_rows]
    assert sorted(map(tuple, rearranged_documents(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)
