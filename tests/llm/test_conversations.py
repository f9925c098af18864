"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from stormcast.llm.conversations import conversation_digests, repair
from stormcast.llm.edit_costs import NEXT, cheapest_edits

TURNS = "conv_id long, turn long, role string, text string, cost string, audit string"


def _search(sequence):
    """Cost and edits of the cheapest repair, trying every edit at every place."""

    @cache
    def best(i, state, inserted):
        found = [(0, "")] if i == len(sequence) and state in (0, 3) else []
        steps = [(2, "I", i, then, inserted + 1) for (s, role), then in NEXT.items() if s == state and role != "s" and inserted < 3]
        if i < len(sequence):
            kind, fault = divmod(int(sequence[i], 16), 4)
            steps.append((3, "D", i + 1, state, 0))
            for (s, role), then in NEXT.items():
                if s == state and fault < 2:
                    if "sua."[kind] == role:
                        steps.append((fault, "K", i + 1, then, 0))
                    elif role != "s":
                        steps.append((fault + 2, "R", i + 1, then, 0))
        for cost, letter, *rest in steps:
            later = best(*rest)
            if later:
                found.append((cost + later[0], letter + later[1]))
        return min(found, default=None)

    return best(0, 0, 0)


def test_edits_are_the_cheapest():
    rng = random.Random(3)
    sequences = ["".join(rng.choices("0123456789abcdef", [2, 1, 1, 1, 6, 2, 1, 1, 6, 2, 1, 1, 2, 1, 1, 1], k=rng.randint(1, 8))) for _ in range(1500)]
    sequences += ["48" * 50, "4" * 61, "8" * 40, "b" * 30, "0" * 33]
    assert cheapest_edits(sequences) == {s: _search(s) for s in sequences}
    assert cheapest_edits([]) == {}


def _expected(rows):
    """The report's row and the repaired lines of one conversation, one turn after another."""
    rows = sorted(((t, *(" " if x is None else x for x in said)) for t, *said in rows), key=lambda r: (r[0] is not None, r))
    symbols, seen = "", set()
    for _, role, text in rows:
        fault = 3 if not text.strip() else 2 if (role, text) in seen else 0 if text.strip()[-1] in ".!?" else 1
        seen.add((role, text))
        symbols += f"{4 * ('sua'.find(role[:1]) if role[:1] in ('s', 'u', 'a') else 3) + fault:x}"
    cost, audit = _search(symbols)
    turns = [t for t, *_ in rows if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    faults = [sum(int(s, 16) % 4 == f for s in symbols) for f in (3, 2, 1)]
    lines, left = [], iter(rows)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit in "RI":
            role = "assistant" if lines and lines[-1].startswith("u") else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *faults, illegal, cost, audit), lines


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    rows = {}
    for i in range(150):
        roles = rng.choices(["system", "user", "assistant", "tool", "", None], [1, 5, 5, 1, 0.3, 0.3], k=rng.randint(1, 9))
        rows[i] = [(rng.choice([None, 2 * t, t]), r, rng.choice(["Yes.", "No!", f"What {t}?", "and then", "", None, " \n", "Hm.\t "])) for t, r in enumerate(roles)]
    rows[None] = [(0, "user", "no id."), (1, "assistant", "none.")]
    rows[900] = [(t, "user" if t % 2 else "assistant", f"turn {t}.") for t in range(1000)] + [(None, None, None)] * 5
    return rows


def test_reports_and_repaired_turns(spark, conversations):
    table = spark.createDataFrame([(i, *row, "x", "y") for i, rows in conversations.items() for row in rows], TURNS)
    report, turns = repair(table.repartition(3))
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    lines = {i: {} for i in conversations}
    for r in turns.collect():
        lines[r["conv_id"]][r["position"]] = f"{r['role']}:{r['text']}"
    small = {i: rows for i, rows in conversations.items() if i != 900}
    assert {i: found[i] for i in small} == {i: _expected(rows)[0] for i, rows in small.items()}
    assert {i: [lines[i][k] for k in range(len(lines[i]))] for i in small} == {i: _expected(rows)[1] for i, rows in small.items()}
    # The long one opens with blank turns and the assistant, and ends with the user.
    assert found[900] == (0, 5, 0, 0, 5, 5 * 3 + 4, "DDDDDI" + "K" * 1000 + "I")
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(turns).collect()}
    text = lambda i: "\n".join(lines[i][k] for k in range(len(lines[i])))
    assert digests == {i: hashlib.sha256(text(i).encode()).hexdigest() for i in lines if lines[i]}


def test_no_turns(spark):
    report, turns = repair(spark.createDataFrame([], TURNS))
    assert report.count() == 0 and conversation_digests(turns).count() == 0
