"""Cheapest repairs of role sequences: a shared grammar over the sequences, with one table of costs per rule."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np

ROLES = "sua"
"""Initials of system, user and assistant. Any other role counts as a fourth kind."""
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
"""What may be wrong with a turn. Its symbol is ``4 * kind of role + fault``, as one hexadecimal digit."""
RULE_SHARE = 100
"""A pair of symbols becomes a rule only if it stands for one in so many symbols or more; rules save work, not change results."""

START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
"""Where a turn of a role may follow, and what has been said then: an opening by the system, then user and assistant by turns."""

PRIME, BASE = (1 << 61) - 1, 0x5DEECE66D


class Rope:
    """A string made of two shared halves. Its hash lets equal stretches of two ropes be passed over unread."""

    __slots__ = ("length", "digest", "power", "parts")

    def __init__(self, parts: str | tuple[Rope, Rope]):
        self.parts = parts
        if isinstance(parts, str):
            self.length, self.digest, self.power = 1, ord(parts), BASE
        else:
            a, b = parts
            self.length, self.power = a.length + b.length, a.power * b.power % PRIME
            self.digest = (a.digest * b.power + b.digest) % PRIME

    def __str__(self) -> str:
        letters, waiting = [], [self]
        while waiting:
            parts = waiting.pop().parts
            if isinstance(parts, str):
                letters.append(parts)
            else:
                waiting += parts[::-1]
        return "".join(letters)

    def __lt__(self, other: Rope) -> bool:
        mine, theirs = [self], [other]
        while mine and theirs:
            a, b = mine.pop(), theirs.pop()
            if (a.length, a.digest) == (b.length, b.digest):
                continue
            if a.length == b.length == 1:
                return a.parts < b.parts
            if a.length >= b.length:
                mine += a.parts[::-1]
                theirs.append(b)
            else:
                theirs += b.parts[::-1]
                mine.append(a)
        return bool(theirs)


Costs = dict[tuple[int, int], tuple[int, Rope | None]]
"""From one state to another: the lowest cost, and the first of the edits that have it; None stands for no edit."""


def better(a: tuple[int, Rope | None], b: tuple[int, Rope | None] | None) -> bool:
    return b is None or a[0] < b[0] or (a[0] == b[0] and a[1] is not b[1] and b[1] is not None and (a[1] is None or a[1] < b[1]))


def followed(first: Costs, second: Costs) -> Costs:
    """Costs of the first stretch and then the second: a matrix product with minimum and sum."""
    out: Costs = {}
    for (start, middle), (cost, edits) in first.items():
        for (entry, end), (more, later) in second.items():
            if entry == middle:
                joined = edits if later is None else later if edits is None else Rope((edits, later))
                if better(found := (cost + more, joined), out.get((start, end))):
                    out[start, end] = found
    return out


KEEP, REROLE, DELETE, INSERT = map(Rope, "KRDI")
_one = {(a, b): (2, INSERT) for (a, role), b in NEXT.items() if role != "s"}
INSERTS: Costs = {**followed(_one, _one), **_one, **{(s, s): (0, None) for s in range(4)}}
"""No more than two turns in a row are worth inserting."""


def turn_costs(symbol: int) -> Costs:
    """What one turn may cost, with turns inserted before it."""
    kind, fault = divmod(symbol, 4)
    costs: Costs = {(s, s): (3, DELETE) for s in range(4)}
    if fault in (SOUND, TRUNCATED):
        for (state, role), then in NEXT.items():
            kept = ROLES[kind : kind + 1] == role
            if kept or role != "s":
                costs[state, then] = (fault, KEEP) if kept else (fault + 2, REROLE)
    return followed(INSERTS, costs)


def shared_rules(codes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replaces the commonest pair of neighbours by a new symbol, again and again; -1 separates sequences.

    Returns the shortened sequences and the pair behind each new symbol, the first of which is 16.
    """
    rules: list[tuple[int, int]] = []
    while len(codes) > 1:
        pairs = (codes[:-1] << 32) + codes[1:]
        values, counts = np.unique(pairs[(codes[:-1] >= 0) & (codes[1:] >= 0)], return_counts=True)
        if not len(counts) or counts.max() < max(2, len(codes) / RULE_SHARE):
            break
        pair = values[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        if pair >> 32 == pair & 0xFFFFFFFF:  # in a run of one symbol, every other place starts a pair
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - run) % 2 == 0]
        codes = codes.copy()
        codes[at] = 16 + len(rules)
        codes = np.delete(codes, at + 1)
        rules.append((int(pair >> 32), int(pair & 0xFFFFFFFF)))
    return codes, rules


def cheapest_edits(sequences: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Cost and edits of the cheapest repair of each sequence of turn symbols.

    Turns are kept (K), given another role (R) or deleted (D), and new ones are inserted
    (I), until nothing is left or an optional system turn is followed by user and assistant by turns.
    Of equally cheap repairs the one whose letters come first in the alphabet is chosen.
    """
    wanted = sorted(set(sequences))
    alike = str.maketrans({f"{4 * kind + fault:x}": f"{BLANK:x}" for kind in range(4) for fault in (DUPLICATE, BLANK)})
    text = ";".join(s.translate(alike) for s in wanted)
    value = np.full(128, -1, np.int64)
    value[[ord(f"{i:x}") for i in range(16)]] = range(16)
    codes, rules = shared_rules(value[np.frombuffer(text.encode(), np.uint8)])
    tables = {symbol: turn_costs(symbol) for symbol in range(16)}
    for i, (a, b) in enumerate(rules):
        tables[16 + i] = followed(tables[a], tables[b])
    found = {}
    for sequence, part in zip(wanted, np.split(codes, np.flatnonzero(codes < 0))):
        start: Costs = {(START, START): (0, None)}
        ends = followed(reduce(followed, (tables[c] for c in part.tolist() if c >= 0), start), INSERTS)
        empty, whole = ends[START, START], ends[START, ASSISTANT]
        cost, edits = whole if better(whole, empty) else empty
        found[sequence] = cost, "" if edits is None else str(edits)
    return found
