"""Repaired conversations against a search through every possible list of edits."""

import hashlib
import itertools
import random
import re

import pytest

from wordloom.llm import conversation_repair as repair

WELL_FORMED = re.compile("(s?(ua)+)?")
#: Made-up turns: good, truncated, blank and with a strange role.
TEXTS = ["Yes.", "No!", "Why?", "cut off", " \t", "", "End. \n"]


def plain_faults(turns):
    seen, faults = set(), ""
    for role, text in turns:
        said = text.strip(" \t\n\x0b\f\r")
        faults += "b" if not said else "d" if (role, text) in seen else "t" if said[-1] not in ".!?" else "."
        seen.add((role, text))
    return faults


def apply(turns, faults, edits):
    """``(cost, repaired turns)`` or None if these edits do not mend the conversation."""
    at, cost, done = 0, 0, []
    for edit in edits:
        if edit != "I":
            if at == len(turns):
                return None
            (role, text), fault = turns[at], faults[at]
            at += 1
        if edit == "D":
            cost += 4
            continue
        if edit == "I":
            cost, role, text = cost + 3, None, ""
        elif fault in "bd":
            return None
        else:
            cost += 3 * (fault == "t") + 3 * (edit == "R")
        if edit != "K":
            role = "assistant" if done and done[-1][0][:1] == "u" else "user"
        done.append((role, text))
    legal = at == len(turns) and WELL_FORMED.fullmatch("".join(r[:1] or "-" for r, _ in done))
    return (cost, done) if legal else None


def best(turns):
    faults = plain_faults(turns)
    found = []
    for n in range(len(turns), 2 * len(turns) + 3):
        for edits in itertools.product("DIKR", repeat=n):
            if edits.count("I") == n - len(turns) and (result := apply(turns, faults, edits)):
                found.append((result[0], "".join(edits), result[1]))
    return min(found, key=lambda f: f[:2])


def made_conversations(draw, most, count):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [[(draw.choice(roles), draw.choice(TEXTS[:3] * 2 + TEXTS)) for _ in range(draw.randint(0, most))] for _ in range(count)]


def test_cheapest_edits_equal_a_full_search():
    for turns in made_conversations(random.Random(4), 3, 250):
        expected = best(turns)[:2]
        assert repair.cheapest_edits([r[:1] for r, _ in turns], plain_faults(turns)) == expected, turns


def test_unreachable_goal():
    with pytest.raises(ValueError):
        repair.cheapest_edits(["u"], ".", repair.ASKED, repair.START)


def expected_row(conv, turns):
    faults = plain_faults(turns)
    cost, audit = repair.cheapest_edits([r[:1] for r, _ in turns], faults)
    done = apply(turns, faults, audit)[1]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return (conv, 0, *(faults.count(f) for f in "bdt"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in done).encode()).hexdigest())


@pytest.mark.parametrize("piece_turns", [1, 3, 32])
def test_pieces_give_what_whole_conversations_give(spark, piece_turns):
    conversations = made_conversations(random.Random(6), 14, 60)
    rows = [(i, at, role, text, "x") for i, turns in enumerate(conversations) for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in range(60)] * 2 + [(None,)], "conv_id long")
    got = sorted(map(tuple, repair.repair_report(turns, ids, piece_turns).collect()))
    assert got == [expected_row(i, c) for i, c in enumerate(conversations)]


def test_odd_rows(spark):
    """Made-up rows: nulls everywhere, repeated rows, gaps and repeated turn numbers."""
    rows = [(1, None, "user", "First."), (1, 5, None, "Who?"), (1, 9, "assistant", None), (1, 9, "assistant", None), (1, 9, "assistant", "Last."),
            (2, None, "user", "x" * 200_000), (None, 1, "user", "No one."), (3, 7, "user", "Same."), (3, 7, "user", "Same.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair.repair_report(turns).collect()}
    assert got.keys() == {1, 2, 3}
    ordered = [("user", "First."), (" ", "Who?"), ("assistant", " "), ("assistant", " "), ("assistant", "Last.")]
    assert tuple(got[1]) == (1, 3, *expected_row(1, ordered)[2:])
    assert tuple(got[2]) == expected_row(2, [("user", "x" * 200_000)])
    assert (got[3].gaps, got[3].duplicate, got[3].audit) == (0, 1, "KDI")
    assert repair.repair_report(turns.where("false")).count() == 0
