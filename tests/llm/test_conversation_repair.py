"""Conversation repair against a search through all possible edits."""

from __future__ import annotations

import itertools
import re

import pytest

from tickwise.llm.conversation_repair import repair, repair_conversations

VALID = re.compile(r"(s?(ua)+)?\Z")


def cheapest(turns):
    """Lowest (cost, audit) over every way to delete, keep, rerole and insert."""
    best = None
    gaps = ["", "u", "a", "ua", "au"]
    for before in itertools.product(gaps, repeat=len(turns) + 1):
        if sum(map(len, before)) > 3:
            continue
        for edits in itertools.product("DKua", repeat=len(turns)):
            roles, audit, cost = "", "", 0
            for (role, fault), ins, edit in zip(turns, before, edits):
                roles, audit, cost = roles + ins, audit + "I" * len(ins), cost + 5 * len(ins)
                if edit == "D":
                    audit, cost = audit + "D", cost + 2
                    continue
                if fault in ("blank", "duplicate"):
                    break
                roles += role if edit == "K" else edit
                audit += "K" if edit == "K" else "R"
                cost += (edit != "K") + 5 * (fault == "truncated")
            else:
                roles, audit, cost = roles + before[-1], audit + "I" * len(before[-1]), cost + 5 * len(before[-1])
                if VALID.match(roles) and (best is None or (cost, audit) < best):
                    best = (cost, audit)
    return best


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_repair_is_the_cheapest_of_all(length):
    turns = [(r, f) for r in "sua?" for f in ("", "truncated", "blank")]
    cases = list(itertools.product(turns, repeat=length))
    for case in cases[::1 if length < 3 else 97]:
        found = repair(list(case))
        assert (found.cost, found.audit) == cheapest(case), case


def test_long_conversations_take_linear_time():
    found = repair([("u", ""), ("a", "")] * 200_000 + [("u", "")])
    assert found.cost == 2 and len(found.audit) == 400_001


def test_faults_and_repaired_turns(spark):
    # made-up conversations: a repeated answer, a NULL role, equal turn numbers, a missing turn, a NULL id
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 2, "assistant", "Yes."), (1, 5, "user", " \n"),
            (2, None, None, "Odd."), (2, 3, "assistant", "No full stop"), (None, 1, "user", "One?"), (None, 1, "assistant", "A."),
            (3, 1, "user", "B."), (3, 1, "assistant", "A!")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    summary, repaired = repair_conversations(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in summary.collect()}
    assert got == {1: (2, 1, 1, 0, 1, 4, "KKDD"), 2: (0, 0, 0, 1, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 2, "RR"), 3: (0, 0, 0, 0, 0, 2, "RR")}
    lines = [(r["conv_id"], r["role"], r["text"]) for r in repaired.orderBy("conv_id", "place", "nth").collect()]
    assert lines == [(None, "user", "A."), (None, "assistant", "One?"), (1, "user", "Hi."), (1, "assistant", "Yes."),
                     (3, "user", "A!"), (3, "assistant", "B.")]


def test_no_turns(spark):
    summary, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert summary.count() == repaired.count() == 0
