"""Repair of conversations against a search through all edits, on turns made up for the test."""

from __future__ import annotations

import heapq
import random

import pytest

from quadro.llm import turn_repair
from quadro.llm.turn_repair import RoleParser, conversation_reports

#: What may follow what: nothing yet, the opening, a user's message, an answer.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def cheapest(messages: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The least cost and, of equal ones, the least list of edits, by trying edits in the order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(messages) and last in ("", "a"):
            return cost, edits
        steps = [(5, "I", at, role) for role in "ua"]
        if at < len(messages):
            role, fault = messages[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last))
            if fault in (None, "truncated"):
                more = 5 if fault else 0
                steps += [(more, "K", at + 1, role), (1 + more, "R", at + 1, "u"), (1 + more, "R", at + 1, "a")]
        for more, edit, to, role in steps:
            if (last, role) in NEXT:
                heapq.heappush(heap, (cost + more, edits + edit, to, NEXT[last, role]))


def parsed(messages):
    parser = RoleParser()
    for message in messages:
        parser.read(*message)
    return parser.result()


@pytest.mark.parametrize("piece", [turn_repair.PIECE, 2])
def test_edits_are_the_cheapest(monkeypatch, piece):
    monkeypatch.setattr(turn_repair, "PIECE", piece)
    rng = random.Random(1)
    for _ in range(1500):
        messages = [(rng.choice("uuuaaas x"), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 14))]
        assert parsed(messages) == cheapest(messages), messages


def test_very_long_conversation():
    messages = [("s", None)] + [("u", None)] * 30_001
    assert parsed(messages) == cheapest(messages)


def test_reports_of_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 2, "user", "Hi.", "x"), (1, 3, None, "What?", "x"), (1, None, "system", "Be kind.", "x"), (1, 5, "user", None, "x"),
        (2, None, "user", " \t", "x"), (3, 1, "assistant", "Cut off", "x"), (None, 1, "user", "A.", "x"), (None, 2, "assistant", "B.", "x"),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    counts, edits = conversation_reports(frame)
    assert {tuple(r) for r in counts.collect()} == {(1, 2, 1, 1, 0, 3), (2, 0, 1, 0, 0, 0), (3, 0, 0, 0, 1, 0), (None, 0, 0, 0, 0, 0)}
    found = {}
    for r in edits.orderBy("conv_id", "step").collect():
        found.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert found == {
        1: [("K", "system", "Be kind."), ("K", "user", "Hi."), ("D", None, None), ("R", "assistant", "What?"), ("D", None, None)],
        2: [("D", None, None)],
        3: [("D", None, None)],
        None: [("K", "user", "A."), ("K", "assistant", "B.")],
    }
    assert dict(edits.groupBy("conv_id").sum("cost").collect()) == {1: 5, 2: 2, 3: 2, None: 0}
    assert edits.where("false").count() == conversation_reports(frame.where("false"))[1].count() == 0
