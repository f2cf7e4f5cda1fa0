"""Repair of conversations whose turns break the order of roles.

A good conversation is an optional opening by the system, then exchanges of a
user's message and an assistant's answer.  A generalised LR parser reads the
roles of the messages as they are and, beside keeping a message, may delete it,
give it another role or insert one.  All readings go on side by side in a
graph-structured stack: readings share the part of the stack they have in
common, and where two have equal stacks, only the one with the least cost goes
on; of equal costs, the one whose list of edits is least.

The parser sees only roles and faults, in the order of the messages, and gives
back edits; Spark joins these to the texts.  So a very long conversation takes
a few bytes a message in its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.llm.tables import written

#: Cost of each edit. A message that is kept or gets another role although it is cut off costs ``CUT_OFF`` more.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF = 5
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
ROLES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")

# The grammar: talk -> opening exchange | talk exchange; opening -> s | nothing; exchange -> u a.
# Its LR states: 0 start, 1 after the opening, 2 after the talk so far, 3 after s, 4 after u, 5 after u a,
# 6 and 7 after the exchange that ends a rule of talk.
SHIFTS = {(0, "s"): 3, (1, "u"): 4, (2, "u"): 4, (4, "a"): 5}
#: State at a rule's end: how many symbols the rule takes off the stack, and the symbol it puts there.
REDUCTIONS = {3: (1, "opening"), 5: (2, "exchange"), 6: (2, "talk"), 7: (2, "talk")}
GOTO = {(0, "opening"): 1, (0, "talk"): 2, (1, "exchange"): 6, (2, "exchange"): 7}
#: A conversation may end here: empty, or after an exchange.
FINAL = (0, 2)

#: A stack: its top state and the stack below, which other stacks may share.
Stack = tuple[int, "Stack | None"]
START: Stack = (0, None)
#: What any stack still needs from any other's remaining edits is at most two insertions, so dearer readings never win.
MOST_BEHIND = 2 * COSTS["I"]
PIECE = 512


def _push(stack: Stack, role: str) -> Stack | None:
    """The stack after a role, its finished rules reduced; None if the grammar has no such role here."""
    state = SHIFTS.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while rule := REDUCTIONS.get(stack[0]):
        for _ in range(rule[0]):
            stack = stack[1]
        stack = (GOTO[stack[0], rule[1]], stack)
    return stack


class RoleParser:
    """Reads the messages of one conversation and finds its cheapest repair.

    A reading is ``(cost, rank, edits, past)``: edits are its latest letters,
    ``past`` those before, in linked pieces, and ``rank`` the order of that past
    among all readings.  Pieces are cut at one length for all, so comparing
    cost, rank and letters compares whole lists of edits.
    """

    def __init__(self):
        self._tops: dict[Stack, tuple] = {}
        self._offer(self._tops, START, (0, 0, "", None))
        self._insert()

    def _offer(self, tops: dict[Stack, tuple], stack: Stack | None, reading: tuple) -> bool:
        """Merge a reading into the stacks; the start may also take an opening of nothing."""
        if stack is None or (stack in tops and tops[stack][:3] <= reading[:3]):
            return False
        tops[stack] = reading
        if stack == START:
            self._offer(tops, (GOTO[0, "opening"], START), reading)
        return True

    def _insert(self) -> None:
        """Follow every stack by inserted messages, as long as that makes a new or better one."""
        pending = list(self._tops)
        while pending:
            stack = pending.pop()
            cost, rank, edits, past = self._tops[stack]
            for role in ROLES:
                new = _push(stack, role)
                if self._offer(self._tops, new, (cost + COSTS["I"], rank, edits + "I", past)):
                    pending.append(new)

    def read(self, role: str, fault: str | None) -> None:
        """Read a message: the first letter of its role, and its fault if it has one."""
        tops: dict[Stack, tuple] = {}
        cut_off = CUT_OFF if fault == "truncated" else 0
        least = min(reading[0] for reading in self._tops.values())
        for stack, (cost, rank, edits, past) in self._tops.items():
            if cost > least + MOST_BEHIND:
                continue
            self._offer(tops, stack, (cost + COSTS["D"], rank, edits + "D", past))
            if fault in ("blank", "duplicate"):
                continue
            self._offer(tops, _push(stack, role), (cost + cut_off, rank, edits + "K", past))
            for other in ROLES:
                if other != role:
                    self._offer(tops, _push(stack, other), (cost + COSTS["R"] + cut_off, rank, edits + "R", past))
        self._tops = tops
        self._insert()
        if min(len(reading[2]) for reading in tops.values()) > PIECE:
            self._cut()

    def _cut(self) -> None:
        length = min(len(reading[2]) for reading in self._tops.values())
        heads = sorted({(reading[1], reading[2][:length]) for reading in self._tops.values()})
        ranks = {head: k for k, head in enumerate(heads)}
        for stack, (cost, rank, edits, past) in self._tops.items():
            head = edits[:length]
            self._tops[stack] = (cost, ranks[rank, head], edits[length:], (past, head))

    def result(self) -> tuple[int, str]:
        """The least cost of a repair, and its edits in order."""
        cost, _, edits, past = min((self._tops[s] for s in self._tops if s[0] in FINAL), key=lambda reading: reading[:3])
        pieces = [edits]
        while past:
            past, piece = past
            pieces.append(piece)
        return cost, "".join(reversed(pieces))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation; its messages come in order and may fill several batches."""
    names = ["conv_id", "step", "place", "edit", "new_role", "cost"]
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for conv_id, messages in groupby(rows, key=lambda row: row[0]):
        parser, letters = RoleParser(), []
        for _, _, letter, fault in messages:
            parser.read(letter, fault)
            letters.append(letter)
        cost, edits = parser.result()
        place, expected, step = 0, "u", 0
        for at in range(0, len(edits), 1 << 16):
            out = []
            for edit in edits[at : at + (1 << 16)]:
                step += 1
                place += edit != "I"
                new_role = None
                if edit in "KRI" and (edit != "K" or letters[place - 1] != "s"):
                    new_role = ROLES[expected] if edit != "K" else None
                    expected = "a" if expected == "u" else "u"
                out.append((conv_id, step, None if edit == "I" else place, edit, new_role, cost if step == 1 else 0))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)], names)


def examine_messages(rows: DataFrame) -> DataFrame:
    """The rows of ``rows(conv_id, turn, role, text)`` with their ``place`` in the conversation and their ``fault``.

    Messages are in the order of their turns, null first; equal turns by role
    and text.  The first fault that holds counts: ``blank`` (nothing but white
    space, or null), ``duplicate`` (role and text occur earlier) or
    ``truncated`` (the last character is no ``.``, ``!`` or ``?``).
    ``misplaced`` tells whether the role may not follow the one before.
    A null ``conv_id`` is a conversation of its own.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]
    whole = Window.partitionBy("conv_id").orderBy(*order)
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    letter = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    placed = rows.select("conv_id", "turn", "role", "text").repartition("conv_id")
    placed = placed.withColumn("place", F.row_number().over(whole).cast("long")).withColumn("letter", letter)
    before = F.lag("letter").over(Window.partitionBy("conv_id").orderBy("place"))
    placed = placed.withColumn("misplaced", before.isNotNull() & ~F.concat(before, "letter").isin("su", "ua", "au"))
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    fault = F.when(text == "", "blank").when(F.row_number().over(copies) > 1, "duplicate").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")
    return placed.withColumn("fault", fault)


def repair_conversations(examined: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation of examined rows a good order of roles.

    Returns a row per edit: ``conv_id``, ``step`` (from 1), ``edit`` (a letter,
    see ``EDITS``), the ``role`` and ``text`` of the message after it (null for
    a deleted one) and ``cost``, which adds up to that of the conversation.
    Blank and repeated messages are always deleted; inserted ones have an empty
    text.  An empty table gives no edits.
    """
    # Few bytes but much work a message: a fixed number keeps adaptive execution from joining the partitions.
    tasks = int(examined.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    light = examined.select("conv_id", "place", "letter", "fault").repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "place")
    edits = light.mapInArrow(_repair, "conv_id long, step long, place long, edit string, new_role string, cost long")
    texts = examined.select(F.col("conv_id").alias("own_id"), F.col("place").alias("own_place"), F.col("role").alias("old_role"), "text")
    joined = edits.join(texts, F.col("conv_id").eqNullSafe(F.col("own_id")) & (F.col("place") == F.col("own_place")), "left")
    stays = F.col("edit") != "D"
    return joined.select(
        "conv_id", "step", "edit", F.when(stays, F.coalesce("new_role", "old_role")).alias("role"), F.when(stays, F.coalesce("text", F.lit(""))).alias("text"), "cost"
    )


def conversation_reports(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation of ``rows(conv_id, turn, role, text)``, and its repair.

    The first table counts, per ``conv_id``, ``gaps`` (turns missing between
    the first and last), the messages with each fault and those ``illegal``
    after the one before; the second is :func:`repair_conversations`'.
    """
    examined = written(examine_messages(rows), "examined-messages")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS]
    counts = examined.groupBy("conv_id").agg(gaps, *faults, F.count_if("misplaced").alias("illegal"))
    return counts, written(repair_conversations(examined), "conversation-edits")
