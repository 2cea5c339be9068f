"""Find faults in conversations and the cheapest edits that mend their structure."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.tables import arrow_rows, save, tidy

SPACE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
# What the messages so far end with: nothing, a system message, one of the
# user or one of the assistant. Only the first and the last may end a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Whose turn it is after each of these, and what a kept role leads to.
EXPECTED = (USER, USER, ASSISTANT, USER)
MAY_FOLLOW = {(START, SYSTEM), *enumerate(EXPECTED)}
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEEP, INSERT, REROLE, DELETE, LEFT_TRUNCATED = 0, 2, 2, 3, 1
ROWS_OUT = 2000

Costs = tuple[int, int, int, int]
SCHEMA = ("conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _with_inserts(costs: list[float]) -> Costs:
    """Costs from each state on, where messages can be inserted first."""
    user, assistant = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    return min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, assistant


# After the last message.
END = _with_inserts([0, float("inf"), float("inf"), 0])


def _edits(mark: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit of a message."""
    fault, role = divmod(mark, 4)
    yield "D", DELETE, state
    if fault not in (BLANK, DUPLICATE):
        more = LEFT_TRUNCATED if fault == TRUNCATED else 0
        if (state, role) in MAY_FOLLOW:
            yield "K", KEEP + more, role
        yield "R", REROLE + more, EXPECTED[state]


@lru_cache(maxsize=1 << 14)
def _before(mark: int, after: Costs) -> tuple[Costs, int]:
    """Costs of each state before a message, above the least one, and the least one."""
    costs = _with_inserts([min(cost + after[end] for _, cost, end in _edits(mark, state)) for state in range(4)])
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@lru_cache(maxsize=1 << 16)
def _choose(mark: int, after: Costs, state: int) -> tuple[str, int]:
    """Least letters of the cheapest edits up to and with a message, and the state then."""
    costs, least = _before(mark, after)
    letters = ""
    while True:
        cheapest = [(letter, end) for letter, cost, end in _edits(mark, state) if cost + after[end] == costs[state] + least]
        if INSERT + costs[EXPECTED[state]] == costs[state]:
            cheapest.append(("I", EXPECTED[state]))
        letter, state = min(cheapest)
        letters += letter
        if letter != "I":
            return letters, state


def cheapest_edits(marks: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, the ASCII-least of equal ones.

    Each byte of ``marks`` is a message's fault times 4 plus its role. Costs
    are worked out from the end, but kept only at every n-th message, n being
    the square root of their number. On the way forward they are worked out
    again for the messages between two of these.
    """
    step = isqrt(len(marks)) + 1
    kept, after, total = {}, END, 0
    for at in range(len(marks) - 1, -1, -1):
        if (at + 1) % step == 0 or at + 1 == len(marks):
            kept[at // step] = after
        after, least = _before(marks[at], after)
        total += least
    total += after[START]
    letters, state = [], START
    for block in range(-(-len(marks) // step)):
        part, costs = marks[block * step : (block + 1) * step], [kept[block]]
        for mark in reversed(part[1:]):
            costs.append(_before(mark, costs[-1])[0])
        for mark, after in zip(part, reversed(costs)):
            edits, state = _choose(mark, after, state)
            letters.append(edits)
    while state not in (START, ASSISTANT):
        letters.append("I")
        state = EXPECTED[state]
    return total, "".join(letters)


class _Conversation:
    """One conversation, whose messages are read twice: first their marks, then their texts."""

    def __init__(self) -> None:
        self.marks, self.turns, self.first, self.last = bytearray(), 0, None, None
        self.audit, self.at, self.state, self.sum, self.empty = None, 0, START, hashlib.sha256(), True

    def mark(self, turn: int | None, mark: int) -> None:
        self.marks.append(mark)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def _add(self, role: str, text: str) -> None:
        self.sum.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
        self.empty = False

    def _insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self.state = EXPECTED[self.state]
            self._add(NAMES[self.state], "")
            self.at += 1

    def edit(self, role: str, text: str) -> None:
        """Apply the next edits to a message and add what is left to the checksum."""
        if self.audit is None:
            self.cost, self.audit = cheapest_edits(bytes(self.marks))
        self._insert()
        letter, self.at = self.audit[self.at], self.at + 1
        if letter != "D":
            self.state = INITIALS[role[0]] if letter == "K" else EXPECTED[self.state]
            self._add(role if letter == "K" else NAMES[self.state], text)

    def result(self) -> tuple:
        self._insert()
        faults = [sum(self.marks.count(4 * fault + role) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        roles = bytes(mark % 4 for mark in self.marks)
        legal = sum((a, b) in MAY_FOLLOW and a != START for a, b in zip(roles, roles[1:]))
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *faults, len(roles) - 1 - legal, self.cost, self.audit, self.sum.hexdigest()


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations one after another, each with its marks before its texts."""
    current, conversation, out = None, None, []
    schema = pa.schema([(name, pa.string() if name in ("audit", "repaired_sha256") else pa.int64())
                        for name in (part.split()[0] for part in SCHEMA.split(", "))])
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    for batch in batches:
        for key, mark, turn, role, text in zip(*[column.to_pylist() for column in batch.columns]):
            if conversation is None or key != current:
                if conversation:
                    out.append((current, *conversation.result()))
                current, conversation = key, _Conversation()
                if len(out) >= ROWS_OUT:
                    yield pack(out)
                    out = []
            if mark is not None:
                conversation.mark(turn, mark)
            else:
                conversation.edit(role, text)
    if conversation:
        yield pack([*out, (current, *conversation.result())])


@tidy
def repair_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    Messages are taken by turn, missing ones first; those of equal turns by
    role and the start of the text. Each has one fault at most: it is
    blank, repeats an earlier one's role and text, or doesn't end in ``.``,
    ``!`` or ``?``. A mended conversation is empty, or user and assistant take
    turns, the assistant last, perhaps after one system message. Roles count
    by their first letter.

    Edits, by their letters in ``audit``: K keeps a message (free), R gives it
    the role that is due (2), D deletes it (3), as blank and repeated ones must
    be, and I inserts an empty message (2). A truncated message that stays costs
    1 more. Of equally cheap edits the ASCII-least are taken.

    Returns per conversation ``gaps`` (turn numbers that are missing between
    the first and the last), ``blank``, ``duplicate`` and ``truncated``
    messages, ``illegal`` (neighbours whose roles can't follow each other),
    ``cost``, ``audit`` and ``repaired_sha256``, of ``role:text`` lines.
    Missing roles and texts count as a blank; a missing conversation id is one
    of its own. Other columns are ignored.

    A conversation of any length is read as a stream, as its checksum demands.
    Only a byte for each message and its edits are held in memory.
    """
    filled = lambda name: F.coalesce(messages[name], F.lit(" "))
    rows = messages.select(messages[conversation].cast("long").alias("conversation"), messages[turn].cast("long").alias("turn"),
                           filled(role).alias("role"), filled(text).alias("text"))
    rows = rows.withColumns({"start": F.left("text", F.lit(64)), "name": F.unhex(F.md5(F.col("text").cast("binary")))})
    in_turn = F.asc_nulls_first("turn")
    seen = F.row_number().over(Window.partitionBy("conversation", "role", "name").orderBy(in_turn)) > 1
    trimmed = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(trimmed == "", BLANK).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED))
    initial = F.left("role", F.lit(1))
    who = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    # Texts stay out of the first window, so that they are moved once only.
    marks = rows.select("conversation", "turn", "role", "start", "name", fault.alias("fault"), who.alias("who"))
    marks = marks.withColumn("seen", seen & (F.col("fault") != BLANK))
    mark = F.when(F.col("seen"), DUPLICATE).otherwise(F.col("fault")) * 4 + F.col("who")
    marks = marks.select("conversation", "turn", "role", "start", "name", "seen", mark.alias("mark"))
    both = marks.unionByName(rows, allowMissingColumns=True).repartition("conversation").sortWithinPartitions(
        "conversation", F.col("mark").isNull(), in_turn, "role", "start", "name", "seen")
    with arrow_rows(messages.sparkSession, 1000):
        repaired = save(both.select("conversation", "mark", "turn", "role", "text").mapInArrow(_repair, SCHEMA), "repaired")
    return repaired.withColumnRenamed("conversation", conversation)
