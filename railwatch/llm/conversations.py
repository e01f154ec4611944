"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by turns of
user and assistant in alternation, ending with the assistant. Each turn is kept,
given the other role or deleted, and empty turns can be inserted. The cheapest
edits are found with Viterbi's algorithm over the four places a conversation can
be in; of equally cheap ones, those whose initials come first in the alphabet.

Turns are read as a sorted stream. The edits of the survivors (the best way to
each place so far) form a tree of backpointers in which every edit counts what
still refers to it. What no survivor refers to is dropped, and once all
survivors share an edit it is final and leaves with its turn. So a task holds
only turns whose edit is still open, however long a conversation is, besides a
digest of 16 bytes for each turn already seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: Places in a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that must follow at each place but for a system turn, and the place it leads to.
NEXT = [("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER)]
_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
_LEGAL = {"su", "ua", "au"}
#: A task hands on its results when it has so many, or so many characters of text.
_ROWS, _CHARACTERS = 4096, 1 << 22


class Edit:
    """A node of the backpointer tree; ``holds`` counts the edits and survivors that refer to it."""

    __slots__ = ("before", "depth", "kind", "turn", "role", "cost", "holds")

    def __init__(self, before: Edit | None, kind: str = "", turn: tuple | None = None, role: str | None = None, cost: int = 0):
        self.before, self.kind, self.turn, self.role, self.cost, self.holds = before, kind, turn, role, cost, 0
        self.depth = before.depth + 1 if before else 0


def _comes_first(a: Edit, a_kind: str, b: Edit, b_kind: str) -> bool:
    """Whether the initials up to ``a`` and then ``a_kind`` come before those of ``b``, from where the two part."""
    left, right = [a_kind], [b_kind]
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.kind)
            a = a.before
        else:
            right.append(b.kind)
            b = b.before
    return left[::-1] < right[::-1]


class Trellis:
    """The survivors of one conversation: for each place the least cost and the last edit, or None."""

    def __init__(self) -> None:
        self.root = Edit(None)
        self.root.holds = 1
        self.survivors: list[tuple[int, Edit] | None] = [(0, self.root), None, None, None]

    def _offer(self, best: list, place: int, cost: int, before: Edit, *edit) -> None:
        old = best[place]
        if old is None or cost < old[0] or (cost == old[0] and _comes_first(before, edit[0], old[1], old[2][0])):
            best[place] = (cost, before, edit)

    def _release(self, edit: Edit) -> None:
        edit.holds -= 1
        while edit.holds == 0 and edit.before is not None:
            edit.before, edit = None, edit.before
            edit.holds -= 1

    def _survive(self, found: tuple[int, Edit, tuple]) -> tuple[int, Edit]:
        cost, before, edit = found
        node = Edit(before, *edit)
        node.holds = 1
        before.holds += 1
        return cost, node

    def _insert(self) -> None:
        """Let survivors reach the next place by an inserted turn where that is cheaper, or as cheap and first in order."""
        for place, sources in ((USER, (START, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
            best: list = [None] * 4
            for source in sources:
                if self.survivors[source]:
                    cost, node = self.survivors[source]
                    self._offer(best, place, cost + INSERT_COST, node, INSERT, None, NEXT[source][0], INSERT_COST)
            old, new = self.survivors[place], best[place]
            if new and (old is None or new[0] < old[0] or (new[0] == old[0] and _comes_first(new[1], INSERT, old[1].before, old[1].kind))):
                self.survivors[place] = self._survive(new)
                if old:
                    self._release(old[1])

    def add(self, turn: tuple, role: str, fault: str | None) -> Iterator[Edit]:
        """Take in the next turn; yields the edits that are final now."""
        self._insert()
        best: list = [None] * 4
        more = TRUNCATED_COST if fault == "truncated" else 0
        for place, survivor in enumerate(self.survivors):
            if survivor is None:
                continue
            cost, node = survivor
            self._offer(best, place, cost + DELETE_COST, node, DELETE, turn, None, DELETE_COST)
            if fault in ("blank", "duplicate"):
                continue
            expected, then = NEXT[place]
            if role[:1] == expected[0]:
                self._offer(best, then, cost + more, node, KEEP, turn, role, more)
            else:
                self._offer(best, then, cost + REROLE_COST + more, node, REROLE, turn, expected, REROLE_COST + more)
                if place == START and role[:1] == "s":
                    self._offer(best, SYSTEM, cost + more, node, KEEP, turn, role, more)
        # Whatever follows the first two places can also follow an assistant turn, but for a system turn, which
        # would be deleted there. So they end once they cost more than that; else they would survive for ever.
        reached = min((best[place][0] + extra for place, extra in ((ASSISTANT, 0), (USER, INSERT_COST)) if best[place]), default=None)
        for place, extra in ((START, DELETE_COST), (SYSTEM, 0)):
            if reached is not None and best[place] and best[place][0] > reached + extra:
                best[place] = None
        old = self.survivors
        self.survivors = [found and self._survive(found) for found in best]
        for survivor in old:
            if survivor:
                self._release(survivor[1])
        return self._final()

    def _final(self) -> Iterator[Edit]:
        """Edits that all survivors share."""
        if self.root.holds == 1:
            path, node = [], next(s[1] for s in self.survivors if s)
            while node is not self.root:
                path.append(node)
                node = node.before
            ends = {id(s[1]) for s in self.survivors if s}
            while path and self.root.holds == 1 and id(self.root) not in ends:
                self.root = path.pop()
                self.root.before = None
                yield self.root

    def finish(self) -> Iterator[Edit]:
        """The edits still open when the conversation ends."""
        self._insert()
        ends = [self.survivors[place] for place in (START, ASSISTANT) if self.survivors[place]]
        best = min(ends, key=lambda s: s[0])
        for other in ends:
            if other[0] == best[0] and other is not best and _comes_first(other[1], "", best[1], ""):
                best = other
        path, node = [], best[1]
        while node is not self.root:
            path.append(node)
            node = node.before
        yield from reversed(path)


SCHEMA = pa.schema([
    ("turn", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("fault", pa.string()),
    ("illegal", pa.bool_()), ("role", pa.string()), ("text", pa.string()),
])


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(part[name].to_pylist() for name in ("conv_id", "turn", "role", "text")))


def _repaired(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Edits of all conversations of a sorted stream of turns."""
    rows: list[tuple] = []
    characters = step = 0
    conversation = trellis = last = None
    seen: set[bytes] = set()

    def put(edits: Iterator[Edit]) -> None:
        nonlocal step, characters
        for edit in edits:
            number, text, fault, illegal = edit.turn or (None, "", None, False)
            rows.append((conversation, number, step, edit.kind, edit.cost, fault, illegal, edit.role, text))
            edit.turn = None
            step += 1
            characters += len(text)

    def batch() -> pa.RecordBatch:
        arrays = [pa.array(column, field.type) for column, field in zip(zip(*rows), [pa.field("conv_id", id_type), *SCHEMA])]
        rows.clear()
        return pa.RecordBatch.from_arrays(arrays, ["conv_id", *SCHEMA.names])

    for owner, number, role, text in _turns(batches):
        if trellis is None or owner != conversation:
            if trellis:
                put(trellis.finish())
            conversation, trellis, last, step, seen = owner, Trellis(), None, 0, set()
        body = text.rstrip(_BLANKS)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not body else "duplicate" if digest in seen else None if body[-1] in ".!?" else "truncated"
        seen.add(digest)
        illegal = last is not None and last + role[:1] not in _LEGAL
        last = role[:1]
        put(trellis.add((number, text, fault, illegal), role, fault))
        if len(rows) >= _ROWS or characters >= _CHARACTERS:
            yield batch()
            characters = 0
    if trellis:
        put(trellis.finish())
    if rows:
        yield batch()


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), one row each.

    ``step`` numbers the edits of a conversation. ``edit`` is K (keep), R (give
    the role in ``role``), D (delete, ``role`` is null) or I (insert an empty
    turn); rows other than D, in order, are the repaired conversation. ``fault``
    is the first that holds of a turn: blank, duplicate (role and text came
    before) or truncated (ends without . ! or ?); the first two must go.
    ``illegal`` marks turns whose role can't follow the one before. ``turn`` and
    ``text`` are as given.

    Turns are taken in order of ``turn``, nulls first, then role and text. A
    null role or text counts as one space; a null conv_id is a conversation too.
    """
    blank = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    sorted_turns = turns.select("conv_id", F.col("turn").cast("long"), blank("role"), blank("text")).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text"
    )
    id_type = turns.schema["conv_id"].dataType
    return sorted_turns.mapInArrow(
        lambda batches: _repaired(batches, to_arrow_type(id_type)), f"conv_id {id_type.simpleString()}, turn long, step long, edit string, cost long, fault string, illegal boolean, role string, text string"
    )


def repair_summaries(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: faults found in its ``turns``, cost and digest of its repair.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``audit`` holds the edits' initials, and ``repaired_sha256`` is taken over
    the repaired lines ``role:text``. Conversations without turns get zeros, an
    empty audit and the digest of an empty text.
    """
    edits = repair(turns)
    line = F.when(F.col("role").isNotNull(), F.concat("role", F.lit(":"), "text"))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    found = edits.groupBy(F.col("conv_id").alias("_conv")).agg(
        (F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))).alias("gaps"),
        *map(count, ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(F.struct("step", "edit", line.alias("line")))).alias("_edits"),
    )
    joined = conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    text = lambda parts: F.coalesce(F.array_join(parts, ""), F.lit(""))
    lines = F.coalesce(F.array_join(F.col("_edits.line"), "\n"), F.lit(""))
    return joined.select(
        "conv_id",
        *map(zero, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        text(F.col("_edits.edit")).alias("audit"),
        F.sha2(lines, 256).alias("repaired_sha256"),
    )
