"""Repair of damaged dialogues by generalised LR parsing.

A sound dialogue is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Turns are read in order by a shift-reduce parser that may
also delete, rerole or insert a turn at a price, so it stands in several states at
once. Their stacks form one graph: each top points to the top that it grew from,
and equal tops merge into the cheapest, ties going to the least audit (the edits'
initials in order). What all tops have in common is settled and leaves the parser,
so a dialogue of any length needs little more memory than its open end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each stack top can read, and the top that is left. An answer is reduced at
#: once with its question and all pairs before to ``paired``.
READS = {"start": {"s": "opened", "u": "asked"}, "opened": {"u": "asked"},
         "asked": {"a": "paired"}, "paired": {"u": "asked"}}
COMPLETE = ("start", "paired")
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: No top can make up for being dearer than the cheapest one by more than this: that one can
#: delete a system turn or insert an answer and then follow the same way.
HOPELESS = INSERT + DELETE
#: Turns read before looking for what is settled.
SETTLE = 512
BLANK = " \t\n\x0b\x0c\r"

EDITS = "position long, edit string, turn long, role string, new_role string, text string, fault string, misplaced boolean"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class _Top:
    """A stack top: its price, its rank by audit, and the edits since the top it grew from."""

    __slots__ = ("cost", "rank", "before", "edits")

    def __init__(self, cost: int, rank: int, before: _Top | None, edits: tuple):
        self.cost, self.rank, self.before, self.edits = cost, rank, before, edits


def _inserted(state: str, most: int = 3) -> list[tuple[str, tuple]]:
    """``state`` and the tops reached from it by inserting turns, with these edits."""
    reached = [(state, ())]
    for _ in range(most):
        state, edits = reached[-1]
        role = "a" if "a" in READS[state] else "u"
        reached.append((READS[state][role], (*edits, ("I", role))))
    return reached


_INSERTED = {state: _inserted(state) for state in READS}


@lru_cache(maxsize=4096)
def _steps(origin: str, initial: str, fault: str | None) -> list[tuple[str, int, str, tuple]]:
    """The cheapest edits that take one turn from a top to each next top: (top, price, audit, edits)."""
    ways = []
    for state, edits in _INSERTED[origin]:
        cost = INSERT * len(edits)
        ways.append((cost + DELETE, state, (*edits, ("D", None))))
        if fault not in ("blank", "duplicate"):
            cost += TRUNCATED if fault == "truncated" else 0
            ways += [(cost, following, (*edits, ("K", None))) if role == initial else
                     (cost + REROLE, following, (*edits, ("R", role)))
                     for role, following in READS[state].items() if role == initial or role in ROLES]
    best: dict[str, tuple] = {}
    for cost, state, edits in ways:
        key = (cost, "".join(e[0] for e in edits))
        if state not in best or key < best[state][:2]:
            best[state] = (*key, edits)
    return [(state, *found) for state, found in best.items()]


class _Parser:
    """Reads the turns of one dialogue and hands back edits as soon as they are settled."""

    def __init__(self):
        self.tops = {"start": _Top(0, 0, None, ())}
        self.turns: list[tuple] = []

    def read(self, turn: tuple) -> None:
        """``turn`` is (number, role, text, fault, misplaced)."""
        self.turns.append(turn)
        found: dict[str, tuple] = {}
        for origin, top in self.tops.items():
            for state, price, audit, edits in _steps(origin, turn[1][:1], turn[3]):
                key = (top.cost + price, top.rank, audit)
                if state not in found or key < found[state][:3]:
                    found[state] = (*key, top, edits)
        limit = min(f[0] for f in found.values()) + HOPELESS
        alive = sorted((f[1], f[2], state) for state, f in found.items() if f[0] <= limit)
        self.tops = {state: _Top(found[state][0], rank, found[state][3], found[state][4])
                     for rank, (_, _, state) in enumerate(alive)}

    def settled(self) -> Iterator[tuple[tuple | None, tuple]]:
        """(turn or None, edit) of all turns on which every stack agrees."""
        tops = set(self.tops.values())
        while len(tops) > 1:
            tops = {t.before for t in tops}
        return self._unwound(tops.pop())

    def finish(self) -> Iterator[tuple[tuple | None, tuple]]:
        """The rest of the cheapest repair."""
        ends = [(top.cost + INSERT * len(edits), top.rank, len(edits), edits, top) for origin, top in self.tops.items()
                for state, edits in _INSERTED[origin] if state in COMPLETE]
        *_, edits, top = min(ends, key=lambda e: e[:3])
        yield from self._unwound(top)
        yield from ((None, e) for e in edits)

    def _unwound(self, top: _Top) -> Iterator[tuple[tuple | None, tuple]]:
        steps, node = [], top
        while node.before is not None:
            steps.append(node.edits)
            node = node.before
        top.before = None
        turns, self.turns = self.turns[:len(steps)], self.turns[len(steps):]
        for turn, edits in zip(turns, reversed(steps)):
            yield from ((None, e) for e in edits[:-1])
            yield turn, edits[-1]


def _faults(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(number, role, text, first fault, misplaced) of one dialogue's turns."""
    seen, last = set(), None
    for number, role, text in rows:
        words = text.rstrip(BLANK)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = ("blank" if not words else "duplicate" if key in seen
                 else None if words[-1] in ".!?" else "truncated")
        seen.add(key)
        yield number, role, text, fault, last is not None and last + role[:1] not in ("su", "ua", "au")
        last = role[:1]


def _dialogues(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """(dialogue, iterator over its turns) of rows that lie together; read each to its end."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    waiting = next(rows, None)

    def turns(dialogue):
        nonlocal waiting
        while waiting is not None and waiting[0] == dialogue:
            yield waiting[1:]
            waiting = next(rows, None)

    while waiting is not None:
        yield waiting[0], turns(waiting[0])


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of EDITS, without their position, for one dialogue."""
    names = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}

    def shown(found):
        for turn, (letter, role) in found:
            number, old, text, fault, misplaced = turn or (None, None, "", None, False)
            new = None if letter == "D" else ROLES[role] if role else old
            yield names[letter], number, old, new, text, fault, misplaced

    parser = _Parser()
    for turn in _faults(rows):
        parser.read(turn)
        if len(parser.turns) % SETTLE == 0:
            yield from shown(parser.settled())
    yield from shown(parser.finish())


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(first: pa.Field, columns: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([first, *(pa.field(n, types[t]) for n, t in (c.split() for c in columns.split(", ")))])


def _repaired(batches: Iterator[pa.RecordBatch], dialogue: pa.Field) -> Iterator[pa.RecordBatch]:
    rows = ((key, at, *edit) for key, turns in _dialogues(batches) for at, edit in enumerate(_edits(turns)))
    return _batched(rows, _arrow(dialogue, EDITS))


def _report(edits: Iterator[tuple]) -> tuple:
    faults, audit, digest = dict.fromkeys(("blank", "duplicate", "truncated"), 0), bytearray(), hashlib.sha256()
    prices = {"keep": 0, "rerole": REROLE, "delete": DELETE, "insert": INSERT}
    first = last = None
    turns = illegal = cost = kept = 0
    for _, edit, turn, _, role, text, fault, misplaced in edits:
        audit += edit[:1].upper().encode()
        cost += prices[edit] + (TRUNCATED if fault == "truncated" and edit != "delete" else 0)
        illegal += misplaced
        if fault:
            faults[fault] += 1
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        if role is not None:
            digest.update((("\n" if kept else "") + f"{role}:{text}").encode())
            kept += 1
    gaps = last - first + 1 - turns if turns else 0
    return gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()


def _ordered(turns: DataFrame, conversation: str, order: str, role: str, text: str) -> DataFrame:
    return (turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("dialogue"), F.col(order).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"))
        .repartition("dialogue").sortWithinPartitions("dialogue", "turn", "role", "text"))


def repair_dialogues(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                     role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make every dialogue sound, one row each, in order of ``position``.

    ``edit`` is ``keep`` (free), ``rerole`` (2), ``delete`` (3) or ``insert`` (2, an
    empty turn); a truncated turn that stays adds 1. A turn's ``fault`` is the first
    of ``blank``, ``duplicate`` (role and text occurred before) and ``truncated`` (no
    final stop); blank and duplicate turns always go. ``new_role`` is the role after
    repair, null for deleted turns, so ``new_role`` and ``text`` of the other rows are
    the repaired dialogue. ``misplaced`` marks turns whose role can't follow the one
    before. Turns are read by number, nulls first, then by role and text, which puts
    repeated rows side by side; a null role or text counts as one space. Rows
    without a conversation are left out, other columns ignored. Memory grows by a
    digest for each turn of the longest dialogue, not by its texts.
    """
    ordered = _ordered(turns, conversation, order, role, text)
    kind = dict(ordered.dtypes)["dialogue"]
    return ordered.mapInArrow(lambda b: _over(b, _repaired), f"dialogue {kind}, {EDITS}").withColumnRenamed(
        "dialogue", conversation)


def repair_reports(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """One row per dialogue about the edits of ``repair_dialogues``.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count first faults, ``illegal`` misplaced turns.
    ``cost`` and ``audit`` (initials of the edits) describe the repair, and
    ``repaired_sha256`` is the digest of its ``role:text`` lines.
    """
    ordered = _ordered(turns, conversation, order, role, text)
    kind = dict(ordered.dtypes)["dialogue"]
    return ordered.mapInArrow(lambda b: _over(b, _reported), f"dialogue {kind}, {REPORT}").withColumnRenamed(
        "dialogue", conversation)


def _reported(batches: Iterator[pa.RecordBatch], dialogue: pa.Field) -> Iterator[pa.RecordBatch]:
    rows = ((key, *_report(edits)) for key, edits in _dialogues(_repaired(batches, dialogue)))
    return _batched(rows, _arrow(dialogue, REPORT))


def _over(batches: Iterator[pa.RecordBatch], step) -> Iterator[pa.RecordBatch]:
    """Run ``step`` with the type of the dialogues' ids, which the first batch tells."""
    for first in batches:
        def all_batches():
            yield first
            yield from batches
        yield from step(all_batches(), first.schema.field(0))
