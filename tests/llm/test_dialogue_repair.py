"""Dialogue repair against trying every sequence of edits, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from basketlens.llm import dialogue_repair
from basketlens.llm.dialogue_repair import repair_dialogues, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def _faults(rows):
    seen, found = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _cheapest(rows):
    """Least (cost, audit, repaired lines) over all ways to edit up to four turns."""
    faults, best = _faults(rows), None
    inserted = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    choices = []
    for (role, text), fault in zip(rows, faults):
        stays = [] if fault in ("blank", "duplicate") else [
            (cost + (fault == "truncated"), letter, [(new, text)])
            for cost, letter, new in [(0, "K", role), (2, "R", "user"), (2, "R", "assistant")]]
        choices.append([(3, "D", []), *stays])
    for steps in itertools.product(*choices):
        for extra in itertools.product(inserted, repeat=len(rows) + 1):
            cost = sum(s[0] for s in steps) + 2 * sum(map(len, extra))
            if best and cost > best[0]:
                continue
            lines = [(r, "") for r in extra[0]]
            audit = "I" * len(extra[0])
            for step, more in zip(steps, extra[1:]):
                lines += step[2] + [(r, "") for r in more]
                audit += step[1] + "I" * len(more)
            if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in lines)):
                found = (cost, audit, "\n".join(f"{r}:{t}" for r, t in lines))
                best = min(best or found, found)
    return best


def test_repairs_equal_the_cheapest_of_all_edits(spark):
    pick = random.Random(5)
    texts = ["Yes.", "No!", "cut off", " ", "", "Why?", "and\n"]
    dialogues = [[(pick.choice(["user", "assistant", "system", "tool"]), pick.choice(texts)) for _ in range(4 if k % 20 == 0 else pick.randint(1, 3))]
                 for k in range(200)]
    rows = [(k, t, *row, "x") for k, rows in enumerate(dialogues) for t, row in enumerate(rows)]
    got = {r.conv_id: r for r in repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    for k, dialogue in enumerate(dialogues):
        cost, audit, lines = _cheapest(dialogue)
        assert (got[k].cost, got[k].audit) == (cost, audit), dialogue
        assert got[k].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        faults = _faults(dialogue)
        assert [got[k].blank, got[k].duplicate, got[k].truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[k].illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(dialogue))


def test_edits_of_odd_rows(spark):
    rows = [(1, 5, "user", "Hi.", ""), (1, None, "system", "Be kind.", ""), (1, 9, "user", "Hi.", ""), (1, 9, "assistant", None, ""),
            (2, 1, None, "Who?", ""), (None, 1, "user", "lost.", ""), (3, 1, "system", "alone.", "")]
    edits = repair_dialogues(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.edit, r.turn, r.new_role, r.fault) for r in edits] == [
        (1, "keep", None, "system", None), (1, "keep", 5, "user", None), (1, "delete", 9, None, "blank"),
        (1, "delete", 9, None, "duplicate"), (1, "insert", None, "assistant", None),
        (2, "delete", 1, None, None), (3, "delete", 1, None, None)]
    assert repair_reports(spark.createDataFrame(rows, SCHEMA)).where("conv_id = 1").first().gaps == 3
    assert repair_reports(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_dialogues_leave_the_parser_bit_by_bit(spark, monkeypatch):
    """A lost answer every 50 turns; edits are the same however early they leave."""
    roles = ["user" if t % 2 == 0 else "assistant" for t in range(6000)]
    turns = [(t, r, f"Turn {t}.") for t, r in enumerate(roles) if t % 50 != 49]
    whole = list(dialogue_repair._edits(iter(turns)))
    parser, most = dialogue_repair._Parser(), 0
    for turn in dialogue_repair._faults(iter(turns)):
        parser.read(turn)
        most = max(most, len(parser.turns))
        if len(parser.turns) == 64:
            list(parser.settled())
    assert most == 64 and len(parser.turns) < 64
    monkeypatch.setattr(dialogue_repair, "SETTLE", 10 ** 9)
    assert whole == list(dialogue_repair._edits(iter(turns)))
    assert sum(e[0] == "insert" for e in whole) == 120 and len(whole) == 6000
    long_text = "word " * 400_000 + "end."
    got = repair_reports(spark.createDataFrame([(1, 0, "user", long_text, "")], SCHEMA)).first()
    assert got.repaired_sha256 == hashlib.sha256(f"user:{long_text}\nassistant:".encode()).hexdigest()
