"""The cheapest repair equals a search through all edits; all conversations here are made up for the test."""

from __future__ import annotations

import hashlib
import random

from railwatch.llm.conversations import Trellis, repair, repair_summaries

TURNS = "conv_id long, turn long, role string, text string"


def faults(turns):
    seen, found = set(), []
    for turn in turns:
        body = turn[1].strip(" \t\n\v\f\r")
        found.append("blank" if not body else "duplicate" if turn in seen else None if body[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest(turns):
    """(cost, audit, repaired turns) by trying every edit."""
    marks, best = faults(turns), [(10**9, "", [])]

    def walk(i, cost, audit, out):
        if cost > best[0][0]:
            return
        roles = "".join(role[:1] for role, _ in out)
        body = roles[1:] if roles[:1] == "s" else roles
        if body != ("ua" * len(body))[: len(body)]:
            return
        if i == len(turns) and (not roles or (body and len(body) % 2 == 0)):
            best[0] = min(best[0], (cost, audit, out))
        if not audit.endswith("II"):
            for role in ("user", "assistant"):
                walk(i, cost + 2, audit + "I", out + [(role, "")])
        if i < len(turns):
            role, text = turns[i]
            walk(i + 1, cost + 3, audit + "D", out)
            if marks[i] not in ("blank", "duplicate"):
                more = marks[i] == "truncated"
                walk(i + 1, cost + more, audit + "K", out + [(role, text)])
                for other in ("user", "assistant"):
                    walk(i + 1, cost + 2 + more, audit + "R", out + [(other, text)])

    walk(0, 0, "", [])
    return best[0]


def made_up(rng, count):
    return [(rng.choice(["user", "assistant", "assistant", "user", "system", "tool"]), rng.choice(["a.", "b?", "c", "d!", " ", "e", "f.", "g."])) for _ in range(count)]


def test_repairs_match_a_search_through_all_edits(spark):
    rng = random.Random(4)
    cases = {i: made_up(rng, rng.randrange(1, 6)) for i in range(150)}
    rows = [(i, t, role, text) for i, turns in cases.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, TURNS)
    found = {r["conv_id"]: r for r in repair_summaries(table, table).collect()}
    assert len(found) == 150
    for i, turns in cases.items():
        cost, audit, out = cheapest(turns)
        row, marks = found[i], faults(turns)
        assert (row["cost"], row["audit"]) == (cost, audit), turns
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [marks.count(k) for k in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert row["gaps"] == 0


def test_memory_stays_bounded_over_a_long_conversation():
    trellis, rng, most, final = Trellis(), random.Random(1), 0, 0
    for i in range(20_000):
        role = ("user", "assistant")[i % 2] if rng.random() < 0.9 else "user"
        final += len(list(trellis.add((i, "", None, False), role, None)))
        most = max(most, max(s[1].depth for s in trellis.survivors if s) - trellis.root.depth)
    assert most < 200 and final > 19_000


def test_odd_rows(spark):
    long = "word " * 200_000 + "end."
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", None), (1, 3, None, long), (1, 7, "assistant", "Bye."), (None, 0, "user", "x."), (None, 1, "assistant", "y."), (2, 0, "system", "s.")]
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as step", "text as line")
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,)], "conv_id long")
    found = {r["conv_id"]: r for r in repair_summaries(table, ids).collect()}
    assert (found[1]["gaps"], found[1]["audit"], found[1]["blank"], found[1]["cost"]) == (3, "KDDK", 1, 6)
    assert (found[None]["audit"], found[None]["cost"]) == ("KK", 0)
    assert (found[2]["audit"], found[2]["cost"]) == ("D", 3)
    assert found[3]["audit"] == "" and found[3]["cost"] == 0 and found[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert repair(table.limit(0)).count() == 0 and repair_summaries(table.limit(0), ids.limit(0)).count() == 0
    kept = repair(table).where("conv_id = 1 and edit = 'K'").orderBy("step").collect()
    assert [(r["role"], r["text"]) for r in kept] == [("user", "Hi."), ("assistant", "Bye.")]
