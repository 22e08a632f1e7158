"""Conversation repair against a table of all edits.  All turns are made up for the tests."""

import hashlib
import random

import pytest

from lethe.llm.conversations import cheapest_edits, repair_conversations, repair_report
from lethe.llm.tables import share_package

SCHEMA = "conv_id long, turn long, role string, text string, place string"  # the last name clashes
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}  # last initial so far, and what may come next


def faults(rows):
    out, seen = [], set()
    for row in rows:
        solid = row[1].strip(" \t\n\v\f\r")
        out.append("blank" if not solid else "duplicate" if row in seen
                   else "truncated" if solid[-1] not in ".!?" else None)
        seen.add(row)
    return out


def cheapest(rows):
    """(cost, edits, repaired turns), the least of all that were tried."""
    kinds = faults(rows)
    best = {(len(rows), ""): (0, "", ()), (len(rows), "a"): (0, "", ())}
    for i in range(len(rows), -1, -1):
        for _ in range(4):  # inserts stay at the same row: repeat until nothing gets better
            for last, follow in FOLLOW.items():
                edits = [(3, "I", name, "", i) for name in ("user", "assistant")]
                if i < len(rows):
                    edits.append((4, "D", None, None, i + 1))
                    if kinds[i] in (None, "truncated"):
                        extra = 3 * (kinds[i] is not None)
                        edits.append((extra, "K", *rows[i], i + 1))
                        edits += [(3 + extra, "R", name, rows[i][1], i + 1) for name in ("user", "assistant")]
                options = [best[i, last]] if (i, last) in best else []
                for cost, letter, role, text, to in edits:
                    if role is None or role[:1] in list(follow):
                        state = last if role is None else role[0]
                        if (to, state) in best:
                            ahead = best[to, state]
                            turn = () if role is None else (f"{role}:{text}",)
                            options.append((cost + ahead[0], letter + ahead[1], turn + ahead[2]))
                if options:
                    best[i, last] = min(options)
    return best[0, ""]


def code(row, fault):
    role = {"s": 1, "u": 2, "a": 3}.get(row[0][:1], 0)
    return 65 + 4 * (None, "blank", "duplicate", "truncated").index(fault) + role


def some_turns(rng, size):
    roles = rng.choices(["user", "assistant", "system", "tool", " "], [6, 6, 1, 1, 1], k=size)
    return [(role, rng.choice(["Yes.", "No!", "cut", "", " \n", "Why? ", f"t{i}."])) for i, role in enumerate(roles)]


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(7)
    for _ in range(1500):
        rows = some_turns(rng, rng.randrange(0, 12))
        cost, edits, _ = cheapest(rows)
        assert cheapest_edits(bytes(code(*pair) for pair in zip(rows, faults(rows)))) == (edits, cost)


def test_report_and_turns(spark):
    share_package(spark)
    rng = random.Random(8)
    data, want = [], {}
    for conv in [*range(60), None]:
        turns = sorted(rng.sample(range(40), k=rng.randrange(1, 9)))
        rows = [(None if i == 0 and conv == 3 else t, *row) for i, (t, row) in enumerate(zip(turns, some_turns(rng, 9)))]
        data += [(conv, *row, "x") for row in rows]
        pairs = [row[1:] for row in rows]
        kinds = faults(pairs)
        known = {t for t, *_ in rows if t is not None}
        initials = [role[0] for role, _ in pairs]
        cost, edits, turns = cheapest(pairs)
        want[conv] = (max(known) - min(known) + 1 - len(known) if known else 0,
                      *(kinds.count(k) for k in ("blank", "duplicate", "truncated")),
                      sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
                      hashlib.sha256("\n".join(turns).encode()).hexdigest(), turns)
    df = spark.createDataFrame(data, SCHEMA).repartition(6)
    assert {r[0]: tuple(r[1:]) for r in repair_report(df).collect()} == {k: v[:-1] for k, v in want.items()}
    found = {}
    for r in repair_conversations(df).orderBy("conv_id", "place").collect():
        found.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert {k: tuple(v) for k, v in found.items()} == {k: v[-1] for k, v in want.items() if v[-1]}


def test_long_and_odd_conversations(spark):
    share_package(spark)
    long = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "x") for i in range(40000)]
    odd = [(2, None, None, None, "x"), (3, None, "user", "A?", "x"), (3, None, "user", "A?", "x")]
    out = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(long + odd, SCHEMA)).collect()}
    assert out[1]["audit"] == "K" * 40000 and out[1]["cost"] == 0
    assert out[2]["audit"] == "D" and out[2]["repaired_sha256"] == hashlib.sha256().hexdigest()
    assert out[3]["audit"] == "KDI" and (out[3]["duplicate"], out[3]["cost"]) == (1, 7)


def test_no_conversations(spark):
    share_package(spark)
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).count() == 0 and repair_conversations(empty).count() == 0
