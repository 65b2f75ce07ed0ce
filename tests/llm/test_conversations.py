from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import prefixes, repair, sequences

SCHEMA = "conv_id long, turn long, role string, text string, place string, conv int"
EMPTY = hashlib.sha256().hexdigest()


@pytest.fixture(scope="module")
def said() -> list[tuple]:
    """Invented chat turns: missing values, repeats, ties, wrong roles, and two long conversations that start alike."""
    draw = random.Random(11)
    rows = []
    for conv in range(60):
        for turn in range(draw.randrange(9)):
            role = draw.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = draw.choice(["Hello.", "Hello.", "Why?", "because", " \n", "", None, "Yes! ", "é."])
            rows.append((conv, draw.choice([turn, turn, turn, None]), role, text))
    for conv in (70, 71):
        rows += [(conv, t, ("user", "assistant")[t % 2], f"Turn {t % 50} of many.") for t in range(150 + conv)]
    return rows


def by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    grouped: dict[int, list[tuple]] = {}
    for conv, turn, role, text in rows:
        grouped.setdefault(conv, []).append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    return {c: [(t if known else None, r.decode(), x.decode()) for known, t, r, x in sorted(v)] for c, v in grouped.items()}


def frame(spark, rows):
    return spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA).repartition(3)


FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def cheapest_repair(rows: list[tuple]) -> tuple:
    """All repairs, those with inserted turns included, message by message; the best way to each state is kept."""
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(repair.WHITESPACE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    ways = {0: (0, "", ())}

    def add(to, state, way):
        if state not in to or way[:2] < to[state][:2]:
            to[state] = way

    def insert(to):
        for _ in range(3):
            for state, (cost, audit, lines) in list(to.items()):
                for role in ("user", "assistant"):
                    if (state, role[0]) in FOLLOWS:
                        add(to, FOLLOWS[state, role[0]], (cost + 5, audit + "I", (*lines, role + ":")))

    insert(ways)
    for (_, own, text), fault in zip(rows, faults):
        after: dict[int, tuple] = {}
        for state, (cost, audit, lines) in ways.items():
            add(after, state, (cost + 2, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            for role, price, letter in ((own, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")):
                if (state, role[:1]) in FOLLOWS:
                    add(after, FOLLOWS[state, role[:1]], (cost + price + 5 * (fault is not None), audit + letter, (*lines, f"{role}:{text}")))
        insert(after)
        ways = after
    cost, audit, lines = min((ways[s] for s in (0, 3) if s in ways), key=lambda w: w[:2])
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("strip_bits", [2, 12])
def test_repairs_are_the_cheapest(spark, said, monkeypatch, strip_bits):
    monkeypatch.setattr(sequences, "STRIP_BITS", strip_bits)
    every = spark.range(65).union(spark.range(70, 73)).withColumnRenamed("id", "conv_id")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(frame(spark, said), every).collect()}
    rows = by_conversation(said)
    assert got == {c: cheapest_repair(rows[c]) if c in rows else (0,) * 6 + ("", EMPTY) for c in [*range(65), 70, 71, 72]}


def test_repaired_messages_alternate(spark, said):
    rows = repair.Repairs(frame(spark, said)).messages().orderBy("conv", "place").collect()
    for conv in {r.conv for r in rows}:
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in rows if r.conv == conv))


def test_repair_of_no_messages_and_of_messages_without_a_conversation(spark):
    assert repair.repair_report(frame(spark, []).limit(0)).count() == 0
    lost = [(None, 1, "user", "Hello."), (None, 2, "user", "Hi.")]
    found = repair.repair_report(frame(spark, lost)).collect()
    assert [(r.conv_id, r.cost, r.audit) for r in found] == [(None, 1, "KR")]


def tree_of(sequences_: dict[int, list[tuple]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv in sorted(sequences_):
        for depth in range(len(sequences_[conv]) + 1):
            members.setdefault(tuple(sequences_[conv][:depth]), []).append(conv)
    children: dict[tuple, int] = {}
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        saved[path] += (len(members[path]) - 1) * words
        if path:
            children[path[:-1]] = children.get(path[:-1], 0) + 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return sorted(
        (m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children.get(p, 0), leaves[p], saved[p],
         hashlib.sha256(",".join(str(c) for c in m if len(sequences_[c]) == len(p)).encode()).hexdigest())
        for p, m in members.items()
    )


@pytest.mark.parametrize("strip_bits", [3, 12])
def test_prefix_tree_equals_one_of_nested_tuples(spark, said, monkeypatch, strip_bits):
    monkeypatch.setattr(sequences, "STRIP_BITS", strip_bits)
    monkeypatch.setattr(prefixes, "STRIP_BITS", strip_bits)
    every = spark.range(80).withColumnRenamed("id", "conv_id")
    got = prefixes.prefix_tree(frame(spark, [*said, (None, 1, "user", "Nobody's.")]), every).fillna(-1, "parent_conv_id").collect()
    rows = by_conversation(said)
    assert sorted(map(tuple, got)) == tree_of({c: [r[1:] for r in rows.get(c, [])] for c in range(80)})


def test_prefix_tree_without_messages(spark):
    none = frame(spark, []).limit(0)
    assert prefixes.prefix_tree(none).count() == 0
    silent = prefixes.prefix_tree(none, spark.range(3).select(F.col("id").alias("conv_id"))).collect()
    assert [tuple(r) for r in silent] == [(0, 0, None, 3, 0, 1, 0, hashlib.sha256(b"0,1,2").hexdigest())]


def test_shards_close_their_parentheses():
    draw = random.Random(3)
    for size in (1, 40, 700):
        text, depth = [], 0
        while len(text) < 2 * size:
            opens = depth == 0 or (draw.random() < 0.6 and depth < 2 * size - len(text))
            text.append(opens)
            depth += 1 if opens else -1
        want, stack = {}, []
        for at, opens in enumerate(text):
            if opens:
                stack.append(at)
            else:
                want[stack.pop()] = at
        starts = sorted(want)
        found = prefixes.Parentheses(np.array(text)).find_close(np.array(starts))
        assert found.tolist() == [want[s] for s in starts]
