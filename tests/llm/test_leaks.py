from __future__ import annotations

import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm import fmindex, leaks

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows(text: str | None) -> list[tuple]:
    own = words(text)
    return [tuple(own[i : i + leaks.WINDOW]) for i in range(max(len(own) - leaks.WINDOW + 1, 1))] if own else []


def found_by_force(texts: list, items: list[tuple]) -> list[tuple]:
    known: dict[tuple, set] = {}
    for name, text in items:
        for window in windows(text):
            known.setdefault(window, set()).add(str(name) if name is not None else "")
    result = []
    for text in texts:
        own, hit, names = words(text), set(), set()
        for size in {len(w) for w in known}:
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in known:
                    names |= known[tuple(own[at : at + size])]
                    hit |= set(range(at, at + size))
        result.append((len(own), sorted(hit), sorted(names)))
    return result


@pytest.fixture(scope="module")
def texts_and_items():
    """Invented test items, also short, empty, repeated and missing ones, and texts that hold parts of them."""
    draw = random.Random(5)
    vocabulary = ["Été", "x1", *(f"w{i}" for i in range(30))]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([2, 9, 10, 11, 25])))) for i in range(40)]
    items += [(3, "w1 w2 W3"), (3, "w1 w2 W3"), (50, ""), (51, None), (None, "w4 w5")]
    texts: list = [None, "", "...", "w1", "W1, w2; w3!"]
    for _ in range(60):
        parts = []
        for _ in range(draw.randrange(12)):
            own = items[draw.randrange(40)][1].split()
            parts += own[draw.randrange(3) :] if draw.random() < 0.4 else draw.choices([*vocabulary, "foreign"], k=6)
        texts.append(draw.choice([" ", "\n", " - "]).join(parts))
    return texts, items


def test_leaks_equal_those_found_by_force(spark, texts_and_items, monkeypatch):
    texts, items = texts_and_items
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {i: w for i, w in enumerate(found_by_force(texts, items))}
    for item_bytes in (leaks.ITEM_BYTES, 1500):  # also with the items sent in several blocks
        monkeypatch.setattr(leaks, "ITEM_BYTES", item_bytes)
        rows = leaks.find_leaks(docs, bench).collect()
        got = {r.doc_id: (r.n_words, [w for s in r.spans for w in range(s.first_word, s.end_word)], r.leaked_items) for r in rows}
        assert got == want
    clean = leaks.without_leaks(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, w in want.items() if not w[1]]


def test_no_documents_and_no_items(spark, docs, no_docs):
    bench = spark.createDataFrame([(1, "w0 w1 w2 w3 w4 w5 w6 w7 w8 w9 w10")], "item_id long, text string")
    assert leaks.leak_report(no_docs, bench).count() == 0
    assert not any(r.contaminated for r in leaks.leak_report(docs, bench.limit(0)).collect())
    assert {r.doc_id for r in leaks.leak_report(docs, bench).collect() if r.contaminated} == {1, 2, 3, 4, 14}


def test_long_texts_are_searched_in_stretches(texts_and_items, monkeypatch):
    texts, items = texts_and_items
    monkeypatch.setattr(leaks, "STRETCH_BYTES", 70)
    texts = [*texts, "giant" * 60 + " " + " ".join(t for t in texts if t)]
    held = leaks.Windows.of([str(i) for i, _ in items], [(t or "").encode() for _, t in items], leaks.WINDOW)
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    found = leaks._scan(batch, "text", "spans", "names", "n_words", SimpleNamespace(value=held))
    for text, spans, size in zip(texts, found["spans"].to_pylist(), found["n_words"].to_pylist()):
        want = found_by_force([text], items)[0]
        assert (size, [w for s in spans for w in range(s["first_word"], s["end_word"])]) == want[:2]


def test_suffixes_are_in_order():
    draw = random.Random(1)
    for _ in range(100):
        tokens = [draw.randrange(4) for _ in range(draw.randrange(50))] + [0]
        ends = [tokens.index(0, i) for i in range(len(tokens))]
        want = sorted(range(len(tokens)), key=lambda i: [(1, t) for t in tokens[i : ends[i]]] + [(0, ends[i])])
        assert fmindex.suffix_order(np.array(tokens)).tolist() == want
