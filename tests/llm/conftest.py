from __future__ import annotations

import pytest

# Invented for the tests: prose-like words, copies, loops, long and odd texts.
PASSAGE = " ".join(f"w{i}" for i in range(60))
LONG = " ".join(f"long{i % 700}x{i // 700}" for i in range(6000))
TEXTS = [
    (1, PASSAGE, "a"),
    (2, PASSAGE.replace(" ", "\n  ", 7), "a"),
    (3, PASSAGE.replace("w30 ", "other "), "a"),
    (4, "before it " + PASSAGE + " after it", "b"),
    (5, "", "b"),
    (6, None, None),
    (7, "loop " * 200, "b"),
    (8, "x" * 400, "c"),
    (9, "ab" * 150 + " é" * 90, "c"),
    (10, LONG, "c"),
    (11, LONG + " tail", "c"),
    (12, " \t\n ", "a"),
    (None, "text without an id", "a"),
    (14, PASSAGE, None),
    (14, PASSAGE, None),
    (15, "# $ % | released under the MIT licence\n# $ % | Under the MIT License, or CC BY-NC!", "a"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents, with extra columns whose names the operators use themselves."""
    rows = [(i, t, s, "score", 7, "kept") for i, t, s in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string, size int, document string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
