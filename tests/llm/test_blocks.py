"""Span hashes of texts made up to collide."""

from __future__ import annotations

import numpy as np

from contrail.llm.blocks import SpanHashes


def test_doubling_patterns_have_different_hashes():
    line = b"a"
    while len(line) < 4096:
        line += line.translate(bytes.maketrans(b"ab", b"ba"))
    opposite = line.translate(bytes.maketrans(b"ab", b"ba"))
    data = np.frombuffer(line + opposite + line, np.uint8)
    starts = np.arange(3) * 4096
    first, second, third = SpanHashes(data).of(starts, starts + 4096)
    assert first == third != second
    first, second, third = SpanHashes(data.astype(np.uint64) << np.uint64(40)).of(starts, starts + 4096)
    assert first == third != second


def test_equal_spans_have_equal_hashes_in_any_text():
    rng = np.random.default_rng(3)
    span = rng.integers(0, 256, 500, np.uint8)
    long = np.concatenate([rng.integers(0, 256, (1 << 23) + 5, np.uint8), span])  # beyond the shared table of powers
    at = len(long) - len(span)
    expected = SpanHashes(span).of(np.array([0, 10]), np.array([500, 60]))
    found = SpanHashes(long).of(np.array([at, at + 10]), np.array([at + 500, at + 60]))
    assert (found == expected).all()
