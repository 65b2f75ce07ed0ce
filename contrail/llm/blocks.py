"""Vectorised views of text columns: bytes, word spans and span hashes in numpy.

The operators that look inside texts receive Arrow batches. Here a batch becomes
blocks of concatenated UTF-8 bytes with document offsets, so that words and
n-grams of thousands of documents are found and hashed with a few array
operations. Texts are never cut: a document longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

# Hashes are pairs of polynomials modulo the two largest primes below 2**32. Modulo 2**64 instead,
# texts that follow a doubling pattern (abba baab ...) would collide for every multiplier.
_PRIMES = (4294967291, 4294967279)
_MULTIPLIERS = (2654435769, 3266489917)

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_WHITESPACE = ~WHITESPACE


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``block_bytes``; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        own = offsets[row : last + 1]
        yield row, data[own[0] : own[-1]], own - own[0]
        row = last


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes for which ``inside`` holds, never across documents: starts, ends, document of each."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    member = inside[data]
    filled = offsets[1:] > offsets[:-1]
    before = np.concatenate([[False], member[:-1]])
    before[offsets[:-1][filled]] = False
    after = np.concatenate([member[1:], [False]])
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(member & ~before)
    ends = np.flatnonzero(member & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


@cache
def _powers(size: int, multiplier: int, prime: int) -> np.ndarray:
    """The first ``size`` powers of ``multiplier`` modulo ``prime``, each half from the one before it."""
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * np.uint64(pow(multiplier, len(powers), prime)) % np.uint64(prime)])
    return powers[:size].astype(np.uint32)


class SpanHashes:
    """Hashes of any spans of a sequence of bytes or of 64-bit names, from prefix sums.

    Equal spans have equal hashes wherever they stand; different spans collide
    with a chance of about 2**-64.
    """

    def __init__(self, sequence: np.ndarray):
        # One table serves all blocks; only a very long text gets its own, which is not kept.
        size = len(sequence) + 1
        powers, size = (_powers, 1 << 20) if size <= 1 << 20 else (_powers.__wrapped__, size)
        self._parts = []
        for prime, multiplier in zip(_PRIMES, _MULTIPLIERS, strict=True):
            if sequence.dtype == np.uint8:
                codes = sequence.astype(np.uint64) + np.uint64(1)
            else:
                codes = sequence % np.uint64(prime)
            codes *= powers(size, multiplier, prime)[: len(codes)]
            if sequence.dtype != np.uint8 or len(codes) >= 1 << 23:  # else the sums stay below 2**64 as they are
                codes %= np.uint64(prime)
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes, out=sums[1:])
            self._parts.append((np.uint64(prime), sums, powers(size, pow(multiplier, -1, prime), prime)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        high, low = ((sums[ends] - sums[starts]) % prime * down[starts] % prime for prime, sums, down in self._parts)
        return mix(high << np.uint64(32) | low)


def per_document(values: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    """Sums of ``values`` by document, as 64-bit integers."""
    return np.bincount(document, weights=values, minlength=documents).astype(np.int64)
