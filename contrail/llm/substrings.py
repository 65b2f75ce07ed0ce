"""Remove byte strings that already stood earlier in the corpus, by suffix order.

Every string of 100 bytes has a mark: the smallest hash of the 32-byte pieces in it. Equal strings
have equal marks, so a first round over the corpus leaves only the stretches whose marks occur more
than once, and each mark's stretches meet in one bucket. There the suffixes that start at a word are
put in order (see ``suffixes``). Strings that agree from their first word start on are
neighbours in that order; those whose bytes before it agree too are equal, and all but the earliest go.

Earlier means a smaller doc_id, or an earlier start in the same document. Strings are compared as the
input has them and never across documents.

Defined results: a NULL text is empty; a NULL doc_id comes last; rows that repeat a doc_id are
ordered by text; texts under 100 bytes stay whole. The rest of a text is returned as bytes, as a cut may
fall inside a character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.blocks import WHITESPACE, SpanHashes, blocks, mix
from contrail.llm.parts import KEYS, among, ask, bucketed, deal, distinct, held_elsewhere, in_order, number_of, repeated, shared_keys
from contrail.llm.suffixes import suffix_order
from contrail.sources.tables import read_table

LENGTH = 100
PIECE = 32
# The first word start at most so far into a string; with no white space before, that place counts as one.
REACH = 64
LAST_ID = 2**63 - 1
# Places in a block, whose largest is one text of Spark's longest kind, take so many bits.
PLACE_BITS = np.uint64(31)

# The order of suffixes takes many times the memory of the bytes, so stretches get smaller buckets than keys.
STRETCH_BUCKETS = 8

STRETCHES = "bucket int, part int, places binary, bytes binary, settled binary"
RUNS = "part int, runs binary"
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of a block that have their mark at one place: start, end, mark."""
    size = len(data)
    if size < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(size - PIECE + 1)
    hashes = SpanHashes(data).of(starts, starts + PIECE)
    width = LENGTH - PIECE + 1
    # Hash and place in one number, so that the first of equal pieces is the smallest.
    sections = -(-len(hashes) // width)
    padded = np.full(sections * width, np.uint64(2**64 - 1))
    padded[: len(hashes)] = hashes >> PLACE_BITS << PLACE_BITS | starts.astype(np.uint64)
    # The smallest of `width` neighbours is in the tail of one section or in the head of the next.
    grid = padded.reshape(sections, width)
    heads = np.minimum.accumulate(grid, axis=1).reshape(-1)
    tails = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = size - LENGTH + 1
    place = np.minimum(tails[:count], heads[width - 1 : width - 1 + count])
    inside = np.repeat(offsets[1:], np.diff(offsets))[:count] - starts[:count] >= LENGTH
    new = np.concatenate([[True], (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(new)
    end = np.append(first[1:], count)
    first, end = first[inside[first]], end[inside[first]]
    return first, end, hashes[(place[first] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)]


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given spans of ``data``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return data[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def later_strings(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each position of the stretches in ``data``: whether its string also starts at an earlier position."""
    ends = np.cumsum(lengths)
    firsts = ends - lengths
    if not len(data):
        return np.zeros(0, bool)
    end_of = np.repeat(ends, lengths)
    first_of = np.repeat(firsts, lengths)
    at = np.arange(len(data))
    space = WHITESPACE[data]
    last_space = np.maximum.accumulate(np.where(space, at, -1))
    before = np.concatenate([[-1], last_space[:-1]])
    begins = (before == at - 1) & (at > first_of) | (before < at - REACH) & (at - REACH >= first_of)
    begins[0] = False

    token_starts = np.flatnonzero(begins)
    token_ends = np.minimum(np.append(token_starts[1:], len(data)), end_of[token_starts])
    text = data.tobytes()
    words = [text[a:b] for a, b in zip(token_starts.tolist(), token_ends.tolist(), strict=True)]
    rank = {word: number for number, word in enumerate(sorted(set(words)), 1)}
    # A zero ends the tokens of each stretch.
    stretch = np.searchsorted(ends, token_starts, "right")
    tokens = np.zeros(len(words) + len(lengths), np.int64)
    places = np.arange(len(words)) + stretch
    tokens[places] = np.fromiter((rank[w] for w in words), np.int64, len(words))
    order = np.array(suffix_order(tokens.tolist(), len(rank)), np.int64)[len(lengths) :]
    position = np.zeros(len(tokens), np.int64)
    position[places] = token_starts
    ordered = position[order]

    # Bytes that neighbours in the order have in common, by halving; no string needs more than LENGTH - 1.
    hashes = SpanHashes(data)
    left, right = ordered[:-1], ordered[1:]
    most = np.minimum(np.minimum(end_of[left] - left, end_of[right] - right), LENGTH - 1)
    common = np.zeros(len(left), np.int64)
    for step in (64, 32, 16, 8, 4, 2, 1):
        longer = common + step
        fits = np.flatnonzero(longer <= most)
        a, b, n = left[fits], right[fits], longer[fits]
        common[fits[hashes.of(a, a + n) == hashes.of(b, b + n)]] += step

    place = np.zeros(len(data), np.int64)
    place[ordered] = np.arange(len(ordered))
    starts = np.flatnonzero(end_of - at >= LENGTH)
    next_space = np.minimum.accumulate(np.where(space, at, len(data) + LENGTH)[::-1])[::-1]
    ahead = np.minimum(next_space[starts] - starts + 1, REACH)
    keys = np.zeros(len(starts), np.uint64)
    for distance in np.unique(ahead):
        # Suffixes that share the rest of the string stand together; equal bytes before them settle it.
        own = np.flatnonzero(ahead == distance)
        together = np.concatenate([[0], np.cumsum(common < LENGTH - distance)])
        begin = starts[own] + distance
        keys[own] = mix(together[place[begin]].astype(np.uint64) * np.uint64(2 * REACH) + np.uint64(distance)) ^ hashes.of(starts[own], begin)
    by_key = np.argsort(keys, kind="stable")
    later = np.zeros(len(data), bool)
    later[starts[by_key[1:]]] = keys[by_key[1:]] == keys[by_key[:-1]]
    return later


def _by_bucket(table: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """The stretches of a part whose marks occur again, by bucket: bytes once, and where they stand."""
    table = in_order(table)
    ids = table.column("doc_id").fill_null(LAST_ID).to_numpy()
    found = []
    for row, data, offsets in blocks(table.column("text")):
        found.append((row, data, offsets, *stretches(data, offsets)))
    own = [marks for *_, marks in found]
    known = shared_keys(shared, np.concatenate([np.zeros(0, np.uint64), *own]))
    places, names, texts, mark = [], [], [], []
    for row, data, offsets, starts, ends, marks in found:
        again = among(marks, known)
        starts, ends, marks = starts[again], ends[again], marks[again]
        if not len(starts):
            continue
        document = np.searchsorted(offsets, starts, "right") - 1
        # doc_id, row in the part, start in the text, number of strings, mark
        places.append(np.stack([ids[row + document], row + document, starts - offsets[document], ends - starts, marks.view(np.int64)], 1))
        names.append(SpanHashes(data).of(starts, ends + LENGTH - 1))
        texts.append((data, starts, ends - starts + LENGTH - 1))
        mark.append(marks)
    out: dict[str, list] = {n: [] for n in ("bucket", "places", "bytes", "settled")}
    if places:
        place, name = np.concatenate(places), np.concatenate(names)
        block = np.repeat(np.arange(len(texts)), [len(t[1]) for t in texts])
        # A stretch that the part had before is settled here: all its strings have started earlier.
        _, first = np.unique(name, return_index=True)
        new = np.zeros(len(name), bool)
        new[first] = True
        at_start = np.concatenate([t[1] for t in texts])
        length = np.concatenate([t[2] for t in texts])
        settled = place[~new][:, 1:4]
        for bucket, at in bucketed(np.concatenate(mark), buckets):
            at = at[new[at]]
            if len(at):
                pieces = [gather(texts[b][0], at_start[at[block[at] == b]], length[at[block[at] == b]]) for b in np.unique(block[at])]
                out["bucket"].append(bucket)
                out["places"].append(np.ascontiguousarray(place[at]).tobytes())
                out["bytes"].append(np.concatenate(pieces).tobytes())
                out["settled"].append(settled.tobytes())
                settled = settled[:0]
    part = [number_of(table)] * len(out["bucket"])
    return pa.Table.from_arrays(
        [pa.array(out["bucket"], pa.int32()), pa.array(part, pa.int32()), *(pa.array(out[n], pa.binary()) for n in ("places", "bytes", "settled"))],
        ["bucket", "part", "places", "bytes", "settled"],
    )


def _compare(table: pa.Table) -> pa.Table:
    """Runs of strings (row, start, number) of each part that started earlier, from all stretches of a bucket."""
    parts = np.array(table.column("part"))
    places = [np.frombuffer(p.as_py(), np.int64).reshape(-1, 5) for p in table.column("places")]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in places])
    place = np.concatenate(places)
    data = np.frombuffer(b"".join(b.as_py() for b in table.column("bytes")), np.uint8)
    lengths = place[:, 3] + LENGTH - 1
    starts = np.cumsum(lengths) - lengths
    order = np.lexsort((place[:, 2], place[:, 1], place[:, 0]))
    names = SpanHashes(data).of(starts[order], starts[order] + lengths[order])
    _, first = np.unique(names, return_index=True)
    new = np.zeros(len(order), bool)
    new[first] = True
    copies, single = order[~new], order[new]
    # A stretch has its mark at one place, so alone with that mark it has nothing to share.
    single = single[among(place[single, 4], repeated(place[single, 4]))]
    later = later_strings(gather(data, starts[single], lengths[single]), lengths[single])
    edge = np.flatnonzero(np.diff(np.concatenate([[0], later.astype(np.int8), [0]])))
    run_starts, run_ends = edge[::2], edge[1::2]
    ends = np.cumsum(lengths[single])
    # The last positions of a stretch start no string, so no run reaches into the next one.
    stretch = np.searchsorted(ends, run_starts, "right")
    of = single[stretch]
    shift = run_starts - (ends - lengths[single])[stretch]
    runs = np.concatenate(
        [
            np.stack([owner[of], place[of, 1], place[of, 2] + shift, run_ends - run_starts], 1),
            np.stack([owner[copies], place[copies, 1], place[copies, 2], place[copies, 3]], 1),
        ]
    )
    settled = table.column("settled").to_pylist()
    out = [np.ascontiguousarray(runs[runs[:, 0] == i][:, 1:]).tobytes() + settled[i] for i in range(len(parts))]
    return pa.Table.from_arrays([pa.array(parts, pa.int32()), pa.array(out, pa.binary())], ["part", "runs"])


def _cut(table: pa.Table, found: pa.Table) -> pa.Table:
    """A part's documents without the strings found."""
    table = in_order(table)
    runs = np.frombuffer(b"".join(r.as_py() for r in found.column("runs")), np.int64).reshape(-1, 3)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    sizes, removed, pieces, kept = [], [], [], []
    for row, data, offsets in blocks(table.column("text")):
        documents = len(offsets) - 1
        own = runs[slice(*np.searchsorted(runs[:, 0], [row, row + documents]))]
        begin = offsets[own[:, 0] - row] + own[:, 1]
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + own[:, 2] + LENGTH - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        filled = offsets[:-1][np.diff(offsets) > 0]
        opens[filled] = gone[filled]
        total = np.concatenate([[0], np.cumsum(gone)])[offsets]
        sizes.append(np.diff(offsets))
        removed.append(np.diff(total))
        pieces.append(np.diff(np.concatenate([[0], np.cumsum(opens)])[offsets]))
        rest, cuts = data[~gone].tobytes(), offsets - total
        kept.extend(rest[a:b] for a, b in zip(cuts, cuts[1:], strict=False))
    columns = [pa.array(np.concatenate(x), pa.int64()) for x in (sizes, removed, pieces)]
    return pa.Table.from_arrays(
        [table.column("doc_id"), *columns, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    )


def without_earlier_strings(documents: DataFrame) -> DataFrame:
    """Each document without strings that started earlier: doc_id, n_bytes, n_removed, n_spans, kept."""
    dealt, buckets = deal(documents)

    def ask_marks(table: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for _, data, offsets in blocks(table.column("text")):
            found.append(stretches(data, offsets)[2])
        return ask(number_of(table), distinct(np.concatenate(found)), buckets)

    by_part = dealt.groupBy("part")
    shared = held_elsewhere(by_part.applyInArrow(ask_marks, KEYS))
    sent = by_part.cogroup(shared.groupBy("part")).applyInArrow(lambda t, s: _by_bucket(t, s, STRETCH_BUCKETS * buckets), STRETCHES)
    runs = sent.groupBy("bucket").applyInArrow(_compare, RUNS)
    return by_part.cogroup(runs.groupBy("part")).applyInArrow(_cut, KEPT)


def string_removal_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the digest of the bytes kept, for every document."""
    kept = without_earlier_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
