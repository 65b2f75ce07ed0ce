"""Near-duplicate documents by weighted MinHash signatures and verified overlap.

A document is a multiset of five-word shingles. Its signature comes from Poisson processes: each
shingle scatters random points over its weight axis, cut into the ranges 0-1, 1-2, 2-4, 4-8 and so on.
Points are made in ascending order, so a few per shingle are enough. A point counts if
it lies below the shingle's weight in the document, and each signature place keeps the first point that
falls to it. Two documents agree in a place with the probability of their weighted Jaccard similarity.

Places are read in bands; documents that agree in a whole band are candidates. Every document is
compared with the smallest one that it meets in any band, then within each band's bucket with the smallest
there if they are still apart, then with a few more, and what remains apart with all others that a bitmap
of its shingles does not rule out. Each candidate pair is verified on the full texts. Groups are the connected components of verified pairs.

Defined results: a NULL text is empty, and empty texts are copies of each other. A text of one to
four words has itself as its only shingle. Documents with a NULL doc_id take part; a group's id is its
smallest doc_id, NULL only if it has none. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.blocks import NOT_WHITESPACE, SpanHashes, blocks, mix, spans
from contrail.llm.frames import id_text, pieces, quoted
from contrail.session import cut_lineage, fresh_path
from contrail.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
# A pair at the threshold shares no band with a probability of (1 - 0.8**8)**55, about 0.00004, and a pair at
# 0.5 shares one with 0.19, so texts that only have a common passage seldom meet.
BANDS, ROWS = 55, 8
PLACES = BANDS * ROWS
WORDS = 32


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document of a block: document, hash, count; documents ascend."""
    documents = len(offsets) - 1
    starts, ends, document = spans(data, offsets, NOT_WHITESPACE)
    names = SpanHashes(data).of(starts, ends)
    words = np.bincount(document, minlength=documents)
    first = np.cumsum(words) - words
    at = np.flatnonzero(document[SHINGLE - 1 :] == document[: max(0, len(document) - SHINGLE + 1)])
    short = np.flatnonzero(words < SHINGLE)
    hashes = SpanHashes(names)
    keys = np.concatenate([hashes.of(at, at + SHINGLE), hashes.of(first[short], first[short] + words[short])])
    owner = np.concatenate([document[at], short])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], keys[at], np.diff(np.append(at, len(keys)))


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from the upper 44 bits."""
    return ((bits >> np.uint64(20)).astype(np.float64) + 1) * 2.0**-44


def signatures(document: np.ndarray, keys: np.ndarray, counts: np.ndarray, documents: int) -> np.ndarray:
    """Weighted MinHash signatures: ``PLACES`` first points of each document."""
    owner, seed, low, width = document, keys, np.zeros(len(keys)), np.ones(len(keys))
    parts = [(owner, mix(seed), low, width, counts)]
    level = 0
    rest = counts > 1
    while rest.any():  # the next range of the weight axis, for shingles that reach into it
        low, width = float(2**level), float(2**level)
        n = int(rest.sum())
        parts.append(
            (document[rest], mix(keys[rest] + np.uint64(level + 1)), np.full(n, low), np.full(n, width), counts[rest])
        )
        level += 1
        rest = counts > 2**level
    owner, seed, low, width, weight = (np.concatenate([p[i] for p in parts]) for i in range(5))

    first = np.full(documents * PLACES, np.inf)
    at = np.zeros(len(owner))
    step = 0
    while len(owner):
        step += 1
        bits = mix(seed ^ np.uint64(step))
        at = at - np.log(_uniform(bits)) / width
        place = owner * PLACES + ((bits & np.uint64((1 << 20) - 1)) % np.uint64(PLACES)).astype(np.int64)
        counted = np.ones(len(owner), bool)
        partly = np.flatnonzero(low + width > weight)  # the weight ends inside this range
        counted[partly] = low[partly] + width[partly] * _uniform(mix(bits[partly])) <= weight[partly]
        np.minimum.at(first, place[counted], at[counted])
        # A process goes on until its points lie beyond every place of its document.
        more = at < first.reshape(documents, PLACES).max(axis=1)[owner]
        owner, seed, low, width, weight, at = (x[more] for x in (owner, seed, low, width, weight, at))
    return first.reshape(documents, PLACES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature; different bands never share a key by design."""
    points = signature.view(np.uint64).reshape(len(signature), BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(signature), 1), np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) ^ points[:, :, row])
    return keys.view(np.int64)


def bitmaps(document: np.ndarray, keys: np.ndarray, counts: np.ndarray, documents: int) -> np.ndarray:
    """For each document, ``64 * WORDS`` bits that each shingle flips once per occurrence.

    Two bitmaps differ in at most as many bits as the multisets differ in shingles, so a pair whose
    bitmaps differ in more cannot be similar.
    """
    number = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    bit = mix(np.repeat(keys, counts) + number.astype(np.uint64)) % np.uint64(64 * WORDS)
    flips = np.bincount(np.repeat(document, counts) * 64 * WORDS + bit.astype(np.int64), minlength=documents * 64 * WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(documents, WORDS)


def may_be_similar(size: str, bits: str, other_size: str, other_bits: str) -> Column:
    """False only for pairs that differ in more shingles than similar ones can."""
    differ = sum((F.bit_count(F.col(bits)[i].bitwiseXOR(F.col(other_bits)[i])) for i in range(WORDS)), F.lit(0))
    return differ <= (F.col(size) + F.col(other_size)) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch.column(0).to_numpy()
        _, single = np.unique(nodes, return_index=True)  # copies in a batch need one signature
        texts = batch.column(1).take(pa.array(single))
        for row, data, offsets in blocks(texts):
            documents = len(offsets) - 1
            found = shingles(data, offsets)
            size = np.bincount(found[0], found[2], documents).astype(np.int64)
            lists = [(band_keys(signatures(*found, documents)), BANDS), (bitmaps(*found, documents), WORDS)]
            bands, bits = (pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), n).cast(pa.list_(pa.int64())) for x, n in lists)
            node = pa.array(nodes[single[row : row + documents]])
            yield pa.RecordBatch.from_arrays([node, bands, pa.array(size), bits], ["node", "bands", "size", "bits"])


def similar(left: pa.Array, right: pa.Array, threshold: float = SIMILARITY) -> np.ndarray:
    """Whether the shingle multisets of each pair of texts overlap by at least ``threshold``."""
    out = []
    both = pa.concat_arrays([left, right]).take(pa.array(np.arange(2 * len(left)).reshape(2, -1).T.reshape(-1)))
    carry: tuple | None = None
    for _, data, offsets in blocks(both):
        owner, keys, counts = shingles(data, offsets)
        cuts = np.searchsorted(owner, np.arange(len(offsets)))
        texts = [(keys[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        if carry is not None:
            texts.insert(0, carry)
        for (ka, ca), (kb, cb) in zip(texts[::2], texts[1::2], strict=False):
            _, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
            shared = int(np.minimum(ca[ia], cb[ib]).sum())
            out.append(shared >= threshold * (int(ca.sum()) + int(cb.sum()) - shared))
        carry = texts[-1] if len(texts) % 2 else None
    return np.array(out, bool)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        a, b, left, right = batch.columns
        keep = pa.array(similar(left, right), pa.bool_())
        yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])


def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (a, b) pairs whose texts are similar enough; ``texts`` has one row (node, text) per node."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left_text"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right_text"))
    found = pairs.join(left, "a").join(right, "b").select("a", "b", "left_text", "right_text")
    return found.mapInArrow(_verified, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(node, part) for every node of the (a, b) edges: the smallest node it is connected with.

    Each round takes the smallest part among the neighbours and then the part of that part, so
    long chains shrink by halves. It ends when a round changes nothing.
    """
    both = cut_lineage(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    parts = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("part")))
    while True:
        offers = both.join(parts, F.col("b") == F.col("node")).groupBy("a").agg(F.min("part").alias("offer"))
        nearer = parts.join(offers, F.col("node") == F.col("a")).select("node", F.col("part").alias("old"), F.least("part", "offer").alias("part"))
        above = parts.select(F.col("node").alias("part"), F.col("part").alias("top"))
        stepped = cut_lineage(nearer.join(above, "part").select("node", "old", F.least("part", "top").alias("part")))
        parts = stepped.select("node", "part")
        if stepped.where("part != old").isEmpty():
            return parts


def joined(parts: DataFrame, edges: DataFrame) -> DataFrame:
    """``parts`` after new (a, b) edges. Only links between different parts count, each once, however many edges make it."""
    ends = [parts.select(F.col("node").alias(end), F.col("part").alias(f"part_{end}")) for end in ("a", "b")]
    between = edges.join(ends[0], "a", "left").join(ends[1], "b", "left").select(
        "a", "b", F.coalesce("part_a", "a").alias("part_a"), F.coalesce("part_b", "b").alias("part_b")
    )
    between = cut_lineage(between.where("part_a != part_b"))
    links = between.select(F.least("part_a", "part_b").alias("a"), F.greatest("part_a", "part_b").alias("b")).distinct()
    merged = components(links).select(F.col("node").alias("part"), F.col("part").alias("whole"))
    alone = between.select(F.inline(F.array(*(F.struct(F.col(e).alias("node"), F.col(f"part_{e}").alias("part")) for e in "ab"))))
    every = parts.unionByName(alone.where("node = part")).distinct()
    return cut_lineage(every.join(merged, "part", "left").select("node", F.coalesce("whole", "part").alias("part")))


def _apart(members: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members (band, node, part, least) of buckets with several parts, and those outside the part of ``least``, the smallest node."""
    known = members.join(parts, "node", "left").select("band", "node", F.coalesce("part", "node").alias("part"))
    buckets = known.groupBy("band").agg(F.min(F.struct("node", "part")).alias("least"), F.max("part").alias("most"), F.min("part").alias("part"))
    open_buckets = buckets.where("part != most").select("band", F.col("least.node").alias("least"), F.col("least.part").alias("least_part"))
    known = cut_lineage(known.join(open_buckets, "band"))
    return known.drop("least_part"), known.where("part != least_part").drop("least_part")


def near_parts(texts: DataFrame) -> DataFrame:
    """(node, part) for every text similar to another; ``texts`` has (node, text), copies under one node.

    Candidates come in four passes, each over what the one before left apart: with the smallest node met in
    any bucket, with the smallest node of each bucket, with a few nodes from all over the bucket, and at last with
    every other part. So a large family of copies costs about one comparison for each, not one for each band. All
    but the first pass skip pairs whose bitmaps show that they cannot be similar.
    """
    signed = texts.mapInArrow(_signed, "node long, bands array<long>, size long, bits array<long>").groupBy("node")
    signed = cut_lineage(signed.agg(*[F.first(c).alias(c) for c in ("bands", "size", "bits")]))
    bands = signed.select("node", F.explode("bands").alias("band"))
    sketches = signed.select("node", "size", "bits")
    other_sketches = sketches.select(*[F.col(c).alias(f"other_{c}" if c != "node" else "other") for c in sketches.columns])
    buckets = bands.groupBy("band").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = cut_lineage(bands.join(buckets.select("band", "least"), "band"))
    pairs = cut_lineage(members.where("node != least").groupBy(F.col("node").alias("b")).agg(F.min("least").alias("a")).select("a", "b"))
    path = fresh_path(texts.sparkSession, "candidates")
    wanted = members.select("node").distinct()
    texts.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")).write.parquet(path)
    single = texts.sparkSession.read.schema("node long, text string").parquet(path)
    parts = components(cut_lineage(verify(pairs, single)))

    def join_more(met: DataFrame) -> None:
        """Verify the (node, other) pairs not seen before and bring the parts up to date."""
        nonlocal pairs, parts
        new = met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        new = cut_lineage(new.join(pairs, ["a", "b"], "left_anti"))
        more = cut_lineage(verify(new, single))
        pairs = pairs.unionByName(new)
        if not more.isEmpty():
            parts = joined(parts, more)

    possible = may_be_similar("size", "bits", "other_size", "other_bits")
    _, outside = _apart(members, parts)
    met = outside.select("node", F.col("least").alias("other")).distinct()
    join_more(met.join(sketches, "node").join(other_sketches, "other").where(possible))

    known, outside = _apart(members, parts)
    # With its highest bits flipped, the smallest node is one from another sixteenth of all nodes.
    flips = [F.lit((n if n < 8 else n - 16) << 60) for n in range(16)]
    others = [F.min(F.col("node").bitwiseXOR(flip)).bitwiseXOR(flip) for flip in flips]
    spread = known.groupBy("band").agg(F.array_distinct(F.array(*others)).alias("others"))
    few = spread.select("band", F.explode("others").alias("other")).join(other_sketches, "other")
    join_more(outside.join(sketches, "node").join(few, (outside.band == few.band) & (F.col("node") != F.col("other")) & possible))

    known, outside = _apart(members, parts)
    rest = known.select("band", F.col("node").alias("other"), F.col("part").alias("other_part")).join(other_sketches, "other")
    met = outside.join(sketches, "node").join(rest, (outside.band == rest.band) & (F.col("part") != F.col("other_part")) & possible)
    join_more(met)
    return parts


def find_near_copies(documents: DataFrame) -> DataFrame:
    """Every row's group: doc_id, group_id (smallest doc_id in it), group_size, node, group_node.

    ``node`` stands for the text, ``group_node`` for the group; they tell groups apart where doc_ids repeat.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text")).withColumn("node", F.xxhash64("text"))
    parts = near_parts(rows.select("node", "text"))
    placed = rows.select("doc_id", "node").join(parts, "node", "left")
    placed = placed.select("doc_id", "node", F.coalesce("part", "node").alias("group_node"))
    groups = placed.groupBy("group_node").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return placed.join(groups, "group_node").select("doc_id", "group_id", "group_size", "node", "group_node")


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest doc_id, with its own columns."""
    groups = find_near_copies(documents)
    first = groups.groupBy("group_node").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
    winners = first.select(id_text("first.doc_id").alias("id"), F.col("first.node").alias("node"))
    rows = documents.select(
        F.struct(*[quoted(c) for c in documents.columns]).alias("document"),
        id_text("doc_id").alias("id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"),
    )
    kept = rows.join(winners, ["node", "id"], "left_semi")
    return kept.dropDuplicates(["node", "id"]).select("document.*")


def near_copy_groups_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: doc_id, group_id, group_size."""
    return find_near_copies(read_table(spark, data_dir, "documents")).select("doc_id", "group_id", "group_size")
