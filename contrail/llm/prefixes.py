"""What conversations have in common at their start, as a prefix tree.

A node stands for a sequence of first turns (role and text); the conversations that start with it are its members. Trees
over many conversations are worked on in shards. A shard holds some of the conversations that end in a leaf, and writes their tree as
balanced parentheses: one pair per node, and an innermost pair where a conversation leaves what it shares. The closing
parenthesis of a node delimits its subtree, whose leaves are the innermost pairs in between, and whose savings are a difference of
cumulative sums. Nodes that several shards hold, such as the root and common first turns, are summed up over the shards;
each node's own savings count in one shard only.

What a single conversation has to itself needs no tree. A long conversation is cut into strips of 4,096 turns, which shards
treat as conversations of their own, so that none is ever gathered whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.mixing import word_count
from contrail.llm.sequences import STRIP_BITS, joined_sha256, placed, strip_of
from contrail.session import cut_lineage

ROOT = ""
SHARD_NODES = 1 << 16
_BLOCK = 64


class Parentheses:
    """A balanced sequence of parentheses in which closing ones are found by the least excess of blocks."""

    def __init__(self, opening: np.ndarray):
        self.excess = np.cumsum(np.where(opening, 1, -1))
        blocks = -(-len(opening) // _BLOCK)
        self._leaves = 1 << max(blocks - 1, 0).bit_length()
        padded = np.full(self._leaves * _BLOCK, len(opening) + 1)
        padded[: len(opening)] = self.excess
        self._rows = padded.reshape(-1, _BLOCK)
        self._least = np.empty(2 * self._leaves, np.int64)
        self._least[self._leaves :] = self._rows.min(1)
        width = self._leaves
        while width > 1:
            self._least[width // 2 : width] = self._least[width : 2 * width].reshape(-1, 2).min(1)
            width //= 2

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Positions of the parentheses that close those at ``at``."""
        target = self.excess[at] - 1
        block = at // _BLOCK
        after = np.arange(_BLOCK) > (at % _BLOCK)[:, None]
        hit = (self._rows[block] <= target[:, None]) & after
        found = hit.any(1)
        result = block * _BLOCK + hit.argmax(1)
        rest = np.flatnonzero(~found)
        node, goal = block[rest] + self._leaves, target[rest]
        climbing = np.ones(len(rest), bool)
        while climbing.any():  # up, to the nearest range to the right that falls low enough
            climbing = (node % 2 == 1) | (self._least[node ^ 1] > goal)
            node = np.where(climbing, node // 2, node)
        node = node ^ 1
        while (inner := node < self._leaves).any():  # and down to its first such block
            left = 2 * node
            node = np.where(inner, np.where(self._least[np.where(inner, left, 1)] <= goal, left, left + 1), node)
        block = node - self._leaves
        result[rest] = block * _BLOCK + (self._rows[block] <= goal[:, None]).argmax(1)
        return result


def subtree_sums(paths: list[list[str]], savings: list[list[int]], below: list[int]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Name, leaves and savings of each node on the ``paths``, which are given from the top and differ in their leaves.

    ``savings`` are the nodes' own, each given on one path; ``below`` is what each path saves after its end.
    """
    opening, saving, names = [], [], []
    last: list[str] = []
    where: dict[str, int] = {}
    for i in sorted(range(len(paths)), key=paths.__getitem__):
        path = paths[i]
        shared = 0
        while shared < min(len(path), len(last)) and path[shared] == last[shared]:
            shared += 1
        opening += [False] * (len(last) - shared)
        saving += [0] * (len(last) - shared)
        for name in path[shared:]:
            where[name] = len(opening)
            names.append(name)
            opening.append(True)
            saving.append(0)
        for name, own in zip(path, savings[i]):
            saving[where[name]] += own
        opening += [True, False]
        saving += [below[i], 0]
        last = path
    opening += [False] * len(last)
    saving += [0] * len(last)
    opened = np.array(opening, bool)
    starts = np.array([where[n] for n in names], np.int64)
    ends = Parentheses(opened).find_close(starts)
    leaf_pairs = np.concatenate([[0], np.cumsum(opened[:-1] & ~opened[1:])])
    saved = np.concatenate([[0], np.cumsum(saving)])
    return names, leaf_pairs[ends] - leaf_pairs[starts], saved[ends] - saved[starts]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(np.asarray(batch.column(0).value_lengths(), np.int64))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + SHARD_NODES, "right")))
            names, leaves, saved = subtree_sums(*(c.slice(start, stop - start).to_pylist() for c in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(leaves), pa.array(saved)], names=["node", "leaves", "saved"])
            start = stop


def _name_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the names in each list by names of the sequences up to them, after what ``carry`` names."""
    for batch in batches:
        lists = []
        for carry, names in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            prefixes = []
            for name in names:
                carry = hashlib.blake2b(f"{carry} {name}".encode(), digest_size=16).hexdigest()
                prefixes.append(carry)
            lists.append(prefixes)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lists, pa.list_(pa.string()))], names=["conv_id", "strip", "names"])


_NAMED = "conv_id long, strip long, names array<string>"


def _turns(messages: DataFrame) -> DataFrame:
    """(conv_id, depth, name, words, ends) of each message; ``name`` is one for equal roles and texts."""
    clean = messages.where("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = placed(clean, ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"])
    name = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    # Places ascend by one within a file, so a message's depth follows from where its conversation starts there.
    rows = rows.select("conv_id", "place", F.shiftright("place", 33).alias("file"), name.alias("name"), word_count("text").alias("words"))
    files = rows.groupBy("conv_id", "file").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("size"))
    whole = Window.partitionBy("conv_id")
    earlier = F.sum("size").over(whole.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("conv_id", "file", (F.coalesce(earlier, F.lit(0)) - F.col("start") + 1).alias("shift"), F.sum("size").over(whole).alias("length"))
    depth = F.col("place") + F.col("shift")
    return rows.join(files, ["conv_id", "file"]).select("conv_id", depth.alias("depth"), "name", "words", (depth == F.col("length")).alias("ends"))


def _strips(turns: DataFrame) -> DataFrame:
    """(conv_id, strip, turns, names): runs of turns in order, and the names of the nodes that they lead to, stored.

    A node is named by the turns up to it: by those of its own strip, after one name for all earlier strips.
    """
    turn = F.struct("depth", "name", "words", "ends")
    strips = turns.groupBy("conv_id", strip_of(F.col("depth") - 1).alias("strip")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    strips = cut_lineage(strips)
    digests = strips.select("conv_id", F.struct("strip", F.sha2(F.array_join("turns.name", " "), 256).alias("name")).alias("own"))
    long = digests.groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own")).where("size(own) > 1")
    upto = long.select("conv_id", F.lit(0).cast("long").alias("strip"), F.lit(ROOT).alias("carry"), F.col("own.name").alias("names"))
    carries = upto.mapInArrow(_name_prefixes, _NAMED).select("conv_id", F.posexplode("names").alias("before", "carry"))
    carries = carries.select("conv_id", (F.col("before") + 1).cast("long").alias("strip"), "carry")
    carried = strips.join(carries, ["conv_id", "strip"], "left")
    named = carried.select("conv_id", "strip", F.coalesce("carry", F.lit(ROOT)).alias("carry"), F.col("turns.name").alias("names"))
    return cut_lineage(strips.join(named.mapInArrow(_name_prefixes, _NAMED), ["conv_id", "strip"]))


def _memberships(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words, ends): every conversation at each node that it is a member of."""
    strips = _strips(_turns(messages))
    full = strips.where(F.size("names") == 1 << STRIP_BITS)
    tops = full.select("conv_id", (F.col("strip") + 1).alias("strip"), F.element_at("names", -1).alias("top"))
    at = F.posexplode(F.arrays_zip("names", "turns"))
    each = strips.join(tops, ["conv_id", "strip"], "left").select("conv_id", F.coalesce("top", F.lit(ROOT)).alias("top"), "names", at.alias("i", "at"))
    turns = each.select(
        "conv_id", F.col("at.turns.depth").alias("depth"), F.col("at.names").alias("node"),
        F.when(F.col("i") > 0, F.get("names", F.col("i") - 1)).otherwise(F.col("top")).alias("parent"),
        F.col("at.turns.words").cast("long").alias("words"), F.col("at.turns.ends").alias("ends"),
    )
    speaking = strips.where("strip = 0").select("conv_id", F.lit(True).alias("speaks"))
    roots = conversations.join(speaking, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
        F.lit(0).cast("long").alias("words"), F.col("speaks").isNull().alias("ends"),
    )
    return turns.unionByName(roots)


def _subtrees(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, leaves, saved) of all nodes with several members, from the trees of the shards."""
    # The smallest member of each leaf stands for it; the smallest of these at a node brings in what the node saves.
    leaves = nodes.where("ending = n_convs").select("conv_id")
    paths = members.join(leaves, "conv_id", "left_semi").select("conv_id", "depth", "node")
    owners = paths.groupBy("node").agg(F.min("conv_id").alias("owner"))
    shared = nodes.where("n_convs > 1").select("node", "saving").join(owners, "node")
    own = F.when(F.col("owner") == F.col("conv_id"), F.col("saving")).otherwise(F.lit(0))
    rows = paths.join(shared, "node").select("conv_id", strip_of("depth").alias("strip"), F.struct("depth", "node", own.alias("own")).alias("at"))
    strips = rows.groupBy("conv_id", "strip").agg(F.sort_array(F.collect_list("at")).alias("path"), F.sum("at.own").alias("own"))
    strips = cut_lineage(strips)
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("strip")).rowsBetween(Window.unboundedPreceding, -1)
    below = strips.select("conv_id", "strip", F.sum("own").over(deeper).alias("below")).where("below > 0")
    strips = strips.join(below, ["conv_id", "strip"], "left").withColumn("start", F.element_at("path.node", F.least(F.size("path"), F.lit(2))))
    # Conversations with equal beginnings are neighbours, so that shards share few nodes; a common beginning fills several shards.
    dealt = strips.repartitionByRange("strip", "start", "conv_id").sortWithinPartitions("strip", "start", "conv_id")
    trees = dealt.select("path.node", "path.own", F.coalesce("below", F.lit(0)).alias("below")).mapInArrow(_shards, "node string, leaves long, saved long")
    return trees.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def prefix_tree(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``messages`` (conv_id, turn, role, text).

    conv_id (the smallest member) and depth name the node; parent_conv_id with the depth before names its parent (NULL for
    the root). n_convs, n_children and n_leaves count its members, its child nodes and the childless nodes of its subtree.
    saved_tokens are the words that need not be read again if each shared turn of the subtree is read once.
    ends_sha256 is the digest of the members that end at the node, ascending, with commas between them.

    Turns are taken by ``turn``, NULL first, equal ones by role and text; NULL roles and texts are empty. ``conversations`` may
    name conversations without messages (conv_id); they end at the root. Rows without a conv_id belong to no conversation.
    Without conversations there are no nodes.
    """
    every = (messages if conversations is None else conversations).where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    members = cut_lineage(_memberships(messages, every))
    nodes = cut_lineage(
        members.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
            F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("ending"), F.max("words").alias("words"),
        ).withColumn("saving", (F.col("n_convs") - 1) * F.col("words"))
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = members.where("ends").select("node", "conv_id", F.col("conv_id").cast("string").alias("id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(children, "node", "left")
        .join(_subtrees(members, nodes), "node", "left")
        .join(joined_sha256(ends, "node", "conv_id", "id", ","), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
            F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
