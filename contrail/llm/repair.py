"""Repairing the structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn and then one or more pairs of a user's and an
assistant's turn. Each message is kept (free), given the role of user or assistant (1) or deleted (2). Messages that are
blank or repeat an earlier one must go, and a message that breaks off costs 5 unless it goes. (An inserted empty turn
would cost 5. It never pays: deleting its neighbour, and the system turn if nothing else is left, costs 4 at most.)

The audit of a repair has one letter per message: D, K or R. Of all cheapest repairs, the one with the
alphabetically least audit is taken. Both come from one table per run of messages: for each state of the conversation before
and after the run, the least cost, and the rank of the least audit among the run's own. Tables of neighbouring
runs of 1, 2, 4, 8, ... messages are joined at the best state between them: by cost, then by the ranks of the two halves.
The states kept on the way up lead back down to the edit of each message.

Runs of one conversation can be joined anywhere, so a conversation of any length is worked on in strips, by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.frames import id_text
from contrail.llm.sequences import joined_sha256, placed, strip_of
from contrail.session import cut_lineage

KEEP, REROLE, DELETE, BROKEN_OFF = 0, 1, 2, 5
INITIALS = "sua"  # any other initial has number 3
SOUND, TRUNCATED, UNFIT = range(3)
WHITESPACE = " \t\n\x0b\x0c\r"
LETTERS = "DKR"

# States: nothing said yet, or the role that spoke last. A conversation may end in the first and the last.
_NOBODY, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = {
    (_NOBODY, 0): _SYSTEM, (_NOBODY, 1): _USER, (_SYSTEM, 1): _USER, (_ASSISTANT, 1): _USER, (_USER, 2): _ASSISTANT,
}
_NEVER = 1 << 50
_BATCH_MESSAGES = 1 << 16


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost and letter of the edit that leads from one state to another, by kind of message (fault * 4 + initial)."""
    costs, letters = np.full((12, 4, 4), _NEVER, np.int64), np.zeros((12, 4, 4), np.int64)
    for kind in range(12):
        fault, initial = divmod(kind, 4)
        costs[kind][np.arange(4), np.arange(4)] = DELETE
        if fault == UNFIT:
            continue
        extra = BROKEN_OFF if fault == TRUNCATED else 0
        for (state, role), after in _FOLLOWS.items():
            if role == initial:
                costs[kind, state, after], letters[kind, state, after] = KEEP + extra, 1
            elif role:
                costs[kind, state, after], letters[kind, state, after] = REROLE + extra, 2
    return costs, letters


_COSTS, _LETTERS = _edit_tables()


class RunTables:
    """Least costs and audits of runs of doubling length, for many sequences at once."""

    def __init__(self, costs: np.ndarray, ranks: np.ndarray, lengths: np.ndarray):
        """``costs`` and ``ranks`` (n x 4 x 4) of the first runs, of which each sequence has ``lengths`` (1 at least)."""
        self.levels = []
        while lengths.max(initial=1) > 1:
            halves = (lengths + 1) // 2
            sequence = np.repeat(np.arange(len(lengths)), halves)
            within = np.arange(len(sequence)) - np.repeat(np.cumsum(halves) - halves, halves)
            left = (np.cumsum(lengths) - lengths)[sequence] + 2 * within
            paired = 2 * within + 1 < lengths[sequence]
            a, b = left[paired], left[paired] + 1
            total = costs[a][:, :, :, None] + costs[b][:, None, :, :]
            audit = ranks[a][:, :, :, None] * 16 + ranks[b][:, None, :, :]
            between = np.argmin(np.minimum(total, _NEVER) * 256 + audit, axis=2)
            at = between[:, :, None, :]
            best, audit = np.take_along_axis(total, at, 2)[:, :, 0], np.take_along_axis(audit, at, 2).reshape(-1, 16)
            rank = (audit[:, None, :] < audit[:, :, None]).sum(2).reshape(-1, 4, 4)
            costs, ranks = costs[left], ranks[left]
            costs[paired], ranks[paired] = np.minimum(best, _NEVER), rank
            self.levels.append((left, paired, between))
            lengths = halves
        self.costs, self.ranks = costs, ranks

    def path(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States before and after each first run, on each sequence's best way from ``before`` to ``after``."""
        for left, paired, between in reversed(self.levels):
            size = len(left) + int(paired.sum())
            first, last = np.empty(size, np.int64), np.empty(size, np.int64)
            first[left], last[left] = before, after
            middle = between[np.arange(len(between)), before[paired], after[paired]]
            last[left[paired]] = first[left[paired] + 1] = middle
            last[left[paired] + 1] = after[paired]
            before, after = first, last
        return before, after


def _in_portions(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches whose lists in ``column`` have about ``_BATCH_MESSAGES`` elements together, and their lengths."""
    for batch in batches:
        lengths = np.asarray(batch.column(column).value_lengths(), np.int64)
        ends, start = np.cumsum(lengths), 0
        while start < len(lengths):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] - lengths[start] + _BATCH_MESSAGES, "right")))
            yield batch.slice(start, stop - start), lengths[start:stop]
            start = stop


def _lists(values: np.ndarray, type_: pa.DataType) -> pa.Array:
    flat = values.reshape(len(values), -1)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], pa.array(flat.ravel(), type_))


_SUMMARY = "conv string, strip long, costs array<long>, ranks array<long>, illegal long, first int, last int"


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One table per strip; also its neighbours of wrong roles and its outer roles."""
    allowed = np.zeros((4, 4), bool)
    allowed[[0, 1, 2], [1, 2, 1]] = True
    for batch, lengths in _in_portions(batches, 2):
        kinds = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        run = RunTables(_COSTS[kinds], _LETTERS[kinds], lengths)
        roles, ends = kinds % 4, np.cumsum(lengths)
        wrong = np.concatenate([[0], np.cumsum(~allowed[roles[:-1], roles[1:]])])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), _lists(run.costs, pa.int64()), _lists(run.ranks, pa.int64()),
             pa.array(wrong[ends - 1] - wrong[ends - lengths], pa.int64()),
             pa.array(roles[ends - lengths], pa.int32()), pa.array(roles[ends - 1], pa.int32())],
            names=["conv", "strip", "costs", "ranks", "illegal", "first", "last"],
        )


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least cost of each conversation, and the states around each of its strips."""
    for batch, lengths in _in_portions(batches, 1):
        strips = batch.column(1).flatten()
        table = [strips.field(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, 4, 4) for name in ("costs", "ranks")]
        run = RunTables(*table, lengths)
        ends = [_NOBODY, _ASSISTANT]
        best = np.argmin(run.costs[:, _NOBODY, ends] * 16 + run.ranks[:, _NOBODY, ends], axis=1)
        after = np.array(ends)[best]
        states = run.path(np.full(len(lengths), _NOBODY), after)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        ways = pa.StructArray.from_arrays([strips.field("strip"), *(pa.array(s, pa.int32()) for s in states)], names=["strip", "before", "after"])
        cost = run.costs[np.arange(len(after)), _NOBODY, after]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(cost, pa.int64()), pa.ListArray.from_arrays(offsets, ways)], names=["conv", "cost", "ways"]
        )


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The audit of each strip, and as text the role that each message has after it (``-`` if none, ``.`` if its own)."""
    letters, roles = np.frombuffer(LETTERS.encode(), np.uint8), np.frombuffer(b"-?ua", np.uint8)
    for batch, lengths in _in_portions(batches, 2):
        kinds = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        before, after = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (3, 4))
        before, after = RunTables(_COSTS[kinds], _LETTERS[kinds], lengths).path(before, after)
        edit = _LETTERS[kinds, before, after]
        given = np.where(edit == 2, roles[after], np.where(edit == 1, ord("."), ord("-"))).astype(np.uint8)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        texts = [pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(v))) for v in (letters[edit], given)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(5), *texts], names=["conv", "strip", "start", "audit", "roles"])


def first_faults(rows: DataFrame) -> DataFrame:
    """Of placed messages: ``initial`` of the role and first ``fault`` (blank, duplicate, truncated or NULL)."""
    end = F.rtrim("text", F.lit(WHITESPACE))
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    marks = rows.select("conv", "turn", "place", F.left("role", F.lit(1)).alias("initial"), said.alias("said"),
                        (end == "").alias("blank"), F.right(end, F.lit(1)).isin(".", "!", "?").alias("ended"))
    repeated = marks.groupBy("conv", "said").agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("times"))
    repeated = repeated.where("times > 1").drop("times")
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first_place"), "duplicate").when(~F.col("ended"), "truncated")
    return marks.join(repeated, ["conv", "said"], "left").select("conv", "turn", "place", "initial", fault.alias("fault"))


def _strips(faults: DataFrame) -> DataFrame:
    """The kinds of message of each strip of a conversation, in order."""
    kind = F.expr(
        "CASE WHEN fault IS NULL THEN 0 WHEN fault = 'truncated' THEN 4 ELSE 8 END"
        " + CASE initial WHEN 's' THEN 0 WHEN 'u' THEN 1 WHEN 'a' THEN 2 ELSE 3 END"
    )
    messages = F.sort_array(F.collect_list(F.struct("place", kind.alias("kind"))))
    strips = faults.groupBy("conv", strip_of().alias("strip")).agg(F.min("place").alias("start"), messages.alias("messages"))
    return strips.select("conv", "strip", F.col("messages.kind").alias("kinds"), "start")


class Repairs:
    """The cheapest repair of every conversation in ``messages`` (conv_id, turn, role, text).

    A conversation's messages are taken by turn, NULL first, equal turns by role and text. NULL roles and texts are empty;
    messages without a conv_id are one conversation. Other columns are not read.
    """

    def __init__(self, messages: DataFrame):
        clean = messages.select(
            id_text("conv_id").alias("conv"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
        )
        self.rows = placed(clean, ["conv", F.col("turn").asc_nulls_first(), "role", "text"])
        self.faults = cut_lineage(first_faults(self.rows))
        strips = _strips(self.faults)
        self.summaries = cut_lineage(strips.drop("start").mapInArrow(_summarise, _SUMMARY))
        run = F.sort_array(F.collect_list(F.struct("strip", "costs", "ranks")))
        self.chosen = self.summaries.groupBy("conv").agg(run.alias("runs")).mapInArrow(
            _choose, "conv string, cost long, ways array<struct<strip long, before int, after int>>"
        )
        ways = self.chosen.select("conv", F.inline("ways"))
        traced = strips.join(ways, ["conv", "strip"]).select("conv", "strip", "kinds", "before", "after", "start")
        self.edits = cut_lineage(traced.mapInArrow(_trace, "conv string, strip long, start long, audit string, roles string"))

    def messages(self) -> DataFrame:
        """(conv, turn, place, role, text): the conversations after their repair."""
        new = F.substring("roles", F.col("place") - F.col("start") + 1, F.lit(1))
        role = F.when(F.col("new") == "u", "user").when(F.col("new") == "a", "assistant").otherwise(F.col("role"))
        rows = self.rows.withColumn("strip", strip_of()).join(self.edits.drop("audit"), ["conv", "strip"]).withColumn("new", new)
        return rows.where("new != '-'").select("conv", "turn", "place", role.alias("role"), "text")

    def report(self) -> DataFrame:
        """Per conversation: its gaps and faults, the cost and audit of its repair, and the digest of what it says then."""
        count = {f: F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")}
        turns = self.faults.groupBy("conv", "turn").agg(*count.values()).groupBy("conv").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"), *(F.sum(f).alias(f) for f in count)
        )
        runs = self.summaries.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("strip", "first", "last", "illegal"))).alias("runs"))
        seams = F.expr(
            "aggregate(sequence(1, size(runs)), 0L, (n, i) -> n + runs[i - 1].illegal + IF(i < size(runs)"
            " AND (runs[i - 1].last, runs[i].first) NOT IN ((0, 1), (1, 2), (2, 1)), 1, 0))"
        )
        audit = F.sort_array(F.collect_list(F.struct("strip", "audit")))
        audits = self.edits.groupBy("conv").agg(F.array_join(audit["audit"], "").alias("audit"))
        lines = self.messages().select("conv", "place", F.concat_ws(":", "role", "text").alias("line"))
        said = joined_sha256(lines, "conv", "place", "line", "\n").withColumnRenamed("sha256", "repaired_sha256")
        return (
            turns.join(runs.select("conv", seams.alias("illegal")), "conv")
            .join(self.chosen.select("conv", "cost"), "conv")
            .join(audits, "conv")
            .join(said, "conv", "left")
        )


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_EMPTY_SHA256 = hashlib.sha256().hexdigest()


def repair_report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conv_id of ``conversations`` (by default, of ``messages``) with what :meth:`Repairs.report` says of it.

    Conversations without messages, and those that are deleted whole, say nothing: their digest is that of an empty text.
    """
    every = (messages if conversations is None else conversations).select("conv_id").distinct()
    found = every.withColumn("conv", id_text("conv_id")).join(Repairs(messages).report(), "conv", "left")
    return found.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(_EMPTY_SHA256)).alias("repaired_sha256"),
    )
