"""Rebuild conversations from messages that quote each other, and drop the quotes.

In mail and forum threads a reply repeats lines of what it answers behind ``>`` marks, one mark per
level. Each quoted line, and each level's quoted passage as a whole, is normalised and looked up among what
earlier messages of the conversation wrote themselves; the latest of them that wrote it gets its vote. At the
shallowest level found, a message quoted whole is the one answered, else the one with most lines that nobody
else had written, else the one with most lines. So greetings and signatures that come again and again do not
lead to another message. Following the answers up gives every message its thread and its depth in it.

Defined results: a message that quotes nothing known starts a thread of its own; a NULL text is empty;
rows that repeat a conversation and turn count as one message with all their lines, and each stays in the result; a
message without conv_id or turn starts its own thread. The result is sorted by conversation, thread, depth and turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import cut_lineage

QUOTED = r"^[ \t]*>"
MARKS = r"^[ \t>]*>"
INTRODUCTION = r"^[ \t]*(On|Am|Le|El) .*(wrote|schrieb|écrit|escribió).*:[ \t\r]*$"


def lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def own_text(text: str) -> Column:
    """A message's own lines: neither quoted nor introducing a quote."""
    quoting = F.exists(lines(text), lambda line: line.rlike(QUOTED))
    mine = F.filter(lines(text), lambda line: ~line.rlike(QUOTED) & ~(quoting & line.rlike(INTRODUCTION)))
    return F.trim(F.array_join(mine, "\n"))


def _passages(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, level, whole, passage) for every line with text, and for all lines of a level together.

    Level 0 is the message's own. Lines that introduce a quote are no part of a whole passage.
    """

    def read(line: Column) -> Column:
        bare = F.regexp_replace(line, MARKS, "")
        return F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")).alias("level"),
            F.lower(F.trim(F.regexp_replace(bare, r"\s+", " "))).alias("said"),
            bare.rlike(INTRODUCTION).alias("introduces"),
        )

    def together(level: Column) -> Column:
        of_level = F.filter("lines", lambda line: (line["level"] == level) & ~line["introduces"])
        said = F.array_join(F.transform(of_level, lambda line: line["said"]), "\n")
        return F.struct(level.alias("level"), F.lit(True).alias("whole"), said.alias("said"))

    spoken = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.filter(F.transform(lines("text"), read), lambda line: line["said"] != "").alias("lines")
    )
    single = F.transform("lines", lambda line: F.struct(line["level"].alias("level"), F.lit(False).alias("whole"), line["said"].alias("said")))
    levels = F.array_distinct(F.transform("lines", lambda line: line["level"]))
    return (
        spoken.select("conv_id", "turn", F.explode(F.concat(single, F.transform(levels, together))).alias("p"))
        .where("p.said != ''")
        .select("conv_id", "turn", "p.level", "p.whole", F.sha2("p.said", 256).alias("passage"))
    )


def answered(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, parent_turn) for every message that quotes an earlier one of its conversation."""
    passages = _passages(messages.where("conv_id is not null and turn is not null"))
    counted = passages.groupBy("conv_id", "passage", "whole", "turn", "level").agg(F.count(F.lit(1)).alias("lines"))
    # One pass in the order of turns finds each line's latest writer, so a common line makes no more rows.
    before = Window.partitionBy("conv_id", "passage", "whole").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    wrote = F.when(F.col("level") == 0, F.col("turn"))
    found = counted.withColumns({"author": F.max(wrote).over(before), "writers": F.count(wrote).over(before)})
    votes = (
        found.where("level > 0 and author is not null")
        .groupBy("conv_id", "turn", "level", "author")
        .agg(
            F.max("whole").alias("whole"),
            F.sum(F.when(~F.col("whole") & (F.col("writers") == 1), F.col("lines")).otherwise(0)).alias("own"),
            F.sum(F.when(~F.col("whole"), F.col("lines")).otherwise(0)).alias("lines"),
        )
    )
    best = F.max_by("author", F.struct(-F.col("level"), "whole", "own", "lines", "author"))
    return votes.groupBy("conv_id", "turn").agg(best.alias("parent_turn"))


def _roots(replies: DataFrame) -> DataFrame:
    """(conv_id, turn, thread, depth): answers followed up to their start, twice as far in each round."""
    starts = replies.select("conv_id", F.col("parent_turn").alias("turn")).join(replies, ["conv_id", "turn"], "left_anti").distinct()
    settled = starts.select("conv_id", "turn", F.col("turn").alias("thread"), F.lit(0).alias("depth"))
    moving = replies.select("conv_id", "turn", F.col("parent_turn").alias("thread"), F.lit(1).alias("depth"))
    while True:  # only messages that have not reached their start go on
        above = settled.unionByName(moving).select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("top"), F.col("depth").alias("more")
        )
        steps = moving.join(above, ["conv_id", "thread"])
        steps = cut_lineage(steps.select("conv_id", "turn", F.col("top").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"), "more"))
        settled = settled.unionByName(steps.where("more = 0").drop("more"))
        moving = steps.where("more > 0").drop("more")
        if moving.isEmpty():
            return settled


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages in reply order without quotes: conv_id, thread, depth, turn, parent_turn, role, text."""
    replies = cut_lineage(answered(messages))
    placed = _roots(replies).join(replies, ["conv_id", "turn"], "left")
    return (
        messages.select("conv_id", "turn", "role", own_text("text").alias("text"))
        .join(placed, ["conv_id", "turn"], "left")
        .select(
            "conv_id",
            F.coalesce("thread", "turn").alias("thread"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "turn",
            "parent_turn",
            "role",
            "text",
        )
        .orderBy("conv_id", "thread", "depth", "turn")
    )
