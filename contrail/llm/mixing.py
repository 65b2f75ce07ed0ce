"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words: the sources share the mix by weight, and no source
gives more than ``most_copies`` times what it holds. A source's documents then all expect
target / size copies. The expected copies are summed up along the source, one random offset is
added, and a document is emitted once per whole number that its stretch of the sum crosses. The
sum runs from short to long documents, so the words taken stay within about one document of
the target.

No source is sorted in one task: documents are ranked inside blocks of a source (one length
class and one hash slot each), and the blocks' starting points come from block counts.

Defined results: a NULL text is empty (size 0); documents without words are never taken; rows
with a NULL source form one source, weighted last; equal rows are drawn independently; an empty
table gives an empty mix. The same input and seed give the same copies on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.frames import quoted
from contrail.session import cut_lineage
from contrail.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2.0
BLOCK_ROWS = 1_000_000
_BLOCK = ["source_missing", "source_name", "length_class", "slot"]


def word_count(text: str) -> Column:
    """Words of a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """Target words of each source (one row each: source_missing, source_name, source_size).

    Sources in code-point order, NULL last, take the weights in turn. Together they get ``share``
    times all words. A source whose part would exceed ``most_copies`` times its size stops there,
    and the others share the excess by weight. With sources sorted by limit / weight, those
    that stop come first: each one at which the words left per weight left still reach its limit.
    """
    by_name = Window.orderBy("source_missing", "source_name")
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "source_missing", "source_name")
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    left = F.col("budget") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    open_words = F.col("budget") - F.coalesce(F.sum(F.when(F.col("stopped"), F.col("limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("stopped"), F.col("weight"))).over(everything)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("stopped", left * F.col("weight") >= F.col("limit") * weight_left)
        .withColumn("shared", F.col("weight") * open_words / open_weight)
        .withColumn("target", F.when(F.col("stopped"), F.col("limit")).otherwise(F.least("shared", "limit")))
        .select("source_missing", "source_name", "source_size", "target")
    )


def draw_copies(
    documents: DataFrame,
    keep: Sequence[str] | None = None,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_copies: float = MOST_COPIES,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: document (a struct of the ``keep`` columns, by default all), size, source_size, target, copies."""
    slots = max(1, documents.count() // BLOCK_ROWS)
    rows = documents.select(
        F.struct(*[quoted(c) for c in (documents.columns if keep is None else keep)]).alias("document"),
        F.col("doc_id").alias("id"),
        word_count("text").alias("size"),
        F.col("source").isNull().alias("source_missing"),
        F.coalesce("source", F.lit("")).alias("source_name"),
    )
    # Keys that cannot be NULL spare the join below a filter, which would count the words again.
    rows = rows.withColumn("length_class", F.coalesce(F.floor(F.log2(F.col("size") + 1) * 8), F.lit(0))).withColumn(
        "slot", F.coalesce(F.pmod(F.xxhash64("id", "size"), F.lit(slots)), F.lit(0))
    )
    counts = cut_lineage(rows.groupBy(*_BLOCK).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words")))
    sizes = counts.groupBy("source_missing", "source_name").agg(F.sum("words").alias("source_size"))
    along = Window.partitionBy("source_missing", "source_name").orderBy("length_class", "slot")
    # The offset and the ranks stay exact in a double: 20 bits after the point, up to 32 before it.
    offset = F.pmod(F.xxhash64("source_missing", "source_name", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    places = (
        counts.withColumn("before", F.sum("rows").over(along) - F.col("rows"))
        .join(source_targets(sizes, weights, share, most_copies), ["source_missing", "source_name"])
        .withColumn("expected", F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0)))
        .withColumn("offset", offset)
        .drop("rows", "words")
    )
    rank = F.row_number().over(Window.partitionBy(*_BLOCK).orderBy("size", "id"))
    end = F.col("before") + F.col("rank")
    crossed = F.floor(end * F.col("expected") + F.col("offset")) - F.floor((end - 1) * F.col("expected") + F.col("offset"))
    return (
        rows.withColumn("rank", rank)
        .join(places, _BLOCK)
        .select("document", "size", "source_size", "target", F.when(F.col("size") > 0, crossed).otherwise(0).alias("copies"))
    )


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every taken document once per copy, with the columns of ``documents``."""
    drawn = draw_copies(documents, **options)
    copies = drawn.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return copies.select("document.*")


def source_mix_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document: doc_id, size, source_size, target, taken."""
    drawn = draw_copies(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return drawn.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
