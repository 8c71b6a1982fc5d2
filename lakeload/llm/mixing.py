"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a random order. A document's virtual finish time is its
source's running word count divided by the source's weight. Taking documents in order of virtual
finish time gives each source words in proportion to its weight, and a source that has run out
leaves its share to the others. The mix ends where the total budget is used up.

Defined results: a null text has size 0; a null source is a source of its own, ordered last; an
empty table gives an empty mix; repeated rows are separate documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeload.llm.running import running_total
from lakeload.llm.tables import stored
from lakeload.llm.words import word_count
from lakeload.tables import read_table

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_COPIES = 2
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   budget_share: float = BUDGET_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: rank, weight, source_size, budget and target.

    Sources are ranked by code point, null last, and take the weights in turn. At virtual time t a
    source has had ``min(weight * t, max_copies * source_size)`` words; the target is that amount
    at the time when all sources together reach the budget.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everywhere = Window.partitionBy()
    by_end = Window.orderBy("_end", "source_rank")
    return (
        totals
        .withColumn("source_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           ((F.col("source_rank") - 1) % len(weights) + 1).cast("int")))
        .withColumn("budget", F.sum("source_size").over(everywhere) * F.lit(budget_share))
        .withColumn("_most", F.col("source_size") * max_copies)
        .withColumn("_end", F.col("_most") / F.col("weight"))
        # Until a source ends, the budget left by those that ended before it is shared by weight.
        .withColumn("_ended", F.sum("_most").over(by_end) - F.col("_most"))
        .withColumn("_weights", F.sum("weight").over(everywhere)
                    - F.sum("weight").over(by_end) + F.col("weight"))
        .withColumn("_time", (F.col("budget") - F.col("_ended")) / F.col("_weights"))
        .withColumn("_stop", F.min(F.when(F.col("_time") <= F.col("_end"), F.struct("_end", "source_rank", "_time")))
                    .over(everywhere)["_time"])
        .withColumn("target", F.least(F.col("weight") * F.coalesce("_stop", "_end"), F.col("_most").cast("double")))
        .select("source", "source_rank", "weight", "source_size", "budget", "target")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
        max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """Every copy of every document that the mix could take, in its place in the mix.

    ``docs`` has doc_id, text and source. Returns doc_id, copy (0 for the first pass over the
    source), size, source_size, target, virtual_finish, mixed_words (words of the mix up to and
    including this copy) and taken (whether the budget reaches it).
    """
    sizes = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                    F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("shuffle_key")), "sizes")
    sources = stored(source_targets(sizes, weights, budget_share, max_copies), "sources")
    ranked = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
              .drop("source"))
    queued = running_total(ranked, ["source_rank"], ["shuffle_key", "doc_id"], "size", "queued")
    copies = (
        queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_copies - 1))))
        .withColumn("virtual_finish", (F.col("copy") * F.col("source_size") + F.col("queued")) / F.col("weight"))
    )
    placed = running_total(copies, [], ["virtual_finish", "source_rank", "copy", "shuffle_key", "doc_id"],
                           "size", "mixed_words")
    return placed.select("doc_id", "copy", "size", "source_size", "target", "virtual_finish", "mixed_words",
                         (F.col("mixed_words") <= F.col("budget")).alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, whole rows, repeated as often as the mix takes them."""
    copies = (mix(docs, **settings).where("taken")
              .groupBy("doc_id").agg(F.countDistinct("copy").cast("int").alias("copies")))
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(copies, F.col("row.doc_id").eqNullSafe(copies["doc_id"]))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, beside its source's size and target."""
    return (mix(read_table(spark, tables_dir, "documents"))
            .groupBy("doc_id")
            .agg(F.sum(F.when(F.col("copy") == 0, F.col("size")).otherwise(0)).alias("size"), F.first("source_size").alias("source_size"),
                 F.first("target").alias("target"),
                 F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken")))
