"""Exact Jaccard self-join of documents' word shingles, and the groups that its links form.

Two documents link when the Jaccard similarity of their sets of shingles reaches a percentage. The caller
gives the percentage and the number of words in a shingle.

1. Equal sets are one set from here on.
2. All shingles get one order, rare ones first. Linked sets share a shingle near the start of that
   order, so an inverted index of the first shingles finds them all. The frequencies come from a
   table of counters of fixed size, filled from all documents; where counters are shared, only the
   order changes, not the result.
3. Index lists are read by position: a shingle at position i of a set of n leaves at most n - i
   shared ones, which rules out most pairs before any set is fetched.
4. Each list's set with the fewest rare shingles is compared with the list's other sets. Their
   answers then follow from its answers: sets that both link to it are in one group and need no
   comparison, and sets whose distances to it differ by more than a link allows cannot link. Only the
   pairs that this leaves open are compared too.

Defined results: a null or wordless text has an empty set, which links with nothing; a text of fewer
words than a shingle has its whole word sequence as its only shingle; repeated rows link. A row without
a doc_id is in the group of an equal set, and else in none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.chunks import returning_memory
from lakeload.llm.graph import components
from lakeload.llm.tables import keys, stored
from lakeload.llm.words import word_hashes
from lakeload.tables import read_table

# Words a shingle and least percentage of the groups that ``shingle_groups`` gives.
SHINGLE = 4
PERCENT = 85
COUNTER_BITS = 21
_COUNTER_BLOCKS = 16
# Sets compared with one set in one task.
PER_TASK = 1000

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def shingles(text: bytes | None, shingle: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles of so many words, letters A-Z in lower case."""
    hashes = word_hashes(text.lower().split()) if text else np.empty(0, np.uint64)
    if not len(hashes):
        return hashes
    width = min(shingle, len(hashes))
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:len(hashes) - width + 1 + k]) * _MIX[k % len(_MIX)]
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _summaries(shingle: int):
    """Per document its set's size and fingerprint; then, once a task, its counters in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "print_a", "print_b", "block", "counts"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                own = shingles(text, shingle)
                np.add.at(counts, _counter(own), np.uint32(1))
                rows.append((len(own), int((own * _MIX[0]).sum().view(np.int64)) if len(own) else 0,
                             int(((own ^ (own >> np.uint64(31))) * _MIX[1]).sum().view(np.int64)) if len(own) else 0))
            n, a, b = zip(*rows) if rows else ((), (), ())
            none = [None] * len(rows)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((batch.column(0), n, a, b, none, none), types)], names)
        blocks = [part.tobytes() for part in np.split(counts, _COUNTER_BLOCKS)]
        none = [None] * _COUNTER_BLOCKS
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip((none, none, none, none, range(_COUNTER_BLOCKS), blocks), types)], names)
    return returning_memory(run)


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.uint64)
            sums[block] = sums[block] + part if block in sums else part
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                      pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["block", "counts"])


def _ranks(summaries: DataFrame) -> np.ndarray:
    """A rank from 0 to 255 per counter, the higher the more its shingles occur."""
    blocks = (summaries.where("block is not null").select("block", "counts").repartition("block")
              .mapInArrow(_add_blocks, "block int, counts binary").collect())
    counts = np.concatenate([np.frombuffer(r["counts"], np.uint64) for r in sorted(blocks, key=lambda r: r["block"])]
                            or [np.zeros(1 << COUNTER_BITS, np.uint64)])
    return np.minimum(8 * np.log2(counts.astype(np.float64) + 1), 255).astype(np.uint8)


def _index_rows(ranks, shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ranks.value
        for batch in batches:
            tokens, sizes, places, docs = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = shingles(text, shingle)
                n = len(own)
                first = n - -(-percent * n // 100) + 1
                if not n:
                    continue
                # The hashes are sorted, so a stable sort by rank orders by rank and hash.
                tokens.append(own[np.argsort(table[_counter(own)], kind="stable")[:first]])
                sizes.append(np.full(first, n, np.int32))
                places.append(np.arange(first, dtype=np.int32))
                docs.append(np.full(first, doc_id, np.int64))
            if docs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)), *(pa.array(np.concatenate(x)) for x in (sizes, places, docs))],
                    ["token", "n", "place", "doc"])
    return returning_memory(run)


def _with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each list's rows, sorted by place, the list's first row; the first row itself goes."""
    last, held = None, None
    for batch in batches:
        token, n, place, doc = (batch.column(k).to_numpy() for k in range(4))
        if not len(token):
            continue
        first = np.append(token[0] != last, token[1:] != token[:-1])
        at = np.maximum.accumulate(np.where(first, np.arange(len(token)), -1))
        pivot = np.stack([doc, n, place])[:, np.maximum(at, 0)].astype(np.int64)
        if held is not None:
            pivot[:, at < 0] = held[:, None]
        last, held = token[-1], pivot[:, -1].copy()
        keep = ~first
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[keep]) for x in (token, n, place, doc, pivot[0], pivot[1].astype(np.int32), pivot[2].astype(np.int32))],
            ["token", "n", "place", "doc", "pivot", "pivot_n", "pivot_place"])


def _possible(n: str, place: str, other_n: str, other_place: str, percent: int):
    """Whether two sets that share a shingle at these places can overlap enough to link."""
    return F.expr(f"""100 * least({n}, {other_n}) >= {percent} * greatest({n}, {other_n})
        and {100 + percent} * (1 + least({n} - {place} - 1, {other_n} - {other_place} - 1))
            >= {percent} * ({n} + {other_n})""")


def _compare(shingle: int):
    """Overlaps of each set with the one before it that has no ``b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = None
        for batch in batches:
            out = []
            for a, b, text in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "text"))):
                if b is None:
                    centre = shingles(text, shingle)
                    continue
                own = shingles(text, shingle)
                shared = int(np.isin(own, centre, assume_unique=True).sum())
                out.append((a, b, shared, len(own) + len(centre) - shared))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["a", "b", "shared", "either"])
    return run


def _compared(pairs: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """a, b, shared and either (sizes of intersection and union) of each pair of documents.

    Each ``b`` travels to its ``a``; a set with many partners is copied to several tasks.
    """
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired")
    texts = stored(texts.join(keys(ids), "doc_id", "left_semi"), "paired-texts")
    tasks = pairs.groupBy("a").agg(F.ceil(F.count("*") / PER_TASK).cast("int").alias("tasks"))
    members = (pairs.join(tasks, "a").withColumn("task", F.pmod(F.xxhash64("b"), "tasks").cast("int"))
               .join(texts.withColumnRenamed("doc_id", "b"), "b").select("a", "task", "b", "text"))
    centres = (tasks.join(texts.withColumnRenamed("doc_id", "a"), "a")
               .select("a", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"),
                       F.lit(None).cast("long").alias("b"), "text"))
    return stored(members.unionByName(centres).repartition("a", "task")
                  .sortWithinPartitions("a", "task", F.col("b").asc_nulls_first())
                  .mapInArrow(_compare(shingle), "a long, b long, shared long, either long"), "compared")


def _open_pairs(lists: DataFrame, compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of a list that the comparisons with its first set leave open."""
    pivots = compared.select(F.explode(F.array(
        F.struct(F.col("b").alias("doc"), F.col("a").alias("pivot"), F.col("shared"), F.col("either")),
        F.struct(F.col("a").alias("doc"), F.col("a").alias("pivot"), F.col("either").alias("shared"), F.col("either")))).alias("x")).select("x.*")
    nearest = pivots.groupBy("doc").agg(F.max(F.struct(
        (F.col("shared") / F.col("either")).alias("likeness"), "pivot")).alias("near"))
    rows = stored(
        lists.select("token", "n", "place", "doc").join(nearest, "doc", "left")
        .join(groups.select(F.col("id").alias("doc"), "component"), "doc", "left")
        .select("token", "n", "place", "doc", F.coalesce("component", "doc").alias("component"),
                "near.pivot", F.col("near.likeness").alias("likeness")), "lists")
    # Most of a long list is one group; only the other sets need partners.
    main = (rows.groupBy("token", "component").count().groupBy("token")
            .agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("kinds"))
            .where("kinds > 1").select("token", F.col("main.component").alias("main")))
    few = (rows.join(main, "token").where("component <> main")
           .select("token", "main", *[F.col(c).alias(f"x_{c}") for c in ("n", "place", "doc", "component", "pivot", "likeness")]))
    slack = 1 - percent / 100 + 1e-9
    return (few.join(rows, "token")
            .where("component <> x_component and (component = main or x_doc < doc)")
            .where(_possible("n", "place", "x_n", "x_place", percent))
            .where(F.coalesce((F.col("pivot") != F.col("x_pivot")) | (F.abs(F.col("likeness") - F.col("x_likeness")) <= slack), F.lit(True)))
            .select(F.col("x_doc").alias("a"), F.col("doc").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id (least doc_id reachable by links) of each document.

    Documents link from a similarity of ``percent`` of their sets of ``shingle``-word sequences.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    summaries = stored(texts.mapInArrow(
        _summaries(shingle), "doc_id long, n long, print_a long, print_b long, block int, counts binary"), "shingle-sets")
    sets = summaries.where("block is null").select("doc_id", "n", "print_a", "print_b")
    firsts = stored(sets.where("n > 0").groupBy("n", "print_a", "print_b").agg(F.min("doc_id").alias("first")), "distinct-sets")
    sets = stored(sets.join(firsts, ["n", "print_a", "print_b"], "left").select("doc_id", "n", "first"), "same-sets")
    copies = sets.where("doc_id <> first").select("doc_id")
    ranks = spark.sparkContext.broadcast(_ranks(summaries))
    index = (texts.where("doc_id is not null").join(keys(copies), "doc_id", "left_anti")
             .mapInArrow(_index_rows(ranks, shingle, percent), "token long, n int, place int, doc long"))
    lists = stored(index.repartition("token").sortWithinPartitions("token", "place", "n", "doc").mapInArrow(
        _with_pivots, "token long, n int, place int, doc long, pivot long, pivot_n int, pivot_place int"), "index")
    pairs = (lists.where(_possible("n", "place", "pivot_n", "pivot_place", percent)).where("doc <> pivot")
             .select(F.col("pivot").alias("a"), F.col("doc").alias("b")).distinct())
    compared = _compared(stored(pairs, "pairs"), texts, shingle)
    linked = F.expr(f"100 * shared >= {percent} * either")
    links = compared.where(linked).select("a", "b")
    left = stored(_open_pairs(lists, compared, components(links), percent), "pairs")
    links = links.union(_compared(left, texts, shingle).where(linked).select("a", "b"))
    groups = components(links)
    return (sets.join(groups.select(F.col("id").alias("first"), "component"), "first", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id")))


def first_of_each_group(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller doc_id in their group."""
    others = near_duplicates(docs, shingle, percent).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(keys(stored(others, "near-copies")), "doc_id", "left_anti").select(*docs.columns)


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE, PERCENT)
