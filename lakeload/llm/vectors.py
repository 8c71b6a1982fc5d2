"""Near duplicates among embedding vectors, through a pivot-permutation index.

A vector is described by its nearest reference vectors (pivots), nearest first. Inverted lists hold
the vectors that have a pair of pivots among their nearest, so vectors that meet in a list share at
least two pivots. The exact cosine in double precision then decides.

Pivots are vectors of a bounded sample that lie far apart, so a large group of near copies has few of them; every vector is indexed. Equal vectors are one vector in
the index, and a list longer than a block is worked through in pairs of blocks, so no task holds more
than two. Defined results: a vector that is null or zero, or has a null or non-finite component,
links with nothing; so do vectors of different length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.graph import components
from lakeload.llm.tables import stored
from lakeload.tables import read_table

LIKENESS = 0.95
PIVOTS = 128
NEAREST = 7
# Vectors from which pivots are chosen, and the cosine from which one is too close to a pivot to be another.
SAMPLE = 2048
CLOSE = 0.8
# Vectors of a list that one task compares with each other or with another such block.
BLOCK = 2048


def _pivots(vectors: DataFrame) -> np.ndarray:
    """Sampled directions of the most frequent vector length, without those close to an earlier one."""
    rows = vectors.orderBy(F.xxhash64("id", F.lit(3)), "id").limit(SAMPLE).select("embedding").collect()
    sizes = [len(r["embedding"]) for r in rows]
    size = max(set(sizes), key=sizes.count, default=0)
    x = _unit(np.array([r["embedding"] for r in rows if len(r["embedding"]) == size]).reshape(sizes.count(size), size))
    chosen: list[int] = []
    for k in range(len(x)):
        if len(chosen) < PIVOTS and (x[chosen] @ x[k] < CLOSE).all():
            chosen.append(k)
    return x[chosen]


def _unit(x: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay in range.
    x = x / np.abs(x).max(1, keepdims=True) if len(x) else x
    return x / np.linalg.norm(x, axis=1, keepdims=True) if len(x) else x


def _nearest(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    if x.shape[1] != pivots.shape[1]:
        return np.zeros((len(x), 1), np.int64)
    return np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :NEAREST]


def _list_rows(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list[int]] = {}
            for k, size in enumerate(batch.column("embedding").value_lengths().to_pylist()):
                by_size.setdefault(size, []).append(k)
            for size, rows in by_size.items():
                part = batch.take(pa.array(rows))
                x = np.array(part.column("embedding").to_pylist(), np.float64).reshape(-1, size)
                near = np.sort(_nearest(_unit(x), pivots), axis=1)
                pairs = list(combinations(range(near.shape[1]), 2)) or [(0, 0)]
                lists = np.stack([(near[:, i] * PIVOTS + near[:, j]) for i, j in pairs], 1) + (size << 32)
                again = np.repeat(np.arange(len(rows)), len(pairs))
                yield pa.RecordBatch.from_arrays([pa.array(lists.ravel()), part.column("id").take(pa.array(again))], ["list", "id"])
    return run


def _first_shared(near: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The list in which two vectors are compared: that of the two lowest pivots they share."""
    shared = np.zeros((len(near), len(other)), np.int64)
    found = np.zeros((len(near), len(other)), np.int8)
    has, other_has = (np.zeros((len(x), PIVOTS), bool) for x in (near, other))
    np.put_along_axis(has, near, True, 1)
    np.put_along_axis(other_has, other, True, 1)
    for pivot in np.unique(near):
        rows = np.flatnonzero(has[:, pivot])
        columns = np.flatnonzero(other_has[:, pivot])
        if len(columns):
            at = np.ix_(rows, columns)
            shared[at] = np.where(found[at] < 2, shared[at] * PIVOTS + pivot, shared[at])
            found[at] += 1
    return shared


def _link_blocks(pivots: np.ndarray, likeness: float):
    """Compare the two blocks of a task; rows arrive sorted by task."""
    def compare(key: int, task: tuple[int, int], rows: pa.Table) -> pa.RecordBatch | None:
        ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
        block = rows.column("block").to_numpy()
        x = _unit(np.array(rows.column("embedding").to_pylist(), np.float64).reshape(len(ids), -1))
        left, right = np.flatnonzero(block == task[0]), np.flatnonzero(block == task[1])
        linked = x[left] @ x[right].T >= likeness
        if task[0] == task[1]:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return None
        if x.shape[1] == pivots.shape[1]:
            a, b = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
            near = _nearest(x, pivots)
            part = linked[np.ix_(a, b)] & (_first_shared(near[left[a]], near[right[b]]) == key & 0xFFFFFFFF)
            linked[np.ix_(a, b)] = part
        found, toward = linked @ copies[right], linked.T @ copies[left]
        # One link per vector is enough for its group: to the first vector that it links with.
        first = np.where(found > 0, ids[right[linked.argmax(1)]], ids[left])
        out = [(ids[left], found, first)]
        if task[0] != task[1]:
            out.append((ids[right], toward, np.where(toward > 0, ids[left[linked.argmax(0)]], ids[right])))
        cover = _spanning(linked, ids[left], ids[right])
        out.append((cover[0], np.zeros(len(cover[0]), np.int64), cover[1]))
        a, n, b = (np.concatenate(c) for c in zip(*out))
        keep = (n > 0) | (a != b)
        return pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(n[keep].astype(np.int64)), pa.array(b[keep])], ["id", "n", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("list", "i", "j")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(keys)]):
                if stop == start:
                    continue
                key = tuple(keys[start].tolist())
                if key != last and held:
                    if (out := compare(last[0], last[1:], pa.Table.from_batches(held))) is not None:
                        yield out
                    held = []
                last = key
                held.append(batch.slice(start, stop - start))
        if held and (out := compare(last[0], last[1:], pa.Table.from_batches(held))) is not None:
            yield out
    return run


def _spanning(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every vector to the least of its group within the blocks."""
    best_left, best_right = left.copy(), right.copy()
    top = np.iinfo(np.int64).max
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    inner = linked[np.ix_(rows, columns)]
    while len(rows):
        to_right = np.minimum(best_right[columns], np.where(inner, best_left[rows][:, None], top).min(0))
        to_left = np.minimum(best_left[rows], np.where(inner, to_right[None, :], top).min(1))
        if (to_right == best_right[columns]).all() and (to_left == best_left[rows]).all():
            break
        best_right[columns], best_left[rows] = to_right, to_left
    return np.concatenate([left[rows], right[columns]]), np.concatenate([best_left[rows], best_right[columns]])


def near_duplicates(vectors: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """vec_id, n_links (other vectors linked), component_id (least vec_id reachable) and kept.

    ``vectors`` has vec_id and embedding. A vector is kept if it is the first of its component.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda v: v != 0), F.lit(False))
    usable &= F.col("vec_id").isNotNull()
    whole = stored(vectors.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")), "vectors")
    distinct = stored(whole.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    pivots = _pivots(distinct)
    lists = stored(distinct.mapInArrow(_list_rows(pivots), "list long, id long").distinct(), "pivot-lists")
    sizes = lists.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    blocks = (lists.join(sizes, "list")
              .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("list", "id", "block", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j")))
    found = stored(
        blocks.join(distinct, "id").select("list", "i", "j", "block", "id", "copies", "embedding")
        .repartition("list", "i", "j").sortWithinPartitions("list", "i", "j", "id")
        .mapInArrow(_link_blocks(pivots, likeness), "id long, n long, other long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    of = (whole.join(distinct, "embedding").select("vec_id", "id", "copies")
          .join(links, "id", "left").join(groups, "id", "left")
          .select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                  F.coalesce("component", "id").alias("component_id")))
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return of.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
