"""Compress vectors to short codes: each part of a vector becomes the index of the nearest codebook entry.

The nearest entry is found by slicing and intersecting. In every dimension of a part the entries are
sorted, and a mask for each place in that order says which entries come before it. The entries next to
the part in each order are tried first, and the least of their distances is the initial radius: no nearer
entry lies further away than that in any dimension. The radius therefore cuts a range out of each order,
two masks give the range's entries, and the intersection over the dimensions leaves the candidates, whose
exact distances decide.

All arithmetic is on integers, so codes do not depend on how rows are spread over tasks. Each round reads
the stored vectors once and returns one sum per codebook component.

Defined results: a vector has no row if it is null, holds a null or non-finite component or one beyond
32,768 in size, or if its length differs from that of the first vector (least vec_id) or is not a
multiple of the number of parts. Repeated rows are vectors of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.tables import stored
from lakeload.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Larger components could overflow the squares.
LARGEST = 32_768
# Vectors coded at once.
ROWS = 8192


class Codebook:
    """The entries of one part, with their order and masks in every dimension."""

    def __init__(self, entries: np.ndarray):
        if len(entries) > 64:
            raise ValueError("a mask holds at most 64 entries")
        self.entries = entries
        self._order = np.argsort(entries, axis=0, kind="stable")
        self._sorted = np.take_along_axis(entries, self._order, 0)
        bits = np.uint64(1) << self._order.astype(np.uint64)
        self._before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, 0)])

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """A mask for each part: the entries that may be nearest to it."""
        near = np.full(len(parts), np.iinfo(np.int64).max)
        for values, order, own in zip(self._sorted.T, self._order.T, parts.T):
            guess = order[np.searchsorted(values, own).clip(max=len(order) - 1)]
            near = np.minimum(near, ((parts - self.entries[guess]) ** 2).sum(1))
        radius = np.sqrt(near).astype(np.int64) + 1
        mask = np.full(len(parts), ~np.uint64(0))
        for d, (values, before) in enumerate(zip(self._sorted.T, self._before.T)):
            low = np.searchsorted(values, parts[:, d] - radius, "left")
            high = np.searchsorted(values, parts[:, d] + radius, "right")
            mask &= before[high] ^ before[low]
        return mask

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first among equals, and its squared distance."""
        mask = self.candidates(parts)
        best, error = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for k, entry in enumerate(self.entries):
            rows = np.flatnonzero(mask >> np.uint64(k) & np.uint64(1))
            distance = ((parts[rows] - entry) ** 2).sum(1)
            nearer = distance < error[rows]
            best[rows[nearer]], error[rows[nearer]] = k, distance[nearer]
        return best, error


def _parts(batches: Iterator[pa.RecordBatch], n_parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with their vectors as integers [vector, part, place]."""
    for batch in batches:
        for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
            x = part.column("vector").flatten().to_numpy().reshape(part.num_rows, n_parts, -1)
            yield part, x


def _sums(codebooks: np.ndarray):
    """Per codebook component the sum over the parts that it is nearest to, then the numbers of these parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for _, x in _parts(batches, len(books)):
            for p, book in enumerate(books):
                best, _ = book.nearest(x[:, p])
                np.add.at(sums[p], best, x[:, p])
                counts[p] += np.bincount(best, minlength=len(book.entries))
        values = np.append(sums.ravel(), counts.ravel())
        used = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(values[used])], ["place", "total"])
    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        for batch, x in _parts(batches, len(books)):
            found = [book.nearest(x[:, p]) for p, book in enumerate(books)]
            codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array(sum(error for _, error in found))], ["vec_id", "label", "code", "error"])
    return run


def integer_vectors(vectors: DataFrame, parts: int, scale: int = SCALE) -> DataFrame:
    """vec_id, label and vector (whole multiples of 1/``scale``, rounded down) of the usable vectors."""
    value = F.col("embedding")
    bad = F.exists(value, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) > LARGEST))
    usable = vectors.where(F.coalesce(~bad & (F.size(value) > 0), F.lit(False)))
    size = usable.agg(F.min(F.struct("vec_id", F.size(value).alias("size"))).alias("first")).first()["first"]
    fits = F.size(value) == (size["size"] if size is not None and size["size"] % parts == 0 else -1)
    return usable.where(fits).select("vec_id", "label", F.transform(
        value, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector"))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks [part, entry, place] after so many rounds over all integer ``vectors``.

    They start as the vectors with the least ids. A round moves each entry to the mean of the parts that
    it is nearest to, rounded down; an entry without parts stays.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    width = len(first[0]["vector"]) // parts if first else 0
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        totals = vectors.select("vector").mapInArrow(_sums(books), "place long, total long").groupBy("place").agg(F.sum("total"))
        values = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
        for place, total in totals.collect():
            values[place] = total
        sums, counts = values[:books.size].reshape(books.shape), values[books.size:].reshape(books.shape[:2])
        books = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
    return books


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, code (a byte a part) and error (squared distance) of each usable vector, and the codebooks.

    ``vectors`` has vec_id, embedding and label.
    """
    whole = stored(integer_vectors(vectors, parts, scale), "integer-vectors")
    books = fit_codebooks(whole, parts, entries, rounds)
    schema = f"vec_id {dict(vectors.dtypes)['vec_id']}, label {dict(vectors.dtypes)['label']}, code binary, error long"
    return whole.mapInArrow(_codes(books), schema), books


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, how far it is off, and a checksum of the codebooks."""
    codes, books = compress(read_table(spark, tables_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(checksum).alias("codebooks_sha256")))
