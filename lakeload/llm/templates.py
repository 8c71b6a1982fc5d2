"""Drop lines that recur across documents, by a tree of line templates.

The tree has a fixed depth: a line goes to the leaf for its number of words and its leading words,
where words with digits count as variable. A leaf's lines are split into groups of similar lines. A
position keeps its word if the whole group has it there, and becomes a variable field otherwise. These
fixed words are the group's template, so a notice with another name, date or number in it has the same
template. A line has every template whose fixed words it has, and its own wording as another one.
Templates found in several documents are dropped wherever they occur. Near copies of a document count
as one document, however many there are: lines that recur only because whole documents are copies of
each other stay, as dropping them would empty all copies.

Lines too short for a template are dropped where they recur word for word.

Defined results: a null text stays null; an empty text and empty lines stay as they are; a line that
one document repeats does not recur on that account; repeated rows with one doc_id are one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeload.llm import jaccard
from lakeload.llm.chunks import returning_memory
from lakeload.llm.tables import BROADCAST_KEYS, keys, stored
from lakeload.tables import read_table

LEADING_WORDS = 3
MIN_DOCUMENTS = 3
# Fixed words that a template needs, as a number and as a share of the line.
MIN_FIXED = 4
MIN_FIXED_SHARE = 0.6
# Documents are copies if they share this percentage of their sequences of so many words.
COPY_WORDS = 5
COPY_PERCENT = 80

# Documents whose lines make an output batch.
ROWS = 500

_VARIABLE = b"<*>"
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")


def _fixed_words(size: int) -> int:
    """Fixed words that a template of so many words needs."""
    return max(MIN_FIXED, math.ceil(MIN_FIXED_SHARE * size))


def _signed(data: bytes) -> int:
    """The checksum that Spark's ``xxhash64`` gives a text."""
    value = xxh64_intdigest(data, 42)
    return value - (1 << 64) if value >> 63 else value


def _line_rows(with_words: bool):
    """Rows of each document's distinct lines: checksum, wording, leaf and words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
                out = []
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                    for line in dict.fromkeys((text or b"").split(b"\n")):
                        words = line.split()
                        if not words:
                            continue
                        general, zeros = words, line.translate(_DIGITS_AS_ZERO)
                        if b"0" in zeros:
                            general = [_VARIABLE if b"0" in zero else word for word, zero in zip(words, zeros.split())]
                        leaf = None
                        if len(words) - general.count(_VARIABLE) >= _fixed_words(len(words)):
                            words = general
                            leaf = _signed(b"%d " % len(words) + b" ".join(words[:LEADING_WORDS]))
                        elif with_words:
                            continue
                        wording = b" ".join(words)
                        out.append((doc_id, _signed(line), _signed(wording), leaf, wording if with_words else None))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.binary()])],
                        ["doc_id", "line", "wording", "leaf", "words"])
    return returning_memory(run)


def _lines(docs: DataFrame, with_words: bool = False) -> DataFrame:
    """doc_id, checksum, wording, leaf and, if asked for, words of each document's distinct lines.

    The wording is a checksum of the words, without those that have digits. Where these are too many
    for a template, or the line is short, it covers all words and the line has no leaf. Lines without
    words have no row.
    """
    return (docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(_line_rows(with_words), "doc_id long, line long, wording long, leaf long, words binary"))


def similar_groups(lines: list[list[bytes]]) -> Iterator[np.ndarray]:
    """For each template of several of a leaf's lines, the places of all lines that have it.

    A line joins the group that shares most fixed words with it, if these are enough for a template.
    """
    numbers: dict[bytes, int] = {_VARIABLE: 0}
    rows = np.array([[numbers.setdefault(w, len(numbers)) for w in words] for words in lines], np.int32)
    needed = _fixed_words(rows.shape[1])
    # Variable fields are -1, which no line has.
    fixed = np.empty_like(rows)
    sizes = np.zeros(len(rows), np.int64)
    n = 0
    for row in rows:
        shared = (fixed[:n] == row).sum(1)
        best = int(shared.argmax()) if n else 0
        if n and shared[best] >= needed:
            fixed[best][fixed[best] != row] = -1
        else:
            best, n = n, n + 1
            fixed[best] = np.where(row == 0, -1, row)
        sizes[best] += 1
    for template in fixed[:n][sizes[:n] > 1]:
        at = template >= 0
        yield np.flatnonzero((rows[:, at] == template[at]).all(1))


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """wording and template of the lines that are similar to others; rows arrive sorted by leaf."""
    def found(leaf: int, held: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        if len(held) > 1:
            wordings = np.array([w for w, _ in held], np.int64)
            for k, places in enumerate(similar_groups([words.split(b" ") for _, words in held])):
                template = np.full(len(places), _signed(b"%d %d" % (leaf, k)), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(wordings[places]), pa.array(template)], ["wording", "template"])

    last, held = None, []
    for batch in batches:
        for leaf, wording, words in zip(*(batch.column(c).to_pylist() for c in ("leaf", "wording", "words"))):
            if leaf != last:
                yield from found(last, held)
                last, held = leaf, []
            held.append((wording, words))
    yield from found(last, held)


def _recurring(docs: DataFrame, lines: DataFrame, named: DataFrame, min_documents: int) -> DataFrame:
    """The templates in ``named`` (wording, template) that ``min_documents`` documents have, copies counted once.

    Only documents with a template that recurs at all are compared with each other.
    """
    having = stored(lines.join(keys(named), "wording").select("template", "doc_id").distinct(), "template-documents")
    often = stored(having.groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
                   .select("template"), "frequent-templates")
    having = stored(having.join(keys(often), "template"), "template-documents")
    holders = stored(having.select("doc_id").distinct(), "template-holders")
    copies = (jaccard.near_duplicates(docs.join(keys(holders), "doc_id", "left_semi"), COPY_WORDS, COPY_PERCENT)
              .groupBy("doc_id").agg(F.min("component_id").alias("original")))
    return (having.join(copies, "doc_id").select("template", "original").distinct()
            .groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("template"))


def recurring_wordings(docs: DataFrame, lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Wordings of the lines with a template that recurs in ``min_documents`` documents or more."""
    leaves = stored(lines.where("leaf is not null").groupBy("leaf").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= min_documents).select("leaf"), "leaves")
    busy = (_lines(docs, with_words=True).join(keys(leaves), "leaf").groupBy("leaf", "wording")
            .agg(F.count("*").alias("n"), F.first("words").alias("words")))
    similar = (busy.repartition("leaf").sortWithinPartitions("leaf", F.desc("n"), "wording")
               .select("leaf", "wording", "words").mapInArrow(_templates, "wording long, template long"))
    literal = (lines.groupBy("wording").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
               .select("wording", F.col("wording").alias("template")))
    named = stored(similar.union(literal), "line-templates")
    return named.join(_recurring(docs, lines, named, min_documents), "template").select("wording").distinct()


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """row (the document as it was), text without its recurring lines, n_lines and n_dropped."""
    lines = stored(_lines(docs).drop("words"), "lines")
    found = stored(recurring_wordings(docs, lines, min_documents), "recurring-lines")
    pairs = stored(lines.join(keys(found), "wording").select("doc_id", "line"), "line-hits")
    hits = pairs.groupBy("doc_id").agg(F.collect_set("line").alias("drop"))
    if pairs.count() <= BROADCAST_KEYS:
        hits = F.broadcast(hits)
    cut = F.split("row.text", "\n")
    kept = F.filter(cut, lambda line: ~F.array_contains("drop", F.xxhash64(line)))
    return (docs.select(F.struct(*docs.columns).alias("row")).join(hits, F.col("row.doc_id") == hits["doc_id"], "left")
            .withColumn("kept", F.when(F.col("drop").isNull(), cut).otherwise(kept))
            .select("row", F.array_join("kept", "\n").alias("text"), F.coalesce(F.size(cut), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size(cut) - F.size("kept"), F.lit(0)).alias("n_dropped")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return (drop_recurring_lines(read_table(spark, tables_dir, "documents"))
            .select("row.doc_id", "text", "n_lines", "n_dropped"))
