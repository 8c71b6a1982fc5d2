"""Quality rules for texts, applied as a short-circuit cascade.

Every rule can reject a document on its own, so their order does not change the verdict, only the
work. A sample tells how long each rule takes and how many documents it rejects; the rules then run
in order of rejections per second, and the first rejection ends a document's cascade.

Defined results: a null or empty text has no words and fails the base rules; repeated rows are
judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.tables import read_table

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Documents on which costs and selectivities are estimated, on average.
SAMPLE_ROWS = 1000

_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(WINDOW)], np.uint64)


class Measures:
    """Measures of one text, each taken when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of eight words that the text has more than once."""
        n = len(self.words)
        if n <= WINDOW:
            return 0
        hashes = np.fromiter(map(hash, self.words), np.int64, n).view(np.uint64)
        windows = sum(hashes[k:n - WINDOW + 1 + k] * _FACTORS[k] for k in range(WINDOW))
        order = np.sort(windows)
        twice = order[1:][order[1:] == order[:-1]]
        if not len(twice):
            return 0
        edges = np.zeros(n + 1, np.int64)
        at = np.flatnonzero(np.isin(windows, twice))
        edges[at] += 1
        edges[at + WINDOW] -= 1
        return int((np.cumsum(edges) > 0).sum())

    @cached_property
    def n_alphabetic(self) -> int:
        """Words with a letter."""
        return sum(map(_has_letter, self.text.split()))


def _has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


# Name and test of each rule; a rule rejects the documents for which its test is true.
RULES: dict[str, Callable[[Measures], bool]] = {
    "symbols": lambda m: 10 * m.n_symbols > len(m.words),
    "word_length": lambda m: not 2 * len(m.words) <= m.word_chars <= 15 * len(m.words),
    "repeated_lines": lambda m: 2 * m.n_dup_lines > len(m.lines),
    "few_alphabetic_words": lambda m: 2 * m.n_alphabetic < len(m.words),
}


def _base_failed(m: Measures) -> bool:
    return len(m.words) < MIN_WORDS or 100 * m.n_repeat_words > MAX_REPEATED_PERCENT * len(m.words)


def _trial(rules: dict[str, Callable[[Measures], bool]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected, n = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                n += 1
                for name, rejects in rules.items():
                    fresh = Measures(text)
                    began = time.perf_counter()
                    rejected[name] += bool(rejects(fresh))
                    seconds[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({
            "rule": list(rules), "seconds": [seconds[r] for r in rules], "rejected": [rejected[r] for r in rules],
            "rows": pa.array([n] * len(rules), pa.int64())})
    return run


def cascade_order(docs: DataFrame, rules=RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample, most first."""
    rows = docs.count()
    sample = docs.select("text").sample(min(1.0, sample_rows / max(rows, 1)), seed=1)
    found = (sample.mapInArrow(_trial(rules), "rule string, seconds double, rejected long, rows long")
             .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    worth = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in found}
    return sorted(rules, key=lambda name: (-worth.get(name, 0.0), name))


def _judge(order: list[str], rules: dict[str, Callable[[Measures], bool]]):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rejected_by", "kept")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                m = Measures(text)
                failed = _base_failed(m)
                by = "base" if failed else next((name for name in order if rules[name](m)), None)
                rows.append((len(m.words), m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, failed, by, by is None))
            columns = list(zip(*rows)) or [[]] * len(names)
            types = [pa.int64()] * 5 + [pa.bool_(), pa.string(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], ["doc_id", *names])
    return run


def judge(docs: DataFrame, rules: dict[str, Callable[[Measures], bool]] = RULES,
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures and verdict of each document: base rules first, then the cascade up to a rejection."""
    order = cascade_order(docs, rules, sample_rows)
    return docs.select("doc_id", "text").mapInArrow(
        _judge(order, rules),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, rejected_by string, kept boolean")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(read_table(spark, tables_dir, "documents"))
