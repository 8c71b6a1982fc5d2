"""Score texts for toxicity by weak supervision.

1. Word stems that labelled texts use mostly when they are toxic become voters, next to patterns for
   insults in the second person. A voter fires or stays silent on a text.
2. A generative label model explains the votes by a hidden class. It estimates, without the labels,
   how often each voter fires in either class, and discounts voters that fire together beyond what
   the class explains.
3. A linear classifier over all candidate stems is trained on the posterior labels, and scores every
   text by the distinct stems in all of it.

The three steps fit on at most ``SAMPLE_ROWS`` labelled texts. Defined results: a null or empty text
gets the score of a text without any stem; without labelled toxic texts every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.tables import read_table

SAMPLE_ROWS = 20_000
FEATURES = 500
VOTERS = 64
# A stem must occur in this share of the toxic texts, and in five at least, to count as vocabulary:
# it keeps out words that only one much-copied text uses.
MIN_SHARE = 0.02
MIN_TEXTS = 5
# A voter's stem is this many times as frequent among toxic texts as among the others.
MIN_LIFT = 20.0
FOLDS = 5

_STEM_LENGTHS = range(4, 8)
_EDGES = ".,;:!?\"'()[]"
# Insults aimed at the reader, in English, German, French and Spanish.
PATTERNS = {
    "you are": re.compile(r"\byou(?:'re| are)(?: such)?(?: an?| so)? (?:idiot|moron|loser|stupid|dumb|pathetic|worthless)"),
    "shut up": re.compile(r"\b(?:shut up|halt die klappe|ferme ta gueule|cállate)\b"),
    "hate you": re.compile(r"\b(?:i hate you|ich hasse dich|je te déteste|te odio)\b"),
}


def _stems(word: str) -> tuple[str, ...]:
    """The word's beginnings of four to seven letters and the whole word."""
    word = word.strip(_EDGES)
    if len(word) < _STEM_LENGTHS[0]:
        return ()
    return (*(word[:k] for k in _STEM_LENGTHS if k <= len(word)), word + "$")


def features(text: str | None) -> set[str]:
    """Distinct stems and patterns of a text."""
    low = (text or "").lower()
    found = {stem for word in set(low.split()) for stem in _stems(word)}
    found.update(name for name, pattern in PATTERNS.items() if pattern.search(low))
    return found


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update(features(text))
    every = list(counts[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(every, pa.string()), pa.array([counts[1][f] for f in every], pa.int64()),
         pa.array([counts[0][f] for f in every], pa.int64())], ["feature", "toxic", "other"])


def _rows_of(vocabulary: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [[vocabulary[f] for f in features(t) if f in vocabulary] for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int32()))], ["ids"])
    return run


@dataclass
class LabelModel:
    """Hidden-class model of binary votes: class prior, firing rates and weights of the voters."""

    prior: float
    rates: np.ndarray  # [class, voter]
    weights: np.ndarray

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        fire, silent = np.log(self.rates[1] / self.rates[0]), np.log((1 - self.rates[1]) / (1 - self.rates[0]))
        return np.log(self.prior / (1 - self.prior)) + votes @ (self.weights * (fire - silent)) + (self.weights * silent).sum()


def fit_label_model(votes: np.ndarray, false_rates: np.ndarray, prior: float, rounds: int = 25) -> LabelModel:
    """Expectation-maximisation, started from "a text with any vote is toxic".

    ``false_rates`` says how often each voter is expected to fire on a harmless text, and ``prior``
    how many texts are toxic. They hold the classes in place, which might split texts by language or
    by number of votes otherwise.
    """
    toxic = np.where(votes.any(1), 0.9, 0.01)
    trust = 10 * len(votes)
    weights = np.ones(votes.shape[1])
    for _ in range(rounds):
        shares = np.stack([1 - toxic, toxic])
        totals = shares.sum(1, keepdims=True)
        rates = (shares @ votes + 0.01) / (totals + 1)
        rates[0] = (rates[0] * totals[0] + false_rates * trust) / (totals[0] + trust)
        # Correlation of the voters inside the classes, which the hidden class leaves unexplained.
        within = sum((votes - rates[k]).T @ ((votes - rates[k]) * shares[k][:, None]) for k in (0, 1)) / len(votes)
        scale = np.sqrt(np.maximum(np.diag(within), 1e-12))
        excess = np.clip(within / np.outer(scale, scale), 0, 1)
        np.fill_diagonal(excess, 0)
        weights = 1 / np.sqrt(1 + np.where(excess > 0.2, excess, 0).sum(1))
        model = LabelModel(prior, np.clip(rates, 1e-6, 1 - 1e-6), weights)
        toxic = 1 / (1 + np.exp(-np.clip(model.log_odds(votes), -30, 30)))
    return model


def fit_linear(x: np.ndarray, target: np.ndarray, rounds: int = 12, ridge: float = 0.1) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on soft labels by Newton's method: weights and intercept."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    penalty = np.append(np.full(x.shape[1] - 1, ridge), 1e-3)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = np.maximum(p * (1 - p), 1e-5).astype(x.dtype)
        hessian = (x.T @ (x * curve[:, None])).astype(np.float64) + np.diag(penalty)
        change = np.linalg.solve(hessian, x.T @ (target - p) - penalty * w)
        w = w + change / max(1.0, np.abs(change).max() / 3)
    return w[:-1], float(w[-1])


def _voters(rows: list, n_toxic: int, n_other: int) -> list[int]:
    """Positions of the features that vote: lifted enough, and no longer than needed."""
    good = {r["feature"]: k for k, r in enumerate(rows)
            if r["feature"] in PATTERNS or r["toxic"] * n_other >= MIN_LIFT * (r["other"] + 0.5) * n_toxic}
    def has_shorter(f: str) -> bool:
        return any(f[:k] in good for k in range(_STEM_LENGTHS[0], len(f)))
    return [k for f, k in good.items() if not has_shorter(f)][:VOTERS]


def fit(examples: DataFrame) -> tuple[dict[str, float], float]:
    """Weights of stems and the intercept, from examples (text, toxic) of bounded number."""
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return {}, float("-inf")
    least = max(MIN_TEXTS, MIN_SHARE * sizes[1])
    lift = F.log((F.col("toxic") + 0.5) / sizes[1]) - F.log((F.col("other") + 0.5) / sizes[0])
    rows = (examples.mapInArrow(_count_features, "feature string, toxic long, other long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where((F.col("toxic") >= least) | F.col("feature").isin(*PATTERNS))
            .orderBy((F.col("toxic") * lift).desc(), "feature").limit(FEATURES).collect())
    voters = _voters(rows, sizes[1], sizes[0])
    if not voters:
        return {}, float("-inf")
    vocabulary = {r["feature"]: k for k, r in enumerate(rows)}
    found = examples.mapInArrow(_rows_of(vocabulary), "ids array<int>").collect()
    x = np.zeros((len(found), len(rows)), np.float32)
    for k, row in enumerate(found):
        x[k, row["ids"]] = 1
    votes = x[:, voters].astype(np.float64)
    false_rates = np.array([(rows[k]["other"] + 0.1) / (sizes[0] + 1) for k in voters])
    posterior = 1 / (1 + np.exp(-np.clip(fit_label_model(votes, false_rates, sizes[1] / (sizes[0] + sizes[1])).log_odds(votes), -30, 30)))
    weights, intercept = fit_linear(x, posterior)
    return {f: float(weights[k]) for f, k in vocabulary.items() if abs(weights[k]) > 1e-3}, intercept


class _WordWeights(dict):
    """Stems of known weight per word, worked out when a word first occurs."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= 500_000:
            self.clear()
        self[word] = known = tuple(s for s in _stems(word) if s in self._weights)
        return known


def _score(weights: dict[str, float], intercept: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems = _WordWeights(weights)
        patterns = [(p, weights[n]) for n, p in PATTERNS.items() if n in weights]
        for batch in batches:
            sums = []
            for text in batch.column(1).to_pylist():
                low = (text or "").lower()
                found = {s for known in map(stems.__getitem__, set(low.split())) if known for s in known}
                sums.append(intercept + sum(weights[s] for s in sorted(found))
                            + sum(w for p, w in patterns if p.search(low)))
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -700, 700)))
            scores[np.isneginf(sums)] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])
    return run


def score(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted of each document.

    Labels (doc_id, toxic) are learned from only outside the held-out fold, a fifth of the documents
    by checksum of their id.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    sample = (labels.where(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    weights, intercept = fit(examples)
    return docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).mapInArrow(
        _score(weights, intercept), "doc_id long, held_out boolean, score double, predicted int")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
