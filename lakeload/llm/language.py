"""Identify the language of texts, word by word, with a linear-chain conditional random field.

A word's features are its letter trigrams with the word's edges, its first and last letters (affixes)
and the word itself (lexicon), hashed into a fixed table of weights. Learned transitions say how
readily a text switches language between two words. Forward-backward gives every word's language
probabilities, and a text has the language with the largest share of its words.

The model is fitted on one passage from each of a bounded sample of labelled texts, joined into
sequences that switch language. Defined results: a null text, or one without a letter, is ``und``
with score 0, and so is every text if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.chunks import returning_memory
from lakeload.tables import read_table

UNKNOWN = "und"
FOLDS, HELD_OUT_FOLD = 3, 1
# Bounds of the training sample: texts over all languages, characters of a text's passage, languages.
SAMPLE_ROWS = 3000
PASSAGE = 800
LANGUAGES = 250
# Words of one language in a row in the training sequences, and rows of the weight table.
SPAN = 25
TABLE_BITS = 16
# Characters of short texts handled at once, and of a piece of a longer text, which is cut between words.
TOGETHER = 250_000
GROUP = 1_000_000
_SEGMENT = 128


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _slots(*parts: np.ndarray, kind: int) -> np.ndarray:
    mixed = np.full(len(parts[0]), 0x9E3779B1 * (kind + 1) & 0xFFFFFFFF, np.uint32)
    for part in parts:
        mixed = (mixed ^ part) * np.uint32(0x85EBCA6B)
        mixed ^= mixed >> np.uint32(15)
    return (mixed >> np.uint32(32 - TABLE_BITS)).astype(np.int32)


@dataclass
class Words:
    """Words of several texts: per letter a trigram slot, per word its other slots and its text."""

    trigrams: np.ndarray
    starts: np.ndarray
    others: list[np.ndarray]
    counts: np.ndarray  # words per text

    def sums(self, table: np.ndarray) -> np.ndarray:
        """The summed weights of each word's features."""
        if not len(self.starts):
            return np.zeros((0, table.shape[1]), table.dtype)
        return np.add.reduceat(table[self.trigrams], self.starts) + sum(table[slots] for slots in self.others)

    def spread(self, values: np.ndarray, rows: int) -> np.ndarray:
        """Per table row, the sum of ``values`` [word, language] over the words with that feature."""
        lengths = np.diff(np.append(self.starts, len(self.trigrams)))
        return np.stack([np.bincount(self.trigrams, np.repeat(v, lengths), rows)
                         + sum(np.bincount(slots, v, rows) for slots in self.others) for v in values.T], 1)


def find_words(texts: list[str]) -> Words:
    """The runs of letters in ``texts``, in lower case."""
    texts = [t.lower() for t in texts]
    code = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[code]
    code = np.where(letter, code, 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    trigrams = _slots(code[at - 1], code[at], code[at + 1], kind=0)
    first = ~letter[at - 1]
    starts = np.flatnonzero(first)
    begin = at[starts]
    end = at[np.append(starts[1:], len(at)) - 1] if len(starts) else begin
    place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
    mixed = (code[at] + np.uint32(1)) * ((place.astype(np.uint32) * np.uint32(0x9E3779B1)) | np.uint32(1))
    whole = np.add.reduceat(mixed, starts) if len(starts) else np.empty(0, np.uint32)
    others = [_slots(whole.astype(np.uint32), kind=1), _slots(code[begin], code[begin + 1], kind=2),
              _slots(code[end - 1], code[end], kind=3)]
    edges = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(trigrams, starts, others, np.diff(np.searchsorted(begin, edges)))


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(x.sum(-1, keepdims=True), 1e-30)


def messages(fit: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of every word.

    ``fit`` [word, language] says how well a language fits a word, ``moves`` how readily one language
    follows another. Sequences are cut into segments that are worked through side by side: first each
    segment's effect as a matrix, then the messages at the segments' ends, then those inside.
    """
    k = fit.shape[1]
    parts = -(-counts // _SEGMENT)
    of = np.repeat(np.arange(len(counts)), parts)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = (np.cumsum(counts) - counts)[of] + nth * _SEGMENT
    size = np.minimum(counts[of] - nth * _SEGMENT, _SEGMENT)
    steps = int(size.max(initial=0))
    place = first[:, None] + np.arange(steps)
    real = np.arange(steps) < size[:, None]
    x = fit[np.where(real, place, 0)]
    effect = np.broadcast_to(np.eye(k), (len(of), k, k)).copy()
    for t in range(steps):
        new = (effect @ moves) * x[:, t, None, :]
        new /= np.maximum(new.sum((1, 2), keepdims=True), 1e-30)
        effect = np.where(real[:, t, None, None], new, effect)
    start, end = np.full((len(of), k), 1.0 / k), np.full((len(of), k), 1.0 / k)
    order = np.argsort(nth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(nth))[:-1]) if len(nth) else []
    for rows in levels[1:]:
        start[rows] = _scaled((start[rows - 1, None] @ effect[rows - 1])[:, 0])
    for rows in reversed(levels[1:]):
        end[rows - 1] = _scaled((effect[rows] @ end[rows, :, None])[:, :, 0])
    forward, backward = np.empty_like(fit), np.empty_like(fit)
    for t in range(steps):
        rows = np.flatnonzero(real[:, t])
        start[rows] = _scaled((start[rows] @ moves) * x[rows, t])
        forward[place[rows, t]] = start[rows]
    for t in reversed(range(steps)):
        rows = np.flatnonzero(real[:, t])
        backward[place[rows, t]] = end[rows]
        end[rows] = _scaled((x[rows, t] * end[rows]) @ moves.T)
    return forward, backward


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def shares(self, texts: list[str]) -> np.ndarray:
        """Each text's expected share of words per language; zeros without a word."""
        words = find_words(texts)
        fit = self._fit(words)
        forward, backward = messages(fit, words.counts, self.moves)
        chances = _scaled(forward * backward)
        text = np.repeat(np.arange(len(texts)), words.counts)
        sums = np.stack([np.bincount(text, c, len(texts)) for c in chances.T], 1)
        return sums / np.maximum(words.counts, 1)[:, None]

    def _fit(self, words: Words) -> np.ndarray:
        scores = words.sums(self.weights).astype(np.float64)
        return np.exp(scores - scores.max(1, keepdims=True, initial=-1e9))


def train(passages: list[tuple[str, str]], rounds: int = 40, rate: float = 0.15, seed: int = 5) -> Model | None:
    """Fit the field by gradient ascent on the likelihood of the passages' languages."""
    languages = sorted({lang for _, lang in passages})
    if not languages:
        return None
    spans = []
    for text, lang in passages:
        own = text.split()
        spans += [(" ".join(own[k:k + SPAN]), languages.index(lang)) for k in range(0, len(own), SPAN)]
    random = np.random.default_rng(seed)
    spans = [spans[k] for k in random.permutation(len(spans))]
    words = find_words([text for text, _ in spans])
    truth = np.repeat([lang for _, lang in spans], words.counts)
    if not len(truth):
        return None
    # Eight spans make a sequence.
    counts = np.add.reduceat(words.counts, np.arange(0, len(spans), 8))
    inside = np.ones(len(truth), bool)
    inside[(np.cumsum(counts) - counts)[counts > 0]] = False
    after = np.flatnonzero(inside)
    k, rows = len(languages), 1 << TABLE_BITS
    target = np.eye(k)[truth]
    followed = np.zeros((k, k))
    np.add.at(followed, (truth[after - 1], truth[after]), 1)
    weights, moves = np.zeros((rows, k), np.float32), np.zeros((k, k))
    speed = [np.full((rows, k), 1e-8), np.full((k, k), 1e-8)]
    for _ in range(rounds):
        model = Model(languages, weights, np.exp(moves))
        fit = model._fit(words)
        forward, backward = messages(fit, counts, model.moves)
        up = words.spread(target - _scaled(forward * backward), rows) / len(truth) - 1e-7 * weights
        pairs = forward[after - 1][:, :, None] * model.moves * (fit[after] * backward[after])[:, None, :]
        pairs /= np.maximum(pairs.sum((1, 2), keepdims=True), 1e-30)
        along = (followed - pairs.sum(0)) / len(truth)
        for total, change in zip(speed, (up, along)):
            total += change ** 2
        weights = (weights + rate * up / np.sqrt(speed[0])).astype(np.float32)
        moves = moves + rate * along / np.sqrt(speed[1])
    return Model(languages, weights, np.exp(moves - moves.max()))


def _pieces(text: str) -> list[str]:
    """The text, cut between words where it is longer than a group."""
    cut, out = 0, []
    while len(text) - cut > GROUP:
        at = max(text.rfind(" ", cut, cut + GROUP), text.rfind("\n", cut, cut + GROUP))
        at = at if at > cut else cut + GROUP
        out.append(text[cut:at])
        cut = at
    return [*out, text[cut:]]


def _predict(model: Model | None):
    def judged(texts: list[str]) -> list[tuple[str, float]]:
        if model is None:
            return [(UNKNOWN, 0.0)] * len(texts)
        shares = model.shares(texts)
        best = shares.argmax(1)
        return [(model.languages[b], min(1.0, float(s[b]))) if s[b] > 0 else (UNKNOWN, 0.0) for b, s in zip(best, shares)]

    def long_text(text: str) -> tuple[str, float]:
        pieces = _pieces(text)
        shares = np.stack([model.shares([p])[0] * find_words([p]).counts[0] for p in pieces]).sum(0)
        total = shares.sum()
        return (model.languages[shares.argmax()], float(shares.max() / total)) if total else (UNKNOWN, 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out, group, size = [t or "" for t in batch.column(1).to_pylist()], [], [], 0
            for text in texts:
                if group and size + len(text) > TOGETHER:
                    out += judged(group)
                    group, size = [], 0
                if model is not None and len(text) > GROUP:
                    out.append(long_text(text))
                else:
                    group.append(text)
                    size += len(text)
            out += judged(group) if group else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([o[0] for o in out], pa.string()),
                 pa.array([o[1] for o in out], pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])
    return returning_memory(run)


def fit_on(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """A model from ``docs`` (text, lang): equally many texts of each language, one passage of each."""
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    each = sample_rows / max(len(sizes), 1)
    offset = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - PASSAGE, F.lit(1))).cast("int") + 1
    rows = (known.sampleBy("lang", {r["lang"]: min(1.0, each / r["count"]) for r in sizes}, seed=11)
            .select(F.substring("text", offset, F.lit(PASSAGE)).alias("text"), "lang").collect())
    return train(sorted((r["text"], r["lang"]) for r in rows))


def identify(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, held_out, lang_pred and score (share of the words) of each document.

    ``lang`` is learned from only outside the held-out fold, a third of the documents by checksum of
    their id.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    model = fit_on(docs.where(~held_out), sample_rows)
    return docs.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(
        _predict(model), "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify(read_table(spark, tables_dir, "documents"))
