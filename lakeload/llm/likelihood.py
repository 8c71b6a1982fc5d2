"""Log-likelihood of texts under a subword lattice.

A word has many segmentations into the pieces of an existing vocabulary. Each piece has a probability, a
segmentation the product of its pieces', and the word the sum over all its segmentations, which a forward
recursion in log space gives without listing them. Pieces never cross white space, so a text's probability
is the product over its words and its end.

A unigram vocabulary's scores are the pieces' log-probabilities. Other vocabularies only rank their pieces:
the ranks give the first probabilities, and rounds of forward-backward over all words of the training texts
correct them. A word of the training texts also spans its lattice by an edge of its own, in proportion to
its uses, so what the model knows grows with the corpus. The share of these edges is the chance that a
token is not new, estimated from the words used once. The pieces have to tell new words, and every word was
new once, so each distinct word counts once for them.

Defined results: letters A to Z lose their case; a null or empty text is its end alone; repeated rows are
texts of their own; the lattice of a word above 10,000 bytes is cut into several; without training texts the
ranks alone decide.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.chunks import tokenizer_file
from lakeload.llm.pieces import MARK, MODEL, read_model
from lakeload.llm.tables import stored
from lakeload.tables import read_table

FOLDS, HELD_OUT_FOLD = 7, 2
ROUNDS = 2
# The most frequent words, which every task gets a copy of; the others are joined by shuffling.
COMMON_WORDS = 100_000
# Distinct words that a task counts before it passes them on.
COUNTED = 300_000
LONGEST_WORD = 10_000
# Words and characters whose lattices are in memory at once.
WORDS, CHARACTERS = 20_000, 300_000
END = b""
# Code points that a character without a piece may be.
_CHARACTERS = 0x110000
_UNIGRAM, _NORMAL = 1, 1
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xC2B2AE3D27D4EB4F)
_SLOT_BITS = 20


def _sum_logs(terms: np.ndarray) -> np.ndarray:
    high = terms.max(1)
    return high + np.log(np.exp(terms - high[:, None]).sum(1))


class Lattice:
    """Pieces, and the log-probabilities of each of them, of all other characters and of a text's end."""

    def __init__(self, pieces: list[str], scores: np.ndarray):
        self.pieces, self.scores = pieces, scores
        hashes = np.zeros(len(pieces), np.uint64)
        for k, piece in enumerate(pieces):
            value = 0
            for c in piece:
                value = (value * _BASE + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
            hashes[k] = value
        self._names = np.argsort(hashes)
        self._hashes = hashes[self._names]
        self._taken = np.zeros(1 << _SLOT_BITS, bool)
        self._taken[self._slots(hashes)] = True
        # Lane 0 is any single character, lane k a piece of k characters.
        self._steps = np.append(1, np.arange(1, max(map(len, pieces), default=1) + 1))

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes * _MIX >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def _edges(self, codes: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Per character and lane the piece that ends there, or -1; ``place`` is a character's place in its word."""
        found = np.full((len(codes), len(self._steps)), -1, np.int32)
        found[:, 0] = len(self.pieces)
        own = codes.astype(np.uint64) + np.uint64(1)
        hashes = own
        for size in self._steps[1:]:
            if size > 1:
                hashes = np.append(np.uint64(0), hashes[:-1]) * np.uint64(_BASE) + own
            at = np.flatnonzero(self._taken[self._slots(hashes)] & (place >= size - 1))
            near = np.searchsorted(self._hashes, hashes[at]).clip(max=len(self._hashes) - 1)
            same = self._hashes[near] == hashes[at]
            found[at[same], size] = self._names[near[same]]
        return found

    def _run(self, words: list[bytes], uses: np.ndarray | None) -> np.ndarray:
        """Log-probabilities of ``words``, whose expected pieces are added to ``uses``."""
        texts = [MARK + w.decode("utf-8", "replace") for w in words]
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        codes = np.frombuffer("".join([texts[k] for k in order]).encode("utf-32-le"), np.uint32)
        first = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        names = self._edges(codes, np.arange(len(codes)) - first[word])
        score = np.where(names >= 0, self.scores[names], -np.inf)
        score[:, 0] -= math.log(_CHARACTERS)
        # A word of n characters has n + 1 places.
        start = first + np.arange(len(words))
        ways = np.full(len(codes) + len(words), -np.inf)
        ways[start] = 0
        active = len(words) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), "right")
        for j, n in enumerate(active):
            to = start[:n] + j + 1
            ways[to] = _sum_logs(ways[np.maximum(to[:, None] - self._steps, 0)] + score[first[:n] + j])
        total = ways[start + sizes]
        if uses is not None:
            back = np.full(len(ways), -np.inf)
            back[start + sizes] = 0
            lanes = np.arange(len(self._steps))
            for j, n in reversed(list(enumerate(active))):
                inside = j + self._steps <= sizes[:n, None]
                last = np.where(inside, (first[:n] + j - 1)[:, None] + self._steps, 0)
                to = np.where(inside, (start[:n] + j)[:, None] + self._steps, 0)
                back[start[:n] + j] = _sum_logs(np.where(inside, score[last, lanes] + back[to], -np.inf))
            at, lane = np.nonzero(names >= 0)
            end = at + word[at] + 1
            share = np.exp(ways[end - self._steps[lane]] + score[at, lane] + back[end] - total[word[at]])
            uses += np.bincount(names[at, lane], share, len(uses))
        out = np.empty(len(words))
        out[order] = total
        return out

    def score(self, words: list[bytes], uses: np.ndarray | None = None) -> np.ndarray:
        """The log-probability of each word; an empty word is a text's end.

        With ``uses``, the expected uses of each piece in the words are added to it.
        """
        parts = [(k, w[at:at + LONGEST_WORD]) for k, w in enumerate(words) for at in range(0, len(w), LONGEST_WORD)]
        out = np.array([self.scores[-1] if w == END else 0.0 for w in words])
        if uses is not None:
            uses[-1] += words.count(END)
        held, size = [], 0
        for part in parts:
            if held and (len(held) == WORDS or size + len(part[1]) > CHARACTERS):
                np.add.at(out, [k for k, _ in held], self._run([w for _, w in held], uses))
                held, size = [], 0
            held.append(part)
            size += len(part[1])
        if held:
            np.add.at(out, [k for k, _ in held], self._run([w for _, w in held], uses))
        return out


def read_lattice(path: str) -> tuple[Lattice, bool]:
    """The pieces of a SentencePiece model that words are made of, and whether their scores are probabilities.

    Ranked pieces get probabilities that fall with their rank.
    """
    model = read_model(path)
    known = model.trainer_spec.model_type == _UNIGRAM
    scores = {p.piece: p.score for p in model.pieces if p.type == _NORMAL and p.piece and MARK not in p.piece[1:]}
    pieces = sorted(scores, key=lambda p: (-scores[p], p))
    weights = np.array([math.exp(scores[p]) if known else 1 / (k + 2) for k, p in enumerate(pieces)] or [1.0])[:len(pieces)]
    rare = weights.min(initial=1.0)
    weights = np.append(weights, [rare, rare])
    return Lattice(pieces, np.log(weights / weights.sum())), known


def _words(text: bytes | None) -> list[bytes]:
    """The words of a text in lower case, then its end."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their uses in training texts and in all texts; a word may come more than once."""
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(every), pa.binary()), pa.array([trained[w] for w in every], pa.int64()),
             pa.array(list(every.values()), pa.int64())], ["word", "n", "uses"])

    trained, every = Counter(), Counter()
    for batch in batches:
        for text, held_out in zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist()):
            words = _words(text)
            every.update(words)
            if not held_out:
                trained.update(words)
            if len(every) > COUNTED:
                yield rows()
                trained, every = Counter(), Counter()
    yield rows()


def _expect(lattice: Lattice):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(lattice.scores))
        for batch in batches:
            lattice.score(batch.column("word").to_pylist(), uses)
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["piece", "uses"])
    return run


def fit(lattice: Lattice, words: DataFrame, rounds: int = ROUNDS) -> Lattice:
    """The lattice after so many rounds of expectation and maximisation over all distinct ``words``."""
    for _ in range(rounds):
        uses = np.full(len(lattice.scores), 0.5)
        found = words.select("word").mapInArrow(_expect(lattice), "piece long, uses double")
        for piece, total in found.groupBy("piece").agg(F.sum("uses")).collect():
            uses[piece] += total
        lattice = Lattice(lattice.pieces, np.log(uses / uses.sum()))
    return lattice


def _score_words(lattice: Lattice, tokens: int, once: int):
    """Add the base-10 log-probability of each word, from its own edge and from its pieces."""
    new = (once + 1) / (tokens + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            own = np.log(np.maximum(n, 1e-300) / max(tokens, 1)) + math.log1p(-new)
            score = np.logaddexp(own, lattice.score(batch.column("word").to_pylist()) + math.log(new)) / math.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])
    return run


_TEXT = "text long, doc_id long, held_out boolean, n_tokens long, n_known long, counts double, score double, word binary, times long"


def _score_texts(common) -> object:
    """One row per text with the sums over its common words, and one per other distinct word."""
    names = [f.split()[0] for f in _TEXT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            texts, rare = [], []
            for doc_id, text, held_out in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "held_out"))):
                row += 1
                words = _words(text)
                n_known, counts, score = 0, 0.0, 0.0
                for word, times in Counter(words).items():
                    found = known.get(word)
                    if found is None:
                        rare.append((row, word, times))
                    else:
                        n_known += times if found[0] else 0
                        counts += times * found[0]
                        score += times * found[1]
                texts.append((row, doc_id, held_out, len(words), n_known, counts, score))
            columns = [list(c) + [None] * len(rare) for c in zip(*texts)] if texts else [[]] * 7
            if rare:
                columns[0][len(texts):] = [r[0] for r in rare]
            columns += [[None] * len(texts) + [r[k] for r in rare] for k in (1, 2)]
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
    return run


def score_texts(docs: DataFrame, held_out: F.Column, model: str | None = None, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of each text.

    The lattice learns from the texts that are not ``held_out``. ``score`` is its base-10 log-probability of
    the text, ``base_score`` that of single words with one added to each count. ``model`` is a
    SentencePiece model file; by default the one in TOKENIZER_DIR.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"), held_out.alias("held_out"))
    counted = docs.select("text", "held_out").mapInArrow(_count, "word binary, n long, uses long")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "words")
    seen = words.where("n > 0")
    tokens, distinct, once = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    lattice, known = read_lattice(model or tokenizer_file(MODEL))
    lattice = fit(lattice, seen, 0 if known or not tokens else rounds)
    scored = words.mapInArrow(_score_words(lattice, tokens, once), "word binary, n long, uses long, score double")
    scored = stored(scored.select("word", F.log10(F.col("n") + 1).alias("count"), "uses", "score"), "word-scores")
    common = scored.orderBy(F.desc("uses"), "word").limit(COMMON_WORDS).collect()
    common = docs.sparkSession.sparkContext.broadcast({bytes(r["word"]): (r["count"], r["score"]) for r in common})
    found = stored(docs.mapInArrow(_score_texts(common), _TEXT), "text-scores")
    rare = (found.where("word is not null").select("text", "word", "times").join(scored.select("word", "count", "score"), "word")
            .groupBy("text").agg(F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                                 F.sum(F.col("times") * F.col("count")).alias("rare_counts"),
                                 F.sum(F.col("times") * F.col("score")).alias("rare_score")))
    share = math.log10(tokens + distinct + 1)
    return (found.where("word is null").drop("word", "times").join(rare, "text", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("counts") + F.coalesce("rare_counts", F.lit(0.0)) - share * F.col("n_tokens")).alias("base_score"),
                    (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document; one in seven, by checksum of its id, is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
