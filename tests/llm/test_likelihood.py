"""Subword lattices against sums over every segmentation, and scores of held-out texts."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import likelihood
from lakeload.llm.pieces import MARK

PIECES = [MARK, MARK + "a", "a", "ab", "b", "aba", "é", "ba" * 4]


def _segmentations(text: str):
    if not text:
        yield []
        return
    yield from ([None, *rest] for rest in _segmentations(text[1:]))
    for piece in PIECES:
        if text.startswith(piece):
            yield from ([piece, *rest] for rest in _segmentations(text[len(piece):]))


def _lattice() -> likelihood.Lattice:
    weights = np.arange(1, len(PIECES) + 3, dtype=float)
    return likelihood.Lattice(PIECES, np.log(weights / weights.sum()))


def test_words_sum_over_all_segmentations():
    lattice = _lattice()
    score = dict(zip([*PIECES, None], lattice.scores)) | {None: lattice.scores[-2] - math.log(0x110000)}
    words = ["a", "ab", "ababab", "zé", "babababa", "a日b", "abababa"]
    uses = np.zeros(len(lattice.scores))
    found = lattice.score([w.encode() for w in words] + [b""], uses)
    wanted_uses = Counter()
    for word, got in zip(words, found):
        ways = [(math.exp(sum(score[p] for p in way)), way) for way in _segmentations(MARK + word)]
        total = sum(p for p, _ in ways)
        assert got == pytest.approx(math.log(total))
        for chance, way in ways:
            for piece in way:
                wanted_uses[piece] += chance / total
    assert uses == pytest.approx([*(wanted_uses[p] for p in [*PIECES, None]), 1])
    assert found[-1] == lattice.scores[-1]


def test_texts_add_up_their_words(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", 3)
    monkeypatch.setattr(likelihood, "COUNTED", 5)
    texts = [None, "", "The cat\tsat. the CAT", "the the the", "naïve 日本 the", "x" * 25_000 + " cat", "the cat", "the cat"]
    held_out = {4, 6}
    docs = spark.createDataFrame([(min(k, 6), t, k in held_out, 1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, out boolean, score int").repartition(3)
    found = likelihood.score_texts(docs, F.col("out")).collect()
    tokens = [(t or "").lower().split() + [""] for t in texts]
    counts = Counter(w for k, own in enumerate(tokens) if k not in held_out for w in own)
    n, v = sum(counts.values()), len(counts)
    wanted = sorted((min(k, 6), len(own), sum(w in counts for w in own), n,
                     round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), 6)) for k, own in enumerate(tokens))
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == wanted
    assert all(r["score"] < 0 for r in found)
    twice = [r["score"] for r in found if r["doc_id"] == 6]
    assert len(twice) == 2 and twice[0] == pytest.approx(twice[1])


def test_held_out_texts_are_likelier_than_under_single_words_and_letters(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    found = likelihood.score_texts(docs, F.col("doc_id") % 5 == 0).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    words = {k: Counter(w for r in rows for w in (r["text"] or "").lower().split())
             for k, rows in ((k, docs.where((F.col("doc_id") % 5 == 0) == F.lit(k)).collect()) for k in (True, False))}
    # Single words give every new word the same probability; equally likely letters tell them apart.
    letters = sum(n * (len(w) + 1) for w, n in words[True].items() if w not in words[False])
    assert found[1] > found[0] - letters * math.log10(27)


def test_no_texts_and_no_training_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert likelihood.score_texts(empty, F.lit(False)).count() == 0
    row = likelihood.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True)).first()
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0) and row["score"] < 0
