"""Spelling variants against a comparison of all words with each other."""

import random

from lakeload.llm import spelling


def _edits(word: str, letters: str) -> set[str]:
    cut = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
    return (out | {a + c + b[1:] for a, b in cut if b for c in letters}) - {word}


def _brute_force(counts: dict[str, int]) -> set[tuple]:
    near = {w: _edits(w, "".join(set("".join(counts)))) & set(counts) for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 5 * counts[w] else None
    root = {}
    for w in counts:
        root[w] = w
        while form[root[w]] is not None:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(4)
    # Made-up words over few letters, so that many are near each other.
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 8))) for _ in range(400)}
    words |= {"a" * k for k in (60, 61, 62, 63, 64, 127, 128)} | {"a" * 30 + "b" + "a" * 30, "ab", "ba", "x"}
    counts = {w: rng.choice([5, 6, 30, 31, 200, 5000]) for w in sorted(words)}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == _brute_force(counts)


def test_forms_are_followed_to_the_last(spark):
    chain = [("aaaaaa" + "b" * k, 5 ** (k + 1)) for k in range(9)]
    found = spelling.spelling_variants(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r["root"] for r in found} == {"aaaaaa" + "b" * 8}


def test_words_are_runs_of_letters_in_whole_texts(spark):
    texts = [None, "", "12 345", "Straßen-ÉCOLES école_s Écoles", "ÉCOLES " * 4 + "x" * 20_000, "ÉCOLES"]
    docs = spark.createDataFrame([(None if k == 3 else 1, t, k) for k, t in enumerate(texts)], "doc_id long, text string, n long")
    found = {r["word"]: r["n"] for r in spelling.count_words(docs, min_uses=1).collect()}
    assert found == {"straßen": 1, "Écoles": 7, "x" * 20_000: 1}


def test_an_empty_table_gives_no_rows(spark):
    assert spelling.corpus_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_table_is_collected_to_be_broadcast(spark, monkeypatch):
    plans = []

    def stored(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, label)

    write = spelling.stored
    monkeypatch.setattr(spelling, "stored", stored)
    found = spelling.spelling_variants(spark.createDataFrame([("letter", 50), ("leter", 5), ("lette", 5)], "word string, n long"))
    stored(found, "variants")
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
