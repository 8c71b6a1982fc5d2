"""Near-duplicate groups against a comparison of all pairs."""

import random
import time

import pyarrow as pa
from pyspark.sql import functions as F

from lakeload.llm import jaccard
from lakeload.llm.words import word_hashes


def _set(text):
    words = (text or "").encode().lower().split()
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + 4]) for k in range(len(words) - 3)}


def _groups(rows):
    sets = {d: _set(t) for d, t in rows}
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                x, y = sets[a], sets[b]
                if x and y and 100 * len(x & y) >= 85 * len(x | y) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random.seed(4)
    words = [f"w{k}" for k in range(400)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "ONE two"), (5, "one two three four"), (6, "É b c d"), (7, "é b c d")]
    for family in range(6):
        base = random.choices(words, k=random.choice([30, 120, 300]))
        for _ in range(12):
            copy = list(base)
            for _ in range(random.randrange(7)):
                copy[random.randrange(len(copy))] = random.choice(words)
            rows.append((len(rows), " ".join(copy)))
    # A passage that unrelated texts share links none of them.
    passage = " ".join(random.choices(words, k=40))
    rows += [(len(rows) + k, passage + " " + " ".join(random.choices(words, k=60))) for k in range(15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clashes")).repartition(5)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs, 4, 85).collect()}
    assert found == _groups(rows)
    kept = jaccard.first_of_each_group(docs, 4, 85)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, (_, group) in found.items() if d == group}


def test_an_empty_table_has_no_groups(spark):
    assert jaccard.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 4, 85).count() == 0


def test_summaries_take_at_most_2_4_times_as_long_as_hashing_the_words():
    made = random.Random(2)
    texts = [" ".join(made.choices(["one", "word", "after", "another", "stands", "here"], k=500)).encode() for _ in range(1000)]
    batch = pa.record_batch([pa.array(range(1000)), pa.array(texts)], ["doc_id", "text"])

    def seconds(work):
        began = time.process_time()
        work()
        return time.process_time() - began

    hashing = min(seconds(lambda: [word_hashes(text.lower().split()) for text in texts]) for _ in range(5))
    assert min(seconds(lambda: list(jaccard._summaries(5)(iter([batch])))) for _ in range(5)) < 2.4 * hashing
