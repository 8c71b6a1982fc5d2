"""Recurring lines, and the stages of the corpus pipeline one after the other. Texts are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from lakeload.llm import templates
from lakeload.llm.graph import components


def _prose(r, n):
    return " ".join("".join(r.choices("aeioubcdfglmnprst", k=r.randrange(2, 9))) for _ in range(n))


def _rows():
    r, rows = random.Random(6), []
    passage = _prose(r, 60)
    for k in range(30):
        lines = [_prose(r, 12) for _ in range(6)]
        if k < 12:
            lines.insert(r.randrange(6), f"Page {k} of 30, printed on 2024-01-{k + 10} for internal use only")
        if k % 3 == 0:
            lines.insert(r.randrange(6), passage)
        rows.append("\n".join(lines))
    copies = [rows[29]] * 5
    return [*rows, *copies, None, "", "\n\n"], passage


def test_recurring_templates_go_and_other_lines_stay(spark):
    texts, passage = _rows()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("drop", F.lit(1))
    for row in templates.drop_recurring_lines(docs).collect():
        text = texts[row["row"]["doc_id"]]
        if text is None:
            assert row["text"] is None
            continue
        kept = [line for line in text.split("\n") if line != passage and not line.startswith("Page ")]
        assert row["text"] == "\n".join(kept)
        assert row["n_dropped"] == text.count("\n") + 1 - len(kept)
    assert templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_a_large_group_of_copies_counts_as_one_document(spark):
    r = random.Random(3)
    notice = _prose(r, 9)
    licence = [_prose(r, 12) for _ in range(10)]
    page = [_prose(r, 12) for _ in range(8)]
    copied = [[notice, *page, f"{_prose(r, 3)} seen {k} times"] for k in range(30)]
    others = [[notice, *licence, _prose(r, 90), _prose(r, 90)] for _ in range(12)]
    docs = spark.createDataFrame([(k, "\n".join(t)) for k, t in enumerate(copied + others)], "doc_id long, text string")
    found = {row["row"]["doc_id"]: row["text"].split("\n") for row in templates.drop_recurring_lines(docs).collect()}
    assert all(found[k] == text[1:] for k, text in enumerate(copied))
    assert all(found[30 + k] == text[-2:] for k, text in enumerate(others))


def test_notices_that_differ_in_a_name_go(spark):
    r = random.Random(9)
    names = ["Anna", "Bela", "Carl", "Dora", "Emil", "Fred"]
    # The much-copied line has the same length and leading words as the notices.
    copied = "Please contact our shop before noon on Sundays"
    lines = [f"Please contact our office manager {name} for details" for name in names] + [copied] * 20
    docs = spark.createDataFrame([(k, f"{line}\n{_prose(r, 30)}") for k, line in enumerate(lines)], "doc_id long, text string")
    assert {row["n_dropped"] for row in templates.drop_recurring_lines(docs).collect()} == {1}


def test_short_lines_go_where_they_recur_word_for_word(spark):
    r = random.Random(12)
    texts = [f"Read more\n{_prose(r, 30)}\n\nPage {k}\nShare" for k in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in templates.drop_recurring_lines(docs).collect():
        assert row["text"].split("\n") == texts[row["row"]["doc_id"]].split("\n")[1:4]


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (201, 200), (200, 201)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}


def test_stages_keep_clean_documents_and_their_columns(spark):
    texts, _ = _rows()
    rows = [(k, t, "en" if k % 2 else None, "s" if k % 3 else None, 0, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component string")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        if name != "sentencepiece":
            assert result.columns == docs.columns
            docs = spark.createDataFrame(result.collect(), docs.schema)
            kept[name] = {r["doc_id"] for r in docs.collect()}
    assert kept["language"] == set(range(35))
    assert kept["recurring_lines"] == set(range(35))
    assert kept["near_duplicates"] == set(range(30))
    assert kept["source_mix"] <= set(range(30)) and len(kept["source_mix"]) > 15
    assert result.count() == docs.count() and result.where("not agrees or not round_trip").count() == 0


def test_a_copy_with_a_longer_end_is_a_near_duplicate(spark):
    r = random.Random(8)
    text = _prose(r, 1000)
    rows = [(1, text), (2, f"{text} {_prose(r, 220)}"), (3, f"{text} {_prose(r, 300)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row["doc_id"] for row in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {1, 3}


def test_stages_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
