"""Text measures against plain counting."""

import random
import re

from lakeload.llm import quality


def _expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_and_base_rules(spark):
    random.seed(1)
    texts = [None, "", " \n\t", "a b", "x " * 30, "línea con eñe # %     fin\nlínea\nlínea"]
    for _ in range(40):
        texts.append("".join(random.choice(["ab ", "cd ", "é ", "#x ", "\n", "  "]) for _ in range(random.randrange(90))))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality.judge(table).collect():
        want = _expected(texts[row["doc_id"]])
        assert tuple(row)[1:6] == want
        assert row["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row["base_failed"] and row["kept"])


def test_prose_stays_and_symbols_go(spark):
    prose = "The committee met on Monday and agreed to publish its report before the end of the month, after some debate about costs."
    table = spark.createDataFrame([(1, prose), (2, " ".join(w + "***" for w in prose.split()))], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in quality.judge(table).collect()} == {1: True, 2: False}
    assert quality.judge(table.limit(0)).count() == 0
    assert sorted(quality.cascade_order(table)) == sorted(quality.RULES)
