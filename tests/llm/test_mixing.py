"""Source mixes: targets worked out by sharing the excess, and what the mix takes of each source."""

import random

from pyspark.sql import functions as F

from lakeload.llm import mixing
from lakeload.llm.running import running_total


def _targets(sizes, weights=(3, 1, 2)):
    """Share 150 % of all words by weight; what is above twice a source's size goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, full, target = 1.5 * sum(sizes.values()), set(), {}
    while True:
        rest = [s for s in order if s not in full]
        target |= {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if target[s] > 2 * sizes[s]]
        if not over:
            return target
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
            full.add(s)


def test_every_source_gets_its_target(spark):
    random.seed(3)
    shares = {"b": 400, "a": 40, None: 90, "é": 25, "": 60, "c": 5}
    rows = [(s, "w " * random.randrange(12)) for s, n in shares.items() for _ in range(n)] + [("a", None), ("a", "")]
    docs = spark.createDataFrame([(k, s, t, 7) for k, (s, t) in enumerate(rows)], "doc_id long, source string, text string, size int")
    sizes = {}
    for source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    wanted = _targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    copies = mixing.mix(docs)
    for row in copies.collect():
        source = rows[row["doc_id"]][0]
        assert row["source_size"] == sizes[source] and abs(row["target"] - wanted[source]) < 1e-6
        taken[source] += row["size"] if row["taken"] else 0
    assert all(abs(taken[s] - wanted[s]) <= 24 for s in sizes)
    assert copies.exceptAll(mixing.mix(docs)).count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    assert mixing.mix(docs.limit(0)).count() == 0


def test_running_totals_equal_a_window(spark):
    df = spark.range(500).select((F.col("id") % 3).alias("g"), F.hash("id").alias("o"), "id", (F.col("id") % 17).alias("v"))
    got = running_total(df, ["g"], ["o", "id"], "v", "total")
    want = df.selectExpr("*", "sum(v) over (partition by g order by o, id) as total")
    assert got.select(want.columns).exceptAll(want).count() == 0
