"""Links among vectors against brute force."""

import numpy as np

from lakeload.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_and_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    random = np.random.default_rng(2)
    rows = []
    for family in range(12):
        centre = random.normal(size=24)
        rows += [centre + random.normal(size=24) * spread for spread in random.uniform(0, 0.3, 15)]
        rows += [centre] * 3
    rows = [np.float32(r).tolist() for r in rows]
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, []]
    table = [(k, v, k % 3) for k, v in enumerate(rows + odd)]
    found = {r["vec_id"]: r for r in vectors.near_duplicates(spark.createDataFrame(table, SCHEMA)).collect()}
    x = np.array(rows, float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    for _ in x:
        group = np.array([min([group[k], *group[linked[k]]]) for k in range(len(x))])
    pairs = sum(found[k]["n_links"] for k in range(len(x)))
    assert 0.9 * linked.sum() <= pairs <= linked.sum()
    assert all(found[k]["n_links"] <= linked[k].sum() for k in range(len(x)))
    assert np.mean([found[k]["component_id"] == group[k] for k in range(len(x))]) >= 0.9
    for k in range(len(rows), len(table)):
        assert (found[k]["n_links"], found[k]["component_id"], found[k]["kept"]) == (0, k, True)


def test_a_large_group_of_near_copies_keeps_its_links(spark):
    random = np.random.default_rng(5)
    x = random.normal(size=(1500, 64))
    x[:500] = x[0] + 0.2 * random.normal(size=(500, 64))
    x = np.float32(x).astype(float)
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(x)], SCHEMA)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.95).sum() - len(x)
    assert 0.9 * linked <= sum(r["n_links"] for r in vectors.near_duplicates(table).collect()) <= linked


def test_an_empty_table_gives_no_rows(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
