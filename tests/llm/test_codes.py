"""Vector codes against plain loops over all codebook entries."""

import math

import numpy as np

from lakeload.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def _brute_force(rows: list[tuple[int, list[int]]], parts: int, entries: int, rounds: int):
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in rows]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            own = [nearest(p, v[p])[1] for v in cut]
            books[p] = [[sum(c) // len(c) for c in zip(*[v[p] for v, o in zip(cut, own) if o == k])] or entry
                        for k, entry in enumerate(books[p])]
    found = [[nearest(p, v[p]) for p in range(parts)] for v in cut]
    return books, {i: (bytes(k for _, k in f), sum(e for e, _ in f)) for (i, _), f in zip(rows, found)}


def test_codes_equal_plain_loops(spark):
    random = np.random.default_rng(3)
    # Few different values, so that distances tie and some entries are never the nearest.
    table = [(k, np.float32(random.integers(-2, 3, 12) * 0.3).tolist(), k % 3) for k in range(300)]
    table += [(300 + k, table[7][1], None) for k in range(40)]
    odd = [None, [], [None] + [0.1] * 11, [math.nan] + [0.1] * 11, [math.inf] + [0.1] * 11, [0.1] * 4, [1e30] * 12]
    odd = [(1000 + k, v, 1) for k, v in enumerate(odd)]
    found, books = codes.compress(spark.createDataFrame(table + odd, SCHEMA).repartition(5), parts=4, entries=16, rounds=4)
    wanted_books, wanted = _brute_force([(k, [math.floor(4096 * x) for x in v]) for k, v, _ in table], 4, 16, 4)
    assert books.tolist() == wanted_books
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in found.collect()} == wanted


def test_candidates_hold_the_nearest_entry_and_leave_out_most_others():
    random = np.random.default_rng(8)
    book = codes.Codebook(random.integers(-5000, 5000, (64, 8)))
    x = book.entries[random.integers(0, 64, 500)] + random.integers(-200, 200, (500, 8))
    nearest = ((x[:, None] - book.entries) ** 2).sum(2).argmin(1)
    mask = book.candidates(x)
    assert (mask >> nearest.astype(np.uint64) & np.uint64(1)).all()
    assert (book.nearest(x)[0] == nearest).all()
    assert np.mean([int(m).bit_count() for m in mask]) < 32


def test_fewer_vectors_than_entries_and_none_at_all(spark):
    found, _ = codes.compress(spark.createDataFrame([(5, [0.5] * 8, None), (2, [-0.5] * 8, 1)], SCHEMA))
    assert {(r["vec_id"], bytes(r["code"]), r["error"]) for r in found.collect()} == {(2, bytes(8), 0), (5, bytes([1] * 8), 0)}
    assert codes.compress(spark.createDataFrame([], SCHEMA))[0].count() == 0
