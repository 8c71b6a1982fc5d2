"""Read requests as a range join, against a comparison of every request with every row."""

import random
from collections import Counter

from lakeload.operators.requests import requests_with_matches

BOUNDS = ("bound_id long, request_id long, column_name string, bound_value string, operator string, "
          "bound_type string, bound_format string, increment int")
OPERATORS = {">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b,
             "<=": lambda a, b: a <= b, "=": lambda a, b: a == b, "!=": lambda a, b: a != b}


def _found(table, bounds, spark):
    got = requests_with_matches(table, spark.createDataFrame(bounds, BOUNDS), ["site"]).collect()
    return Counter({(r.request_id, r.site): r.n_rows for r in got})


def test_ten_thousand_requests_match_what_each_selects(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, *range(400)]), rng.choice([None, "", "a", "b", "é", "zz"]), rng.choice("xy"))
            for _ in range(300)]
    table = spark.createDataFrame(rows, "number int, name string, site string")
    bounds, want = [], Counter()
    for request in range(10_000):
        low, name, op = rng.randrange(-5, 405), rng.choice(["", "a", "b", "é", "zz", "c"]), rng.choice(list(OPERATORS))
        window = rng.choice([0, 3])
        bounds.append((2 * request, request, "number", str(low), ">=" if window else "=", "numeric", None, window))
        if request % 3:
            bounds.append((2 * request + 1, request, "name", name, op, "string", None, 0))
        for number, text, site in rows:
            if number is not None and (low < number <= low + window if window else number == low) and (
                    request % 3 == 0 or text is not None and OPERATORS[op](text, name)):
                want[request, site] += 1
    assert _found(table, bounds, spark) == want


def test_odd_requests(spark):
    table = spark.createDataFrame([(1, "10", "x"), (5, "9", "x"), (None, None, None), (5, "9", "x")],
                                  "number long, name string, site string")
    bounds = [
        (1, 1, "number", "5", ">", "numeric", None, 0), (2, 1, "number", "1", "<", "numeric", None, 0),  # contradictory
        (3, 2, "number", "1", "=", "unheard of", None, 0), (4, 2, "number", "1", "=", "numeric", None, 0),
        (5, 3, "absent", "1", "=", "numeric", None, 0),
        (6, 4, "name", None, "=", "string", None, 0),
        (7, 5, "number", "1", "!=", "numeric", None, 0),
        (8, 6, "number", "4x", ">", "string", None, 0),  # not a number, so both sides are text
        (9, 7, "name", "9", "<", "string", None, 0), (10, 7, "name", "1", ">=", "string", None, 0),
    ]
    assert _found(table, bounds, spark) == {(2, None): None, (3, None): None, (5, "x"): 2, (6, "x"): 2, (7, "x"): 1}
    assert _found(table, [], spark) == {}
    assert _found(table.limit(0), bounds[6:7], spark) == {}
    assert _found(table, bounds[:2], spark) == {}
