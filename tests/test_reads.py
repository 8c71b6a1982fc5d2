"""Key-set, bounded and catalog reads of the published cost table."""

from collections import Counter

import pytest

from lakeload.functions.bounds import compile_bounds
from lakeload.jobs import reads as jr
from lakeload.jobs import reads_sql as q
from lakeload.sources.catalog import NoNewData, catalog_scan
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (jr.scan_by_keys, q.ROWS_BY_ITEM_KEYS_SQL),
    (jr.scan_by_key_tuples, q.ROWS_BY_KEY_TUPLES_SQL),
    (jr.key_scan_requests, q.ROWS_PER_KEY_REQUEST_SQL),
    (jr.catalog_scan, q.CATALOG_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def _where(compiled, numeric_columns) -> str:
    parts = []
    for r in compiled:
        for op, value in [(r["first_op"], r["first_value"]), (r["second_op"], r["second_value"])]:
            if op is None:
                continue
            op = {"==": "=", "<>": "!="}.get(op, op)
            col = f'"{r["column_name"]}"'
            if r["column_name"] in numeric_columns:
                parts.append(f"{col} {op} {int(value)}")
            else:
                parts.append(f"CAST({col} AS VARCHAR) {op} '{value}'")
    return " AND ".join(parts)


def test_catalog_scan_bounded_matches_sql_per_request(spark, tables_dir):
    """Each request's compiled bounds become a DuckDB WHERE clause; counts per partition agree."""
    got = Counter()
    for r in jr.catalog_scan_bounded(spark, tables_dir).collect():
        got[(r.request_id, r.business_date, r.source)] += r.n_rows if r.n_rows is not None else -1
    bounds = spark.read.parquet(f"{tables_dir}/read_bounds.parquet")
    compiled = [r.asDict() for r in compile_bounds(bounds).collect()]
    costs = spark.read.parquet(f"{tables_dir}/cost_snapshots.parquet")
    numeric = {f.name for f in costs.schema if f.dataType.typeName() in ("long", "integer")}
    want = Counter()
    for request in sorted({r["request_id"] for r in compiled}):
        rows = [r for r in compiled if r["request_id"] == request]
        if not all(r["valid"] for r in rows):
            want[(request, None, None)] = -1
            continue
        _, result = duck_rows(f"SELECT business_date, source, count(*) FROM cost_snapshots WHERE {_where(rows, numeric)}"
                              " GROUP BY ALL", tables_dir)
        for bdate, source, n in result:
            want[(request, bdate, source)] = n
    assert got == want


def test_empty_catalog_read_raises_no_new_data(spark, tables_dir):
    spark.read.parquet(f"{tables_dir}/cost_snapshots.parquet").limit(0).createOrReplaceTempView("no_costs")
    with pytest.raises(NoNewData):
        catalog_scan(spark, "no_costs", ["VendCost_Key"])


def test_key_scan_plans_use_semi_joins(spark, tables_dir):
    plan = jr.scan_by_key_tuples(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan
