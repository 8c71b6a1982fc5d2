"""Delimited member parsing against Python's csv module, on member text built here."""

from pyspark.sql import functions as F

from lakeload.sources.delimited import data_lines, header_of, parse_fields
from tests.delimited_model import brute_rows

# Made-up member texts for the test: quoting, CRLF, short and long rows, Unicode, BOM.
MEMBERS = [
    ("m1", ",", "﻿k,name,amt\r\n1,\"Smith, J\",.0900\r\n2,\"say \"\"hi\"\"\",1.000\r\n3,,\r\n4,x\r\n"),
    ("m2", "|", "k|v\n1|a|extra|more\n2| padded  \n3|N/A\n\n5|ü€\n"),
    ("m3", ",", "only,header\n"),
    ("m4", ",", "no,newline\n1,2"),
    ("m5", ",", ""),
]
N_COLS = 3


def test_fields_match_python_csv(spark):
    df = spark.createDataFrame([(m, d, t.encode("utf-8")) for m, d, t in MEMBERS],
                               "member string, delimiter string, content binary")
    parsed = parse_fields(data_lines(df), [",", "|"], N_COLS, F.lit(N_COLS))
    got = sorted((r.member, r.row_no, list(r.fields)) for r in parsed.collect())
    want = sorted((m, n, f) for m, d, t in MEMBERS for n, f in brute_rows(t, d, N_COLS))
    assert got == want


def test_header_drops_bom_and_line_end(spark):
    df = spark.createDataFrame([(t.encode("utf-8"),) for _, _, t in MEMBERS[:2]], "content binary")
    assert [r[0] for r in df.select(header_of(F.col("content"))).collect()] == ["k,name,amt", "k|v"]
