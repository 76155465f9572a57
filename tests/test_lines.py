"""Parsing raw lines of hour files, awkward lines included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import as_bag
from trafficrank.functions.lines import line_problem, parse_lines

CASES = [
    ('a2 "Quoted" 4 0', ("a2", "Quoted", 4, 0)),
    ('a3 "Open_quote 5 0', ("a3", "Open_quote 5 0", None, None)),
    ('a4 Mid"dle 6 0', ("a4", 'Mid"dle', 6, 0)),
    ("a6 Short", ("a6", "Short", None, None)),
    ("a7 Long 8 0 extra", ("a7", "Long", 8, 0)),
    ("a8  9 0", ("a8", None, 9, 0)),
    ("a9 Bad x 0", ("a9", "Bad", None, 0)),
    ("b1 Two words 10 0", ("b1", "Two", None, 10)),
    ("b3 null 12 0", ("b3", "null", 12, 0)),
    ("#b4 Hash 13 0", ("#b4", "Hash", 13, 0)),
    ("b5 Neg -2 0", ("b5", "Neg", -2, 0)),
    ("b6 Big 99999999999999999999 0", ("b6", "Big", None, 0)),
    ("b7 a,b 14 0", ("b7", "a,b", 14, 0)),
    ('"" Emptydom 15 0', (None, "Emptydom", 15, 0)),
    ("b9 Žluť_東京 16 0", ("b9", "Žluť_東京", 16, 0)),
    ('c1 "Two words" 3 0', ("c1", "Two words", 3, 0)),
    ("c2 Trail 3 0 ", ("c2", "Trail", 3, 0)),
    ("c3 CR 3 0\r", ("c3", "CR", 3, 0)),
]


def test_awkward_lines_parse_permissively(spark):
    lines = spark.createDataFrame([(text, "f") for text, _ in CASES] + [("", "f"), ("\r", "f")], "line string, source_file string")
    parsed = parse_lines(lines)
    assert parsed.columns == ["domain_code", "page_title", "count_views", "total_response_size", "source_file"]
    assert as_bag(tuple(r)[:4] for r in parsed.collect()) == as_bag(expected for _, expected in CASES)


def test_line_problems_in_order(spark):
    rows = [("", "empty"), ("\r", "empty"), ("a b 1", "bad_shape"), ("a  1 0", "bad_shape"), ("a b 1 0 ", "bad_shape"),
            ("a b x 0", "bad_number"), ("a b 1 +2", "bad_number"), ("a b 99999999999999999999 0", "bad_number"),
            ("a b -1 0", None), ('a "b" 1 0', None), ("a b 1 0\r", None)]
    df = spark.createDataFrame([(t,) for t, _ in rows], "line string")
    got = [r.p for r in df.select(line_problem(F.col("line")).alias("p")).collect()]
    assert got == [p for _, p in rows]
