"""Parsing and checking the raw lines of hour files.

A line is ``domain_code page_title count_views total_response_size`` with single
spaces. Parsing is Spark's CSV parser with a space separator, applied to the
line column with ``from_csv`` so it runs in the JVM and keeps the other columns
of the row. That gives the permissive rules the job has always had: enclosing
double quotes are removed and a quoted field may hold spaces, an unclosed quote
takes the rest of the line, empty or ``""`` fields and missing fields are null,
fields past the fourth are ignored, and a value that is not a BIGINT is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficrank.schemas import VIEWS_DDL

CSV_OPTIONS = {"sep": " ", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}

# A clean line: exactly four non-empty fields separated by single spaces.
CLEAN_SHAPE = r"^[^ ]+ [^ ]+ [^ ]+ [^ ]+$"
INTEGER_TEXT = r"^-?[0-9]+$"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse a column of raw lines into the four view columns.

    Other columns of ``lines`` are kept after the view columns; empty lines
    give no row.
    """
    keep = [c for c in lines.columns if c != line_col]
    text = strip_cr(F.col(line_col))
    parsed = F.from_csv(text, VIEWS_DDL, CSV_OPTIONS).alias("v")
    return (
        lines.where(text != "")
        .select(parsed, *keep)
        .select("v.domain_code", "v.page_title", "v.count_views", "v.total_response_size", *keep)
    )


def _is_bigint_text(field: Column) -> Column:
    return field.rlike(INTEGER_TEXT) & field.try_cast("bigint").isNotNull()


def line_problem(line: Column) -> Column:
    """Why a line is not in the clean four-field form: 'empty', 'bad_shape', 'bad_number' or null."""
    text = strip_cr(line)
    fields = F.split(text, " ", -1)
    third, fourth = F.get(fields, 2), F.get(fields, 3)
    return (
        F.when(text == "", F.lit("empty"))
        .when(~text.rlike(CLEAN_SHAPE), F.lit("bad_shape"))
        .when(~(_is_bigint_text(third) & _is_bigint_text(fourth)), F.lit("bad_number"))
    )
