"""Schemas of the relations the jobs read and write."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One line of an hour file: "domain_code page_title count_views total_response_size".
VIEWS = StructType(
    [
        StructField("domain_code", StringType()),
        StructField("page_title", StringType()),
        StructField("count_views", LongType()),
        StructField("total_response_size", LongType()),
    ]
)
VIEWS_DDL = (
    "domain_code STRING, page_title STRING, count_views BIGINT, total_response_size BIGINT"
)

BLACKLIST = StructType(
    [
        StructField("domain_code", StringType()),
        StructField("page_title", StringType()),
    ]
)

TOTALS = StructType(
    [
        StructField("domain_code", StringType()),
        StructField("page_title", StringType()),
        StructField("count_views", LongType()),
    ]
)

# The report: the count comes before the title.
REPORT = StructType(
    [
        StructField("domain_code", StringType()),
        StructField("count_views", LongType()),
        StructField("page_title", StringType()),
        StructField("domain_rank", IntegerType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT.fields]

PERIOD_REPORT = StructType([StructField("period_start", TimestampNTZType())] + REPORT.fields)

LISTING = StructType(
    [
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampNTZType()),
    ]
)
