"""Stored tables and the period columns derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank import session
from trafficrank.functions.periods import hour_of_file


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_hour(views: DataFrame, name: str = "hour", source_col: str = "source_file") -> DataFrame:
    """Add the hour each row belongs to, taken from the name of its hour file."""
    return views.withColumn(name, hour_of_file(F.col(source_col)))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored page-view history with each row's hour."""
    return with_hour(read_table(spark, tables_dir, "pageviews"))


def read_partitioned_views(spark: SparkSession, root: str) -> DataFrame:
    """View rows stored as Parquet under ``year=/month=/day=/hour=`` folders, with their ``hour``.

    This is the layout the ingest jobs write. The hour comes from the folder
    names, so a filter on it prunes whole folders before any file is opened;
    at scale this is how a one-hour run avoids scanning the history.
    """
    df = spark.read.parquet(root)
    parts = ("year", "month", "day", "hour")
    hour = F.make_timestamp_ntz(*[F.col(p).cast("int") for p in parts], F.lit(0), F.lit(0))
    keep = [c for c in df.columns if c not in parts and c != "period_start"]
    return df.select(*keep, hour.alias("hour"))


def read_written(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    """The rows stored below ``root`` with the columns of ``like``; none if nothing has been written."""
    session.mkdirs(spark, root)
    return spark.read.schema(like.schema).parquet(root).select(*like.columns)


def blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blocked_pages")
