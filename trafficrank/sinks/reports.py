"""Writing reports under a period layout.

A report root holds one directory per period,
``format=csv/year=YYYY/month=MM/day=DD`` plus ``/hour=HH`` for hourly reports.
All periods of a job are written by one partitioned write: rows are
hash-partitioned by the period so each period lands in one task and one file,
written in parallel with the others, and sorted inside the file by domain,
then views descending. The write uses dynamic partition overwrite, so only the
periods in the data are replaced and every other period is left untouched.

Spark's writer puts no marker into each partition directory, so the marker of
each period is written after the write has committed. A period without rows
still gets a header-only file and a marker. A finished report that is written
again first gives way to a header-only file without a marker, so that a rerun
which fails leaves a period that counts as not done.
"""

from __future__ import annotations

import datetime as dt
import gzip
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank import session
from trafficrank.functions.periods import MARKER, partition_columns, period_dir
from trafficrank.operators.ranking import report_order

REPORT_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Markers go into each period directory instead of the root.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class MixedGrainError(RuntimeError):
    """Daily and hourly reports must not share a root: a day directory is the parent of its hours."""


def check_root_grain(spark: SparkSession, output_root: str, grain: str) -> None:
    """Refuse to write reports of one grain into a root that holds the other."""
    base = f"{output_root.rstrip('/')}/format=csv/year=*/month=*/day=*"
    if grain == "day" and session.glob(spark, f"{base}/hour=*"):
        raise MixedGrainError(f"{output_root} holds hourly reports; write daily reports to their own root")
    if grain == "hour" and session.glob(spark, f"{base}/part-*"):
        raise MixedGrainError(f"{output_root} holds daily reports; write hourly reports to their own root")


def _header_gzip(columns: Sequence[str]) -> bytes:
    return gzip.compress((",".join(columns) + "\n").encode("utf-8"), mtime=0)


def _withdraw_reports(spark: SparkSession, output_root: str, grain: str, periods: Iterable[dt.datetime], columns: Sequence[str]) -> None:
    """Replace the finished reports among ``periods``, markers included, by header-only files, in one write."""
    finished = [(p,) for p in periods if session.exists(spark, f"{output_root}/{period_dir(p, grain)}/{MARKER}")]
    if not finished:
        return
    parts = ["year", "month", "day"] + (["hour"] if grain == "hour" else [])
    headers = spark.createDataFrame(finished, "period_start timestamp_ntz").select(
        *partition_columns(F.col("period_start"), grain), F.lit(",".join(columns)).alias("value")
    )
    (
        headers.repartition(*parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .partitionBy(*parts)
        .text(f"{output_root}/format=csv")
    )


def write_period_reports(
    spark: SparkSession,
    report: DataFrame,
    output_root: str,
    grain: str,
    periods: Iterable[dt.datetime],
    columns: Sequence[str],
    order: Sequence,
    compression: str = "gzip",
) -> list[str]:
    """Write ``report`` (with ``period_start``) as one sorted CSV per period, then the markers.

    ``periods`` are all the periods this run is responsible for; those without
    rows get a header-only file. Returns the directories written.
    """
    periods = sorted(set(periods))
    if not periods:
        return []
    check_root_grain(spark, output_root, grain)
    root = output_root.rstrip("/")
    _withdraw_reports(spark, root, grain, periods, columns)
    parts = partition_columns(F.col("period_start"), grain)
    part_names = ["year", "month", "day"] + (["hour"] if grain == "hour" else [])
    framed = report.select(*parts, *columns, "period_start")
    (
        framed.repartition(*part_names)
        .sortWithinPartitions(*part_names, *order)
        .select(*part_names, *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .options(**REPORT_CSV_OPTIONS)
        .partitionBy(*part_names)
        .csv(f"{root}/format=csv")
    )
    written = {r[0] for r in report.select("period_start").distinct().collect()}
    suffix = ".csv.gz" if compression == "gzip" else ".csv"
    dirs = []
    for p in periods:
        d = f"{root}/{period_dir(p, grain)}"
        if p not in written:
            _write_empty(spark, d, columns, compression, suffix)
        session.touch(spark, f"{d}/{MARKER}")
        dirs.append(d)
    return dirs


def _write_empty(spark: SparkSession, directory: str, columns: Sequence[str], compression: str, suffix: str) -> None:
    """A header-only report for a period without rows."""
    if session.glob(spark, f"{directory}/part-*"):
        # An earlier report of the period exists: let Spark replace the directory.
        empty = spark.createDataFrame([], ", ".join(f"`{c}` STRING" for c in columns))
        (
            empty.coalesce(1).write.mode("overwrite").option("compression", compression)
            .options(**REPORT_CSV_OPTIONS).csv(directory)
        )
        return
    data = _header_gzip(columns) if compression == "gzip" else (",".join(columns) + "\n").encode("utf-8")
    session.write_bytes(spark, f"{directory}/part-00000-empty{suffix}", data)


def write_parquet_reports(
    spark: SparkSession, report_of: Callable[[DataFrame], DataFrame], output_root: str, hours: Iterable[dt.datetime]
) -> DataFrame:
    """Write the reports of those ``hours`` that have no marker yet as Parquet, then their markers.

    ``report_of`` gives the report for a table of hours (``hour``). Each hour has one file, sorted by
    domain, then views descending. Returns every report below ``output_root``. An hour without
    report rows gets its marker alone.
    """
    base = f"{output_root.rstrip('/')}/format=parquet"
    done = {p.split("/format=parquet/")[1] for p in session.glob(spark, f"{base}/year=*/month=*/day=*/hour=*/{MARKER}")}
    markers = {h: f"{period_dir(h, 'hour').removeprefix('format=csv/')}/{MARKER}" for h in hours}
    pending = sorted(h for h, marker in markers.items() if marker not in done)
    report = report_of(spark.createDataFrame([(h,) for h in pending], "hour timestamp_ntz"))
    session.mkdirs(spark, base)
    if pending:
        parts = ["year", "month", "day", "hour"]
        (
            report.select(*partition_columns(F.col("period_start"), "hour"), *report.columns)
            .repartition(*parts)
            .sortWithinPartitions(*parts, *report_order())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .partitionBy(*parts)
            .parquet(base)
        )
        for h in pending:
            session.touch(spark, f"{base}/{markers[h]}")
    return spark.read.schema(report.schema).parquet(base).select(*report.columns)


def write_single_csv(df: DataFrame, path: str, order: Sequence, compression: str = "none") -> None:
    """One sorted CSV file with a header in ``path``, replacing what was there."""
    (
        df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite")
        .option("compression", compression).option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
