"""Streaming top-page reports: per hour as files land, per day once a date is complete."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank import session
from trafficrank.functions.periods import day_start, partition_columns
from trafficrank.operators.cleaning import drop_blacklisted
from trafficrank.operators.ranking import DEFAULT_TOP_N, report_order, top_pages
from trafficrank.operators.totals import page_totals
from trafficrank.schemas import PERIOD_REPORT, REPORT_COLUMNS
from trafficrank.sinks.reports import write_period_reports
from trafficrank.streaming.landing import landed_views, run_until_done

STORED_TOTALS = "period_start TIMESTAMP_NTZ, domain_code STRING, page_title STRING, count_views BIGINT, hour STRING, batch BIGINT"


def _add_totals(batch: DataFrame, batch_id: int, totals_root: str) -> list[dt.datetime]:
    """Store the page totals of a batch by hour and batch number; returns its hours.

    A repeated batch replaces its own totals, and lines that land in a later batch join those of the earlier ones.
    """
    spark, label = batch.sparkSession, F.concat(*partition_columns(F.col("period_start"), "hour"))
    if batch_id == 0 and any(not path.endswith("=0") for path in session.glob(spark, f"{totals_root}/hour=*/batch=*")):
        raise ValueError(f"{totals_root} holds the totals of another checkpoint")
    (
        page_totals(batch.where(F.col("period_start").isNotNull()), ["period_start"])
        .select("*", label.alias("hour"), F.lit(batch_id).alias("batch"))
        .repartition("hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour", "batch")
        .parquet(totals_root)
    )
    folders = session.glob(spark, f"{totals_root}/hour=*/batch={batch_id}")
    return sorted(dt.datetime.strptime(path.split("/hour=")[1][:10], "%Y%m%d%H") for path in folders)


def _totals(spark: SparkSession, totals_root: str, hours: list[dt.datetime]) -> DataFrame:
    """The stored totals of ``hours``; only their folders are opened."""
    stored = spark.read.schema(STORED_TOTALS).parquet(totals_root)
    return stored.where(F.col("hour").isin([f"{h:%Y%m%d%H}" for h in hours])).select("period_start", "domain_code", "page_title", "count_views")


def _write_reports(spark: SparkSession, totals: DataFrame, blocked: DataFrame, output_root: str, grain: str, periods: list[dt.datetime], n: int) -> None:
    """Rank the summed ``totals`` of whole periods and write their reports."""
    clean = drop_blacklisted(totals, blocked)
    report = session.materialise(top_pages(page_totals(clean, ["period_start"]), n, ["period_start"]))
    write_period_reports(spark, report, output_root, grain, periods, REPORT_COLUMNS, report_order())


def _start(views: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool):
    writer = views.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_reports_stream(
    spark: SparkSession,
    landing_root: str,
    blocked: DataFrame,
    output_root: str,
    totals_root: str,
    checkpoint: str,
    n: int = DEFAULT_TOP_N,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start a stream writing each landed hour's top-n report with ties, with its marker.

    Each micro-batch reports the hours of the files it holds, from all their lines that have landed so far. A
    replay of a batch after a failure rewrites the same hour directories. ``totals_root`` keeps the page totals
    and belongs to one ``checkpoint``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hours = _add_totals(batch, batch_id, totals_root)
        if hours:
            _write_reports(spark, _totals(spark, totals_root, hours), blocked, output_root, "hour", hours, n)

    return _start(landed_views(spark, landing_root, max_files_per_trigger), write_batch, checkpoint, available_now)


def daily_reports_stream(
    spark: SparkSession,
    landing_root: str,
    blocked: DataFrame,
    output_root: str,
    totals_root: str,
    checkpoint: str,
    n: int = DEFAULT_TOP_N,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start a stream writing a date's top-n report once all 24 of its hour files have landed.

    Page totals are kept by hour in ``totals_root``, which belongs to one ``checkpoint``. After each batch, every date
    it touched that has all 24 hours is reported from them, so lines that land after a date's report correct it.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        days = {h.replace(hour=0) for h in _add_totals(batch, batch_id, totals_root)}
        whole = {d: [d + dt.timedelta(hours=i) for i in range(24)] for d in days}
        complete = [d for d, hours in whole.items() if all(session.exists(spark, f"{totals_root}/hour={h:%Y%m%d%H}") for h in hours)]
        if complete:
            totals = _totals(spark, totals_root, [h for d in complete for h in whole[d]])
            totals = totals.withColumn("period_start", day_start(F.col("period_start")))
            _write_reports(spark, totals, blocked, output_root, "day", complete, n)

    return _start(landed_views(spark, landing_root, max_files_per_trigger), write_batch, checkpoint, available_now)


def read_reports(spark: SparkSession, output_root: str, grain: str) -> DataFrame:
    """Every report below a root, with the period taken from its directory; none if the root has none."""
    if not session.exists(spark, f"{output_root.rstrip('/')}/format=csv"):
        return spark.createDataFrame([], PERIOD_REPORT)
    cols = ["year", "month", "day"] + (["hour"] if grain == "hour" else [])
    schema = "domain_code STRING, count_views BIGINT, page_title STRING, domain_rank INT, " + ", ".join(
        f"{c} STRING" for c in cols
    )
    reports = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("basePath", f"{output_root.rstrip('/')}/format=csv")
        .csv(f"{output_root.rstrip('/')}/format=csv")
    )
    hour = F.col("hour").cast("int") if grain == "hour" else F.lit(0)
    period = F.make_timestamp_ntz(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"), hour, F.lit(0), F.lit(0)
    )
    return reports.select(period.alias("period_start"), *REPORT_COLUMNS)


__all__ = ["hourly_reports_stream", "daily_reports_stream", "read_reports", "run_until_done"]
