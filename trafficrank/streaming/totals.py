"""Running totals per landed hour, kept up to date while hour files arrive.

Each batch writes the sums of its own rows to a folder named by its number, and reading adds them up.
A batch that is repeated after a failure replaces its folder, and lines of an hour that land later
add to it. Now and then a batch also writes the sum of all batches so far, so that reading takes few
folders. An output table belongs to one checkpoint, as batches are numbered by it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank import session
from trafficrank.operators.cleaning import drop_blacklisted, flag_blacklisted
from trafficrank.streaming.landing import landed_views


#: Batches after which their sum is written.
SUM_EVERY = 50


def _sums(spark: SparkSession, sink_root: str, keys: Sequence[str], values: Sequence[str], before: int | None = None) -> DataFrame:
    """The totals of all batches, from the last written sum (of a batch ``before`` this one) and the batches after it."""
    written = [int(path.rsplit("=", 1)[1]) for path in session.glob(spark, f"{sink_root}/kind=sum/batch=*")]
    last = max((n for n in written if before is None or n < before), default=-1)
    kind, batch = F.col("kind"), F.col("batch")
    parts = spark.read.parquet(sink_root).where(((kind == "sum") & (batch == last)) | ((kind == "part") & (batch > last)))
    return parts.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def _write_totals(
    views: DataFrame, total: Callable[[DataFrame], DataFrame], keys: Sequence[str], sink_root: str, checkpoint: str, available_now: bool
):
    """Write the ``total`` of every batch, one row per ``keys``."""

    def write(totals: DataFrame, kind: str, batch_id: int) -> None:
        (
            totals.select("*", F.lit(kind).alias("kind"), F.lit(batch_id).alias("batch"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("kind", "batch")
            .parquet(sink_root)
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0 and any(not path.endswith("=0") for path in session.glob(spark, f"{sink_root}/kind=part/batch=*")):
            raise ValueError(f"{sink_root} holds the totals of another checkpoint")
        totals = total(batch)
        write(totals, "part", batch_id)
        if (batch_id + 1) % SUM_EVERY == 0:
            values = [c for c in totals.columns if c not in keys]
            write(_sums(spark, sink_root, keys, values, before=batch_id), "sum", batch_id)

    writer = views.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_values(spark: SparkSession, sink_root: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current totals."""
    return _sums(spark, sink_root, keys, values)


def domain_hour_totals_stream(
    spark: SparkSession,
    landing_root: str,
    blocked: DataFrame,
    sink_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start running totals of views and rows per hour and domain after the blacklist."""

    def total(batch: DataFrame) -> DataFrame:
        return drop_blacklisted(batch, blocked).groupBy("period_start", "domain_code").agg(
            F.sum("count_views").alias("views"), F.count("*").alias("row_count")
        )

    views = landed_views(spark, landing_root, max_files_per_trigger)
    return _write_totals(views, total, ["period_start", "domain_code"], sink_root, checkpoint, available_now)


def blacklist_removed_stream(
    spark: SparkSession,
    landing_root: str,
    blocked: DataFrame,
    sink_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start per-hour counts of the rows and views the blacklist removes and the rows it keeps."""
    hit = F.col("blacklisted")

    def total(batch: DataFrame) -> DataFrame:
        return flag_blacklisted(batch, blocked).groupBy("period_start").agg(
            F.count_if(hit).alias("rows_removed"),
            F.coalesce(F.sum(F.when(hit, F.col("count_views"))), F.lit(0)).alias("views_removed"),
            F.count_if(~hit).alias("rows_kept"),
        )

    views = landed_views(spark, landing_root, max_files_per_trigger)
    return _write_totals(views, total, ["period_start"], sink_root, checkpoint, available_now)
