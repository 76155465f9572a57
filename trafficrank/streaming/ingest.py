"""Continuous ingest of landed hour files into an hour-partitioned Parquet table.

The Parquet file sink records committed files in its ``_spark_metadata`` log,
and the file source checkpoint records consumed input files, so each landed
line is written exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from trafficrank.functions.periods import partition_columns
from trafficrank.plans.ingest import PARSED_COLUMNS
from trafficrank.streaming.landing import landed_views


def parse_to_parquet_stream(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start a stream appending parsed landed rows to Parquet partitioned by year, month, day, hour."""
    rows = landed_views(spark, landing_root, max_files_per_trigger)
    out = rows.select(*PARSED_COLUMNS, *partition_columns(F.col("period_start"), "hour"))
    writer = (
        out.writeStream.format("parquet")
        .partitionBy("year", "month", "day", "hour")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_root)


def read_ingested(spark: SparkSession, output_root: str):
    """The rows the stream committed (read through the sink's log)."""
    return spark.read.parquet(output_root).select(*PARSED_COLUMNS)
