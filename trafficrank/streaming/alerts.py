"""Alerts for hour files that land late, raised as they land.

The stream has one row per landed file and doesn't read its lines, so empty and malformed files count
too. Keyed state remembers every hour file that has landed: an hour is judged by its first file, once, also
after a restart and when more of its lines land later. The state holds one flag per hour file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trafficrank.functions.periods import epoch_micros, from_epoch_micros, hour_of_file
from trafficrank.streaming.landing import landed_files

#: Minutes after the end of its hour from which a file is late.
LATE_AFTER = 120

ALERTS = "source_file STRING, period_start TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ, delay_minutes BIGINT"


def _first_landing(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    landed = min(int(frame["landed"].min()) for frame in frames)
    if not state.exists:
        state.update((True,))
        yield pd.DataFrame({"source_file": [key[0]], "landed": [landed]})


def late_files(files: DataFrame, late_after: int = LATE_AFTER) -> DataFrame:
    """The late ones of a stream of ``files (source_file, landed_at)``, each hour file at its first landing."""
    first = (
        files.select("source_file", epoch_micros(F.col("landed_at")).alias("landed"))
        .groupBy("source_file")
        .applyInPandasWithState(_first_landing, "source_file STRING, landed BIGINT", "seen BOOLEAN", "append", GroupStateTimeout.NoTimeout)
    )
    hour = hour_of_file(F.col("source_file"))
    delay = F.floor((F.col("landed") - epoch_micros(F.col("period_start"))) / 60_000_000) - 60
    return (
        first.withColumn("period_start", hour)
        .select("source_file", "period_start", from_epoch_micros(F.col("landed")).alias("landed_at"), delay.cast("long").alias("delay_minutes"))
        .where(F.col("delay_minutes") > late_after)
    )


def late_file_alerts_stream(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    checkpoint: str,
    late_after: int = LATE_AFTER,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start a stream that appends an alert to the Parquet table ``output_root`` for every late hour file."""
    alerts = late_files(landed_files(spark, landing_root, max_files_per_trigger), late_after)
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_root)


def read_alerts(spark: SparkSession, output_root: str) -> DataFrame:
    """The alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(output_root)
