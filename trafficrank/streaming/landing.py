"""Reading landed hour files as a stream.

More lines of an hour may land later in a file of their own, whose name has another minute or second.
``source_file`` is the name of the hour's first file for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trafficrank.functions.periods import file_of_hour, from_epoch_micros, hour_of_file
from trafficrank.plans.ingest import PARSED_COLUMNS
from trafficrank.functions.lines import parse_lines
from trafficrank.sources.files import relative_source

HOUR_FILE_GLOB = "pageviews-*.gz"


def hour_file_of(path: Column) -> Column:
    """The name of the hour file that a landed file belongs to; its own path if it names no hour."""
    return F.coalesce(file_of_hour(hour_of_file(path)), path)


def _reader(spark: SparkSession, kind: str, max_files_per_trigger: int | None) -> DataStreamReader:
    reader = (
        spark.readStream.format(kind)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", HOUR_FILE_GLOB)
        .option("latestFirst", "false")
    )
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader


def landed_lines(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(line, source_file)`` over every hour file below ``landing_root``.

    Files are taken oldest first by modification time, which is their landing
    order; ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    lines = _reader(spark, "text", max_files_per_trigger).load(landing_root)
    return lines.select(F.col("value").alias("line"), hour_file_of(relative_source(spark, landing_root)).alias("source_file"))


def landed_files(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream with one row per landed file: its ``source_file`` and ``landed_at``, UTC. Contents aren't read."""
    kind = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    files = _reader(spark, "binaryFile", max_files_per_trigger).schema(kind).load(landing_root)
    landed = from_epoch_micros(F.unix_micros("modificationTime"))
    return files.select(hour_file_of(relative_source(spark, landing_root)).alias("source_file"), landed.alias("landed_at"))


def landed_views(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of parsed view rows with ``source_file`` and the hour as ``period_start``."""
    parsed = parse_lines(landed_lines(spark, landing_root, max_files_per_trigger))
    return parsed.withColumn("period_start", hour_of_file(F.col("source_file"))).select(*PARSED_COLUMNS)


def run_until_done(query) -> None:
    """Wait for an available-now query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
