"""Raw hour files and blacklist files.

Hour files are gzip text, one view per line, at
``<root>/YYYY/YYYY-MM/pageviews-YYYYMMDD-HH0000.gz``. They are read by exact
path, never by a glob over a shared folder, so a missing hour fails the run
instead of giving a partial period. Gzip files cannot be split, so one task
reads each file; reading many hours in one job keeps all cores busy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank import session
from trafficrank.functions.lines import CSV_OPTIONS, parse_lines, strip_cr
from trafficrank.functions.periods import hour_file_name, hour_of_file


def hour_paths(source_root: str, hours: Iterable[dt.datetime]) -> list[str]:
    root = source_root.rstrip("/")
    return [f"{root}/{hour_file_name(h)}" for h in hours]


def relative_source(spark: SparkSession, source_root: str):
    """``_metadata.file_path`` relative to ``source_root``: the ``source_file`` of each line."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = str(fs.makeQualified(root).toString()).rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def read_lines(spark: SparkSession, paths: list[str], source_root: str) -> DataFrame:
    """Raw lines with ``source_file`` relative to ``source_root``."""
    rel = relative_source(spark, source_root)
    return spark.read.text(paths).select(F.col("value").alias("line"), rel.alias("source_file"))


def read_hour_files(
    spark: SparkSession,
    source_root: str,
    hours: Iterable[dt.datetime],
    require_all: bool = True,
) -> DataFrame:
    """Parsed views of the given hours, with ``source_file`` and ``hour``.

    Raises ``FileNotFoundError`` naming the missing files when ``require_all``
    is set and any hour has no file.
    """
    hours = list(hours)
    paths = hour_paths(source_root, hours)
    missing = [p for p in paths if not session.exists(spark, p)]
    if missing and require_all:
        raise FileNotFoundError(f"missing hour files: {missing}")
    present = [p for p in paths if p not in set(missing)]
    if not present:
        raise FileNotFoundError(f"no hour file found below {source_root}")
    views = parse_lines(read_lines(spark, present, source_root))
    return views.withColumn("hour", hour_of_file(F.col("source_file")))


def read_blacklist_file(spark: SparkSession, path: str) -> DataFrame:
    """A space-separated ``domain_code page_title`` file, parsed like hour files."""
    lines = spark.read.text(path)
    text = strip_cr(F.col("value"))
    pair = F.from_csv(text, "domain_code STRING, page_title STRING", CSV_OPTIONS).alias("b")
    return lines.where(text != "").select(pair).select("b.domain_code", "b.page_title")
