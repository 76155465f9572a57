"""What a report root already holds.

A period is done when its directory holds ``_SUCCESS``:
``format=csv/year=YYYY/month=MM/day=DD/hour=HH/_SUCCESS`` for an hour and the
same without ``/hour=HH`` for a day, every part zero-padded. A report file
without a marker, a ``_temporary`` leftover or an unpadded hour does not count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank import session
from trafficrank.schemas import LISTING

HOUR_MARKER = r"^format=csv/year=(\d{4})/month=(\d{2})/day=(\d{2})/hour=(\d{2})/_SUCCESS$"
DAY_MARKER = r"^format=csv/year=(\d{4})/month=(\d{2})/day=(\d{2})/_SUCCESS$"


def list_report_root(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as ``(path, size_bytes, modified_at)``, paths relative to it.

    The listing is file metadata gathered by the Spark driver, one row per
    file, like the listings a scheduler keeps of an output root.
    """
    rows = [
        (p, size, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None))
        for p, size, ms in session.list_files(spark, root)
    ]
    return spark.createDataFrame(rows, LISTING)


def marker_period(path: Column, grain: str) -> Column:
    """The period whose marker ``path`` is, or null if it is not a marker of that grain."""
    pattern = HOUR_MARKER if grain == "hour" else DAY_MARKER
    parts = [F.regexp_extract(path, pattern, i).try_cast("int") for i in range(1, 4 if grain == "day" else 5)]
    hour = parts[3] if grain == "hour" else F.lit(0)
    return F.when(
        path.rlike(pattern),
        F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], hour, F.lit(0), F.lit(0)),
    )


def done_periods(listing: DataFrame, grain: str) -> DataFrame:
    """Distinct ``period_start`` values whose marker of the given grain is listed."""
    p = marker_period(F.col("path"), grain)
    return listing.select(p.alias("period_start")).where(F.col("period_start").isNotNull()).distinct()


def is_done(listing: DataFrame, marker_path: str) -> bool:
    """Whether the listing holds exactly this marker path."""
    return listing.where(F.col("path") == marker_path).limit(1).count() > 0
