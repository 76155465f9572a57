"""A daily page-totals table kept current by merging newly landed hours.

The table is Parquet partitioned by day. Each day partition holds the page
totals of that day and one bookkeeping row per hour already merged into it, so
a day's totals and the record of what they contain are replaced together when
Spark commits the partition. Merging skips hours already recorded, which makes
merging the same hour twice a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank import session
from trafficrank.functions.periods import epoch_micros, hour_index
from trafficrank.operators.cleaning import drop_blacklisted
from trafficrank.plans.ingest import MAX_RECORDS_PER_FILE, parse_landed, range_by
from trafficrank.sources.tables import blacklist, read_table, with_hour

TABLE_SCHEMA = (
    "kind STRING, domain_code STRING, page_title STRING, views BIGINT, hours INT, "
    "merged_hour TIMESTAMP_NTZ, day DATE"
)

KEYS = ("day", "domain_code", "page_title")


def _read_table(spark: SparkSession, root: str) -> DataFrame:
    if session.exists(spark, root):
        return spark.read.schema(TABLE_SCHEMA).parquet(root)
    return spark.createDataFrame([], TABLE_SCHEMA)


def merged_hours(spark: SparkSession, root: str) -> DataFrame:
    return _read_table(spark, root).where(F.col("kind") == "hour").select(F.col("merged_hour").alias("hour"))


def add_views(pages: DataFrame, views: DataFrame) -> DataFrame:
    """The daily totals ``pages`` with the rows of ``views`` added, whose hours must be new to them.

    A page's new hours are bits of a number, so they are counted in the same step that sums the views.
    """
    bit = F.call_function("shiftleft", F.lit(1), F.pmod(hour_index(F.col("hour")), F.lit(24)).cast("int"))
    return (
        pages.select(*KEYS, "views", "hours", F.lit(0).alias("new_hours"))
        .unionByName(views.select(*KEYS, F.col("count_views").alias("views"), F.lit(0).alias("hours"), bit.alias("new_hours")))
        .groupBy(*KEYS)
        .agg(F.sum("views").alias("views"), (F.sum("hours") + F.bit_count(F.bit_or("new_hours"))).cast("int").alias("hours"))
    )


def merge_hours(spark: SparkSession, root: str, views: DataFrame, blocked: DataFrame) -> int:
    """Merge the hours of ``views`` (with an ``hour`` column) that the table does not hold yet.

    Returns the number of hours merged.
    """
    new_hours = views.select("hour").where(F.col("hour").isNotNull()).distinct().join(
        merged_hours(spark, root), "hour", "left_anti"
    )
    session.work_root(spark)
    new_hours = new_hours.checkpoint(eager=True)
    count = new_hours.count()
    if count == 0:
        return 0
    # One row per hour, so every task can hold them and the views stay where they are.
    rows = views.join(F.broadcast(new_hours), "hour", "left_semi")
    clean = drop_blacklisted(rows, blocked).withColumn("day", F.col("hour").cast("date"))
    days = new_hours.select(F.col("hour").cast("date").alias("day")).distinct()
    existing = _read_table(spark, root).join(F.broadcast(days), "day", "left_semi")
    pages = add_views(existing.where(F.col("kind") == "page"), clean).select(
        F.lit("page").alias("kind"), "domain_code", "page_title", "views", "hours",
        F.lit(None).cast("timestamp_ntz").alias("merged_hour"), "day",
    )
    hours = (
        existing.where(F.col("kind") == "hour").select("merged_hour", "day")
        .unionByName(new_hours.select(F.col("hour").alias("merged_hour"), F.col("hour").cast("date").alias("day")))
        .select(F.lit("hour").alias("kind"), F.lit(None).cast("string").alias("domain_code"),
                F.lit(None).cast("string").alias("page_title"), F.lit(None).cast("bigint").alias("views"),
                F.lit(None).cast("int").alias("hours"), "merged_hour", "day")
    )
    # The new state of the touched days no longer depends on the files it replaces.
    state = session.fresh_dir(spark, "merged-days")
    pages.unionByName(hours).write.parquet(state)
    (
        range_by(spark.read.schema(TABLE_SCHEMA).parquet(state), "day").write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(root)
    )
    return count


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """The current page totals: one row per (day, domain_code, page_title)."""
    return _read_table(spark, root).where(F.col("kind") == "page").select(
        "day", "domain_code", "page_title", "views", "hours"
    )


def daily_totals_merge(
    spark: SparkSession,
    tables_dir: str,
    landing_batches: int = 2,
    output_root: str | None = None,
) -> DataFrame:
    """Build the table from the history, then merge the landed hours in arrival order.

    Landed files are merged in ``landing_batches`` batches by landing time, and
    the last merge repeats every landed hour to show that a re-merged hour is
    not counted again.
    """
    root = output_root or session.fresh_dir(spark, "daily-totals")
    blocked = blacklist(spark, tables_dir)
    merge_hours(spark, root, with_hour(read_table(spark, tables_dir, "pageviews")), blocked)
    landed = read_table(spark, tables_dir, "landing_lines")
    views = parse_landed(landed.select("source_file", "line", "landed_at")).withColumnRenamed("period_start", "hour")
    arrivals = landed.select(F.percentile_approx(epoch_micros(F.col("landed_at")),
                                                 [i / landing_batches for i in range(1, landing_batches)]).alias("cuts"))
    cuts = arrivals.first()["cuts"] or []
    files = landed.groupBy("source_file").agg(F.min(epoch_micros(F.col("landed_at"))).alias("t"))
    for cut in cuts:
        early = files.where(F.col("t") <= cut).select("source_file")
        merge_hours(spark, root, views.join(early, "source_file", "left_semi"), blocked)
    merge_hours(spark, root, views, blocked)
    return daily_totals(spark, root)
