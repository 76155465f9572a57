"""Reports of chosen hours and days in one job: what was requested, and what has gone stale.

The periods are a table, each with its own rank cutoff. Rows are summed per period and page in one step
for all periods, and all reports are ranked from these totals together. Hourly and
daily reports go to roots of their own, so that a daily report never touches that day's hourly ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficrank import session
from trafficrank.functions.periods import from_hour_index, hour_index, hour_of_file, in_hours
from trafficrank.operators.cleaning import drop_blacklisted
from trafficrank.operators.ranking import DEFAULT_TOP_N, report_order
from trafficrank.operators.totals import page_totals
from trafficrank.plans.requests import plan_work
from trafficrank.schemas import REPORT_COLUMNS
from trafficrank.sinks.reports import write_period_reports
from trafficrank.sources.listing import marker_period
from trafficrank.sources.tables import blacklist, history, read_table

PERIOD = ["grain", "period_start"]
REPORTS = (
    "grain STRING, period_start TIMESTAMP_NTZ, domain_code STRING, count_views BIGINT, page_title STRING, domain_rank INT"
)


@dataclass(frozen=True)
class ReportRoots:
    """Where hourly and daily reports go, and the table that records failed periods."""

    hour: str
    day: str
    failures: str

    @classmethod
    def below(cls, root: str) -> ReportRoots:
        return cls(f"{root}/hourly", f"{root}/daily", f"{root}/failed")


def hours_of(periods: DataFrame) -> DataFrame:
    """``periods`` with a row for every ``hour`` in them: one of an hour, 24 of a day."""
    last = F.when(F.col("grain") == "hour", 0).otherwise(23)
    each = periods.select("*", F.explode(F.sequence(F.lit(0), last)).alias("_i"))
    return each.withColumn("hour", from_hour_index(hour_index(F.col("period_start")) + F.col("_i"))).drop("_i")


def report_periods(views: DataFrame, blocked: DataFrame, periods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reports of ``periods (grain, period_start, top_rank)``, and those that lack rows for an hour.

    ``periods`` must be stored. ``views`` have their ``source_file`` and its ``hour``. Only the hours from the first
    to the last one needed are read, and only those of complete periods are summed.
    """
    spark = periods.sparkSession
    wanted = hours_of(periods)
    first, last, most = wanted.agg(F.min("hour"), F.max(from_hour_index(hour_index(F.col("hour")) + 1)), F.max("top_rank")).first()
    if first is None:
        return spark.createDataFrame([], REPORTS), periods.withColumn("hours_present", F.lit(0).cast("long"))
    files = views.select("source_file").distinct()
    present = files.select(hour_of_file(F.col("source_file")).alias("hour"), F.lit(1).alias("held")).distinct()
    held = wanted.join(present, "hour", "left")
    counted = held.groupBy(*PERIOD, "top_rank").agg(F.count("held").alias("hours_present"), F.count("*").alias("hours"))
    counted = session.materialise(counted.withColumn("period", F.monotonically_increasing_id()))
    complete = counted.where("hours_present = hours").select("period", *PERIOD, "top_rank")

    # A few rows per hour, so every task can hold them and the views stay where they are until they are summed.
    needed = F.broadcast(hours_of(complete).select("hour", "period"))
    rows = views.where(in_hours(F.col("hour"), F.col("source_file"), first, last))
    pages = page_totals(drop_blacklisted(rows, blocked).join(needed, "hour"), ["period"])
    order = Window.partitionBy("period", "domain_code").orderBy(F.col("count_views").desc_nulls_last())
    # The fixed cutoff lets each task keep its own top pages before the shuffle; every period's own one follows.
    ranked = pages.withColumn("domain_rank", F.rank().over(order)).where(F.col("domain_rank") <= most)
    reports = ranked.join(F.broadcast(complete), "period").where("domain_rank <= top_rank").select(*PERIOD, *REPORT_COLUMNS)
    return reports, counted.where("hours_present < hours").drop("hours", "period")


def write_reports(spark: SparkSession, views: DataFrame, blocked: DataFrame, periods: DataFrame, roots: ReportRoots) -> DataFrame:
    """Write a report for each of ``periods`` and return all their rows.

    Periods that lack an hour are added to the table of failures and don't stop the others.
    """
    periods = session.materialise(periods.select(*PERIOD, "top_rank"))
    reports, failed = report_periods(views, blocked, periods)
    reports = session.materialise(reports)
    failed.withColumn("failed_at", F.current_timestamp()).write.mode("append").parquet(roots.failures)
    written = periods.join(failed, PERIOD, "left_anti")
    for grain, root in (("hour", roots.hour), ("day", roots.day)):
        starts = [r.period_start for r in written.where(F.col("grain") == grain).collect()]
        write_period_reports(spark, reports.where(F.col("grain") == grain), root, grain, starts, REPORT_COLUMNS, report_order())
    return reports


def run_requested_reports(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Work off all run requests: every hour and day still to compute, each ranked with its own cutoff."""
    periods = plan_work(read_table(spark, tables_dir, "run_requests"), read_table(spark, tables_dir, "report_files"))
    roots = ReportRoots.below(output_root or session.fresh_dir(spark, "requested-reports"))
    return write_reports(spark, history(spark, tables_dir), blacklist(spark, tables_dir), periods, roots)


def stale_periods(listing: DataFrame, views: DataFrame) -> DataFrame:
    """Finished periods with all their hours, for which rows landed after the marker was written."""
    path = F.col("path")
    markers = [
        listing.select(F.lit(grain).alias("grain"), marker_period(path, grain).alias("period_start"), "modified_at") for grain in ("hour", "day")
    ]
    done = markers[0].unionByName(markers[1]).where("period_start IS NOT NULL")
    # The hour is parsed for files and not for rows.
    files = views.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    landed = files.groupBy(hour_of_file(F.col("source_file")).alias("hour")).agg(F.max("landed_at").alias("landed_at"))
    hours = hours_of(done).join(landed, "hour", "left")
    judged = hours.groupBy(*PERIOD, "modified_at").agg(F.max("landed_at").alias("landed_at"), F.count_if(F.col("landed_at").isNull()).alias("missing"))
    return judged.where("missing = 0 AND landed_at > modified_at").select(*PERIOD)


def restate_stale_reports(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N, output_root: str | None = None) -> DataFrame:
    """Recompute finished reports that were written before all their rows had landed, and replace only these."""
    views = history(spark, tables_dir)
    periods = stale_periods(read_table(spark, tables_dir, "report_files"), views).withColumn("top_rank", F.lit(n))
    roots = ReportRoots.below(output_root or session.fresh_dir(spark, "restated-reports"))
    return write_reports(spark, views, blacklist(spark, tables_dir), periods, roots)
