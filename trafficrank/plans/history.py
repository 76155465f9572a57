"""Reports over the whole stored history, every period at once.

The period is a grouping and window key, so a month of hourly reports is one
aggregation and one windowed top-n instead of 720 runs. Totals always come
from raw rows of the period: a daily ranking is never built from hourly
reports, since a page that is 26th in every hour can be first for the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank import session
from trafficrank.functions.periods import partition_columns, period_of
from trafficrank.operators.cleaning import drop_blacklisted
from trafficrank.operators.ranking import DEFAULT_TOP_N, POLICIES, number_all_pages, rank_all_pages, report_order, top_pages
from trafficrank.operators.totals import page_totals
from trafficrank.plans.ingest import range_by
from trafficrank.sinks.reports import write_parquet_reports
from trafficrank.sources.tables import blacklist, history, read_table, read_written, with_hour


def clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history with blacklisted pages removed; rows keep their ``hour``."""
    return drop_blacklisted(history(spark, tables_dir), blacklist(spark, tables_dir))


def period_totals(clean: DataFrame, grain: str) -> DataFrame:
    """Page totals per period of the given grain."""
    rows = clean.where(F.col("hour").isNotNull()).withColumn("period_start", period_of(F.col("hour"), grain))
    return page_totals(rows, ["period_start"])


def period_top_pages(clean: DataFrame, grain: str, n: int = DEFAULT_TOP_N, policy: str = "rank") -> DataFrame:
    """Top ``n`` pages per domain and period under a tie policy."""
    return top_pages(period_totals(clean, grain), n, ["period_start"], policy)


def top_pages_every_hour(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top-n report with ties for every hour of the history, as the hourly job gives each hour."""
    return period_top_pages(clean_history(spark, tables_dir), "hour", n)


def top_pages_every_day(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N, output_root: str | None = None
) -> DataFrame:
    """Daily top-n report with ties for every date, stored as Parquet partitioned by date.

    Returns the reports as read back from the written table.
    """
    report = period_top_pages(clean_history(spark, tables_dir), "day", n)
    root = output_root or session.fresh_dir(spark, "daily-top-pages")
    (
        report.select(*partition_columns(F.col("period_start"), "day"), *report.columns)
        .repartitionByRange("year", "month", "day", "domain_code")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month", "day")
        .parquet(root)
    )
    return read_written(spark, root, report)


def weekly_top_pages(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Weekly top-n with ties; weeks start Monday 00:00 and edge weeks count as they are."""
    return period_top_pages(clean_history(spark, tables_dir), "week", n)


def monthly_top_pages(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Monthly top-n with ties from the raw rows of each month."""
    return period_top_pages(clean_history(spark, tables_dir), "month", n)


def yearly_top_pages(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Yearly top-n with ties from the raw rows of each calendar year, the archive included."""
    views = read_table(spark, tables_dir, "pageviews_archive").unionByName(read_table(spark, tables_dir, "pageviews"))
    return period_top_pages(drop_blacklisted(with_hour(views), blacklist(spark, tables_dir)), "year", n)


def parquet_hourly_reports(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N, output_root: str | None = None
) -> DataFrame:
    """Top-n report with ties of every hour, stored as Parquet in the reports' period layout.

    Hours that ``output_root`` has already finished are neither computed nor written again.
    Returns all reports there as read back.
    """
    root = output_root or session.fresh_dir(spark, "parquet-reports")
    hours = [r["hour"] for r in history(spark, tables_dir).select("hour").where("hour IS NOT NULL").distinct().collect()]
    return write_parquet_reports(
        spark, lambda wanted: period_top_pages(clean_history(spark, tables_dir).join(wanted, "hour", "left_semi"), "hour", n), root, hours
    )


def dense_rank_top_pages(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Daily top pages under dense ranks (1, 2, 2, 3), keeping ranks 1 to ``n``."""
    return period_top_pages(clean_history(spark, tables_dir), "day", n, "dense")


def top_pages_exact_every_day(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Daily top ``n`` per domain without ties: at most ``n`` rows, ties broken by title."""
    return period_top_pages(clean_history(spark, tables_dir), "day", n, "exact")


def hourly_page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncut hourly totals per page after the blacklist: the input of every ranking."""
    totals = period_totals(clean_history(spark, tables_dir), "hour")
    return totals.select("period_start", "domain_code", "page_title", "count_views")


def clean_view_history(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the history without blacklisted pages, partitioned by hour; every other row kept as is.

    Returns the six original columns as read back from the written table.
    """
    raw = history(spark, tables_dir)
    columns = [c for c in raw.columns if c != "hour"]
    clean = drop_blacklisted(raw, blacklist(spark, tables_dir))
    root = output_root or session.fresh_dir(spark, "clean-history")
    parts = partition_columns(F.col("hour"), "hour")
    (
        range_by(clean, "hour").select(*columns, *parts)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 5_000_000)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month", "day", "hour")
        .parquet(root)
    )
    return read_written(spark, root, clean.select(*columns))


__all__ = [
    "POLICIES",
    "clean_history",
    "period_totals",
    "period_top_pages",
    "top_pages_every_hour",
    "top_pages_every_day",
    "weekly_top_pages",
    "monthly_top_pages",
    "yearly_top_pages",
    "parquet_hourly_reports",
    "dense_rank_top_pages",
    "top_pages_exact_every_day",
    "hourly_page_totals",
    "clean_view_history",
]


def blacklist_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history rows left after the blacklist, every column and repeat kept."""
    raw = history(spark, tables_dir)
    return drop_blacklisted(raw, blacklist(spark, tables_dir)).select(*[c for c in raw.columns if c != "hour"])


def sum_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per (domain_code, page_title) over the whole clean history."""
    return page_totals(clean_history(spark, tables_dir))


def rank_in_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of every date with its rank in the domain (ties share a rank, with gaps), uncut."""
    return rank_all_pages(period_totals(clean_history(spark, tables_dir), "day"), ["period_start", "domain_code"])


def row_number_in_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of every date numbered in its domain by views, ties broken by title, uncut."""
    return number_all_pages(period_totals(clean_history(spark, tables_dir), "day"), ["period_start", "domain_code"])


def top_n_with_ties(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Daily pages ranked ``n`` or better, ties kept."""
    return period_top_pages(clean_history(spark, tables_dir), "day", n, "rank")


def top_n_exact(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """At most ``n`` pages per domain and date, ties broken by title."""
    return period_top_pages(clean_history(spark, tables_dir), "day", n, "exact")


def sorted_report(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The hourly reports in report order: hour, domain, views descending, title."""
    return period_top_pages(clean_history(spark, tables_dir), "hour", n).orderBy(*report_order(["period_start"]))
