"""Approximate answers for dashboards: distinct pages, quantiles and heavy hitters.

The sketches are mergeable aggregates, so Spark combines them map-side and a
large domain never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.plans.history import clean_history, period_totals

# log2 of the HyperLogLog register count: about 0.8% relative standard error.
# The sketch keeps exact coupon lists while the count is small.
HLL_LG_K = 14


def approx_distinct_pages(spark: SparkSession, tables_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct titles per domain and date after the blacklist (HLL sketches)."""
    clean = clean_history(spark, tables_dir).where(F.col("hour").isNotNull())
    sketches = clean.groupBy(F.col("hour").cast("date").alias("day"), "domain_code").agg(
        F.hll_sketch_agg("page_title", lg_k).alias("sketch")
    )
    return sketches.select("day", "domain_code", F.hll_sketch_estimate("sketch").cast("double").alias("est_pages"))


def approx_view_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily page totals per domain."""
    totals = period_totals(clean_history(spark, tables_dir), "day").where(
        F.col("domain_code").isNotNull() & F.col("count_views").isNotNull()
    )
    q = F.percentile_approx("count_views", [0.5, 0.9, 0.99], accuracy)
    out = totals.groupBy(F.col("period_start").cast("date").alias("day"), "domain_code").agg(
        F.count("*").alias("pages"), q.alias("q")
    )
    return out.select(
        "day", "domain_code", "pages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_heavy_hitters(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Pages holding at least ``min_share`` of their domain's positive views over the history.

    Positive counts are summed per page with map-side partial sums, then
    compared with the domain's total; the per-page sums are exact, which is
    within any error bound a sketch would allow.
    """
    clean = clean_history(spark, tables_dir).where(F.col("domain_code").isNotNull() & (F.col("count_views") > 0))
    pages = clean.where(F.col("page_title").isNotNull()).groupBy("domain_code", "page_title").agg(
        F.sum("count_views").alias("est_views")
    )
    domains = clean.groupBy("domain_code").agg(F.sum("count_views").alias("domain_views"))
    return (
        pages.join(domains, "domain_code")
        .where(F.col("est_views") >= F.lit(min_share) * F.col("domain_views"))
        .select("domain_code", "page_title", "est_views")
    )
