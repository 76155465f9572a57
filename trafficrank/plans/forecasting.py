"""Trends over time: trending scores, next-hour forecasts and traffic anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficrank.functions.periods import from_hour_index, hour_index, ntz_lit, parse_iso_param
from trafficrank.operators.ranking import DEFAULT_TOP_N
from trafficrank.plans.history import clean_history
from trafficrank.session import materialise


def ewma_scores(clean: DataFrame, first_hour: dt.datetime, last_hour: dt.datetime, alpha: float = 0.3) -> DataFrame:
    """Exponentially weighted hourly score per page at ``last_hour``.

    The recursion ``s_h = alpha * v_h + (1 - alpha) * s_(h-1)`` over every clock
    hour, starting from 0, unrolls to ``sum_h alpha * v_h * (1 - alpha) ** (last - h)``,
    so only the hours with views count. They are added in hour order: pages with equal
    histories get equal scores, and the title decides between them.
    """
    rows = clean.where(
        F.col("domain_code").isNotNull()
        & F.col("page_title").isNotNull()
        & (F.col("hour") >= ntz_lit(first_hour))
        & (F.col("hour") <= ntz_lit(last_hour))
    )
    hourly = rows.groupBy("domain_code", "page_title", "hour").agg(
        F.coalesce(F.sum("count_views"), F.lit(0)).alias("v")
    )
    age = hour_index(ntz_lit(last_hour)) - hour_index(F.col("hour"))
    weight = F.lit(alpha) * F.pow(F.lit(1.0 - alpha), age)
    return hourly.groupBy("domain_code", "page_title").agg(
        F.sort_array(F.collect_list(F.struct("hour", (weight * F.col("v")).alias("part")))).alias("parts")
    ).select(
        "domain_code", "page_title", F.aggregate("parts", F.lit(0.0), lambda total, x: total + x["part"]).alias("score")
    )


def ewma_trending_pages(
    spark: SparkSession,
    tables_dir: str,
    first_hour: str = "2024-03-01T00:00",
    last_hour: str = "2024-03-14T23:00",
    alpha: float = 0.3,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """The ``n`` pages of each domain with the highest trending score at ``last_hour``."""
    scores = ewma_scores(clean_history(spark, tables_dir), parse_iso_param(first_hour), parse_iso_param(last_hour), alpha)
    w = Window.partitionBy("domain_code").orderBy(F.col("score").desc(), F.col("page_title").asc())
    return (
        scores.withColumn("trend_rank", F.row_number().over(w))
        .where(F.col("trend_rank") <= n)
        .select("domain_code", "page_title", "score", "trend_rank")
    )


def domain_hour_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total views per domain and hour after the blacklist."""
    clean = clean_history(spark, tables_dir).where(F.col("domain_code").isNotNull() & F.col("hour").isNotNull())
    return clean.groupBy("domain_code", F.col("hour").alias("period_start")).agg(
        F.coalesce(F.sum("count_views"), F.lit(0)).alias("views")
    )


def forecast_domain_hourly_views(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Next-hour forecast of each domain's views after the blacklist.

    The forecast is a seasonal mean scaled by the current level: the mean of
    the domain's views at the same hour of day over the last ``days`` days,
    times the ratio of its last 24 hours to its average day in that window.
    Hours without rows count as 0. Everything is a conditional aggregate per
    domain, so no domain's history is gathered in one place.
    """
    views = domain_hour_views(spark, tables_dir)
    last_hour = views.select(F.max("period_start")).scalar()
    target = hour_index(last_hour) + 1
    joined = views.withColumn("forecast_hour", from_hour_index(target))
    age = target - hour_index(F.col("period_start"))
    same_slot = (age % 24 == 0) & (age <= 24 * days)
    window = age <= 24 * days
    recent = age <= 24
    per_domain = joined.groupBy("domain_code", "forecast_hour").agg(
        (F.sum(F.when(same_slot, F.col("views")).otherwise(0)) / days).alias("seasonal_mean"),
        F.sum(F.when(recent, F.col("views")).otherwise(0)).alias("last_day_views"),
        (F.sum(F.when(window, F.col("views")).otherwise(0)) / days).alias("mean_day_views"),
        F.count("*").alias("history_hours"),
    )
    ratio = F.when(F.col("mean_day_views") > 0, F.col("last_day_views") / F.col("mean_day_views")).otherwise(F.lit(1.0))
    return per_domain.select(
        "domain_code",
        "forecast_hour",
        (F.col("seasonal_mean") * ratio).alias("forecast_views"),
        "seasonal_mean",
        ratio.alias("level_ratio"),
        "history_hours",
    )


def _with_absent_hours(views: DataFrame) -> DataFrame:
    """``views`` with 0 for the hours of the history, from a domain's first one on, in which it has no rows."""
    hours = views.agg(F.sort_array(F.collect_set("period_start")).alias("hours"))
    first = views.groupBy("domain_code").agg(F.min("period_start").alias("first"))
    every = first.crossJoin(F.broadcast(hours)).select(
        "domain_code", F.explode(F.filter("hours", lambda h: h >= F.col("first"))).alias("period_start")
    )
    return every.join(views, ["domain_code", "period_start"], "left").fillna(0, ["views"])


def _usual_level(views: DataFrame, keys: list[str]) -> DataFrame:
    """Median and median absolute deviation of ``x`` per ``keys``, with the number of hours behind them."""
    median = views.groupBy(*keys).agg(F.percentile_approx("x", 0.5, 10_000).alias("x_median"), F.count("*").alias("n_hours"))
    return views.join(median, keys).groupBy(*keys, "x_median", "n_hours").agg(
        F.percentile_approx(F.abs(F.col("x") - F.col("x_median")), 0.5, 10_000).alias("x_mad")
    )


def domain_traffic_anomalies(
    spark: SparkSession, tables_dir: str, threshold: float = 3.5, min_deviation: int = 100, min_days: int = 3
) -> DataFrame:
    """Hours whose views depart sharply from the domain's usual level at that hour of day.

    Hourly views are heavy-tailed, so the comparison is made on ``log1p(views)``:
    the usual level is the median of that value over the domain's history at
    the same hour of day, the spread its median absolute deviation, and the
    score the modified z-score ``0.6745 * (x - median) / MAD``. An hour is
    flagged when the score exceeds ``threshold`` in size and the views differ
    from the usual level by at least ``min_deviation``. Hours without rows count
    as 0 from the domain's first hour on, so an outage is a drop. With fewer than
    ``min_days`` days at that hour of day, the usual level is that of all the
    domain's hours. Medians are approximate percentiles, so no domain's history
    is gathered in one task.
    """
    views = _with_absent_hours(materialise(domain_hour_views(spark, tables_dir))).withColumn("slot", F.hour("period_start"))
    views = materialise(views.withColumn("x", F.log1p(F.greatest(F.col("views"), F.lit(0)).cast("double"))))
    by_slot = _usual_level(views, ["domain_code", "slot"]).where(F.col("n_hours") >= min_days)
    by_domain = _usual_level(views, ["domain_code"]).select("domain_code", F.struct("x_median", "x_mad").alias("all_hours"))
    scored = views.join(by_slot, ["domain_code", "slot"], "left").join(by_domain, "domain_code").select(
        "period_start", "domain_code", "views", "x", *[F.coalesce(c, F.col("all_hours")[c]).alias(c) for c in ("x_median", "x_mad")]
    )
    score = F.lit(0.6745) * (F.col("x") - F.col("x_median")) / F.greatest(F.col("x_mad"), F.lit(0.05))
    expected = F.round(F.expm1(F.col("x_median"))).cast("bigint")
    return (
        scored.withColumn("score", score)
        .withColumn("expected_views", expected)
        .where(
            (F.abs(F.col("score")) > threshold)
            & (F.abs(F.col("views") - F.col("expected_views")) >= min_deviation)
        )
        .select(
            "period_start",
            "domain_code",
            "views",
            "expected_views",
            F.round("score", 3).alias("score"),
            F.when(F.col("views") > F.col("expected_views"), F.lit("spike")).otherwise(F.lit("drop")).alias("direction"),
        )
    )
