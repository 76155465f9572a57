"""Analyses built on the clean history and its daily reports.

The daily report of a date is the top-25 with ties per domain, ranked from the
summed raw rows of that date. Comparisons between dates join reports on
``(domain_code, page_title)`` and the date shifted by one; the reports are
small next to the history, so these joins move little data.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficrank import session
from trafficrank.functions.periods import hour_index, hour_of_file, ntz_lit, parse_iso_param
from trafficrank.operators.cleaning import drop_blacklisted, flag_blacklisted
from trafficrank.operators.ranking import DEFAULT_TOP_N, rank_table, top_pages
from trafficrank.plans.history import clean_history, period_top_pages, period_totals
from trafficrank.sources.tables import blacklist, history, read_table


def daily_reports(clean: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Daily top-n with ties for every date, with ``day`` as a DATE column."""
    return period_top_pages(clean, "day", n).withColumn("day", F.col("period_start").cast("date"))


def _named_pages(df: DataFrame) -> DataFrame:
    return df.where(F.col("domain_code").isNotNull() & F.col("page_title").isNotNull())


def _shifted(report: DataFrame, alias: str) -> DataFrame:
    """A report keyed by the date after its own, to meet the next date's report."""
    return report.select(
        F.date_add("day", 1).alias("day"), "domain_code", "page_title", F.col("domain_rank").alias(alias)
    )


def daily_rank_movers(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Pages in a domain's daily report on two consecutive dates, with how far the rank moved."""
    today = session.materialise(_named_pages(daily_reports(clean_history(spark, tables_dir), n)))
    before = _shifted(today, "prev_rank")
    both = today.join(before, ["day", "domain_code", "page_title"])
    return both.select(
        "day",
        "domain_code",
        "page_title",
        F.col("domain_rank").alias("rank"),
        "prev_rank",
        (F.col("prev_rank") - F.col("domain_rank")).alias("rank_change"),
    )


def daily_new_entrants(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Pages in a date's report that were absent from the previous date's report.

    Only dates whose previous date has any rows in the history are compared.
    """
    raw = history(spark, tables_dir)
    today = session.materialise(_named_pages(daily_reports(drop_from(raw, spark, tables_dir), n)))
    before = _shifted(today, "prev_rank")
    days_with_rows = raw.select(F.date_add(F.col("hour").cast("date"), 1).alias("day")).distinct()
    fresh = today.join(before, ["day", "domain_code", "page_title"], "left_anti")
    return fresh.join(days_with_rows, "day", "left_semi").select(
        "day", "domain_code", "page_title", "count_views", "domain_rank"
    )


def drop_from(raw: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """``raw`` without blacklisted pages."""
    return drop_blacklisted(raw, blacklist(spark, tables_dir))


def daily_vs_hourly_top_gap(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Pages in a daily report that ranked in no single hour's top ``n`` of that date.

    ``best_hourly_rank`` is the page's best rank over the date's hours, where the
    hourly rank is 1 + the number of pages of the domain with a larger total in
    that hour.
    """
    # Daily totals are the sums of the uncut hourly totals, so one aggregation
    # of the raw rows feeds both rankings; it is materialised once because
    # three branches of the plan read it.
    hourly = session.materialise(period_totals(clean_history(spark, tables_dir), "hour"))
    daily_totals = hourly.groupBy(F.col("period_start").cast("date").cast("timestamp_ntz").alias("period_start"),
                                  "domain_code", "page_title").agg(F.sum("count_views").alias("count_views"))
    daily = _named_pages(
        top_pages(daily_totals, n, ["period_start"]).withColumn("day", F.col("period_start").cast("date"))
    )
    hourly = hourly.where(F.col("domain_code").isNotNull())
    # Hourly ranks only for the pages of the daily reports, looked up in the
    # rank table of each hour and domain instead of ranking every page.
    ranks = rank_table(hourly, ["period_start", "domain_code"]).withColumnRenamed("domain_rank", "hour_rank")
    candidates = hourly.withColumn("day", F.col("period_start").cast("date")).join(
        daily.select("day", "domain_code", "page_title"), ["day", "domain_code", "page_title"], "left_semi"
    )
    r = ranks.alias("r")
    c = candidates.alias("c")
    looked_up = c.join(
        r,
        (F.col("c.period_start") == F.col("r.period_start"))
        & (F.col("c.domain_code") == F.col("r.domain_code"))
        & F.col("c.count_views").eqNullSafe(F.col("r.count_views")),
    )
    best = looked_up.groupBy(F.col("c.day").alias("day"), F.col("c.domain_code").alias("domain_code"),
                             F.col("c.page_title").alias("page_title")).agg(F.min("r.hour_rank").alias("best_hourly_rank"))
    return (
        daily.join(best, ["day", "domain_code", "page_title"])
        .where(F.col("best_hourly_rank") > n)
        .select("day", "domain_code", "page_title", "count_views", "domain_rank", "best_hourly_rank")
    )


def title_cross_domain_top(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N, min_domains: int = 3) -> DataFrame:
    """Titles in the daily report of at least ``min_domains`` domains on the same date."""
    daily = _named_pages(daily_reports(clean_history(spark, tables_dir), n))
    return (
        daily.groupBy("day", "page_title")
        .agg(F.count_distinct("domain_code").alias("domains"), F.min("domain_rank").alias("best_rank"))
        .where(F.col("domains") >= min_domains)
        .select("day", "page_title", "domains", "best_rank")
    )


def tie_overflow_domains(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Domain-days whose report with ties holds more than ``n`` pages."""
    daily = daily_reports(clean_history(spark, tables_dir), n)
    return (
        daily.groupBy("day", "domain_code")
        .agg(F.count("*").alias("report_rows"), F.min("count_views").alias("cutoff_views"))
        .where(F.col("report_rows") > n)
    )


def rank_policy_row_counts(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Report sizes per domain and date under rank, dense rank and row number with cutoff ``n``.

    All three follow from the number of pages per distinct total, so no page is ranked.
    """
    totals = period_totals(clean_history(spark, tables_dir), "day")
    day = F.col("period_start").cast("date").alias("day")
    pages = totals.groupBy(day, "domain_code", "count_views").agg(F.count("*").alias("pages"))
    down = Window.partitionBy("day", "domain_code").orderBy(F.col("count_views").desc_nulls_last())
    larger = F.coalesce(F.sum("pages").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = pages.withColumn("larger", larger).withColumn("dense", F.row_number().over(down))
    return ranked.groupBy("day", "domain_code").agg(
        F.sum(F.when(F.col("larger") < n, F.col("pages"))).alias("rank_rows"),
        F.sum(F.when(F.col("dense") <= n, F.col("pages"))).alias("dense_rows"),
        F.least(F.sum("pages"), F.lit(n).cast("bigint")).alias("exact_rows"),
    )


def long_tail_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain and date, how many pages got exactly one view in total.

    Rows without a title are no page; a domain that has only such rows on a date has 0 pages.
    """
    totals = period_totals(clean_history(spark, tables_dir), "day").where(F.col("domain_code").isNotNull())
    titled = F.col("page_title").isNotNull()
    out = totals.groupBy(F.col("period_start").cast("date").alias("day"), "domain_code").agg(
        F.count("page_title").alias("pages"), F.count_if(titled & (F.col("count_views") == 1)).alias("single_view_pages")
    )
    return out.withColumn(
        "single_share",
        F.when(F.col("pages") == 0, F.lit(0.0)).otherwise(F.col("single_view_pages") / F.col("pages")),
    )


def domain_top_share(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Share of each domain's daily views that its top-n report holds."""
    totals = session.materialise(
        period_totals(clean_history(spark, tables_dir), "day").where(F.col("domain_code").isNotNull())
    )
    all_views = totals.groupBy("period_start", "domain_code").agg(F.sum("count_views").alias("total_views"))
    top = (
        top_pages(totals, n, ["period_start"])
        .groupBy("period_start", "domain_code")
        .agg(F.sum("count_views").alias("top_views"))
    )
    out = all_views.where(F.col("total_views").isNotNull()).join(top, ["period_start", "domain_code"], "left")
    return out.select(
        F.col("period_start").cast("date").alias("day"),
        "domain_code",
        "total_views",
        "top_views",
        F.when(F.col("total_views") == 0, F.lit(None)).otherwise(F.col("top_views") / F.col("total_views")).alias("top_share"),
    )


def daily_top_set_stability(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Jaccard index of each domain's report titles on a date and on the date before."""
    daily = session.materialise(
        _named_pages(daily_reports(clean_history(spark, tables_dir), n)).select("day", "domain_code", "page_title")
    )
    sizes = daily.groupBy("day", "domain_code").agg(F.count("*").alias("size"))
    prev_sizes = sizes.select(F.date_add("day", 1).alias("day"), "domain_code", F.col("size").alias("prev_size"))
    kept = (
        daily.join(daily.select(F.date_add("day", 1).alias("day"), "domain_code", "page_title"),
                   ["day", "domain_code", "page_title"])
        .groupBy("day", "domain_code")
        .agg(F.count("*").alias("kept"))
    )
    pairs = sizes.join(prev_sizes, ["day", "domain_code"]).join(kept, ["day", "domain_code"], "left")
    k = F.coalesce(F.col("kept"), F.lit(0)).cast("bigint")
    return pairs.select(
        "day", "domain_code", k.alias("kept"), (k / (F.col("size") + F.col("prev_size") - k)).alias("jaccard")
    )


def page_report_days(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """For each page ever in a daily report: on how many dates, its best rank and first date."""
    daily = _named_pages(daily_reports(clean_history(spark, tables_dir), n))
    return daily.groupBy("domain_code", "page_title").agg(
        F.count("*").alias("days"), F.min("domain_rank").alias("best_rank"), F.min("day").alias("first_day")
    )


def domain_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, rows and distinct pages per domain and hour after the blacklist."""
    clean = clean_history(spark, tables_dir).where(F.col("hour").isNotNull())
    return clean.groupBy(F.col("hour").alias("period_start"), "domain_code").agg(
        F.sum("count_views").alias("views"),
        F.count("*").alias("row_count"),
        F.count_distinct("page_title").alias("distinct_pages"),
    )


def domain_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, rows, distinct pages and hours with data per domain and date after the blacklist."""
    clean = clean_history(spark, tables_dir).where(F.col("hour").isNotNull())
    return clean.groupBy(F.col("hour").cast("date").alias("day"), "domain_code").agg(
        F.sum("count_views").alias("views"),
        F.count("*").alias("row_count"),
        F.count_distinct("page_title").alias("distinct_pages"),
        F.count_distinct("hour").cast("int").alias("hours"),
    )


# A domain code is mobile when a label after the first is "m"; the site drops that label.
_MOBILE_LABEL = r"^([^.]*(?:\.[^.]*)*?)\.m(\.|$)"


def mobile_share_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and date, views on the mobile site against the desktop site after the blacklist."""
    clean = clean_history(spark, tables_dir).where(F.col("domain_code").isNotNull() & F.col("hour").isNotNull())
    code = F.col("domain_code")
    mobile = code.rlike(_MOBILE_LABEL)
    site = F.when(mobile, F.regexp_replace(code, _MOBILE_LABEL, "$1$2")).otherwise(code)
    out = clean.groupBy(F.col("hour").cast("date").alias("day"), site.alias("site")).agg(
        F.coalesce(F.sum(F.when(~mobile, F.col("count_views"))), F.lit(0)).alias("desktop_views"),
        F.coalesce(F.sum(F.when(mobile, F.col("count_views"))), F.lit(0)).alias("mobile_views"),
    )
    both = F.col("mobile_views") + F.col("desktop_views")
    return out.withColumn("mobile_share", F.when(both == 0, F.lit(None)).otherwise(F.col("mobile_views") / both))


def traffic_cube(views: DataFrame, blocked: DataFrame) -> DataFrame:
    """Views and pages by date, language, project and access mode, with all subtotals of a date.

    Rows are summed per date and page first. A page belongs to one domain, and a domain to one combination, so
    the pages of a subtotal are the sum of those below it and no distinct count has to multiply the rows.
    """
    # The date is cut out as text and parsed on the totals.
    label = F.substring(F.substring_index("source_file", "pageviews-", -1), 1, 8).alias("label")
    clean = drop_blacklisted(views, blocked).where(F.col("domain_code").isNotNull())
    pages = clean.groupBy(label, "domain_code", "page_title").agg(F.sum("count_views").alias("views"))
    domains = pages.groupBy("label", "domain_code").agg(F.sum("views").alias("views"), F.count("page_title").alias("pages"))
    day = hour_of_file(F.concat(F.lit("pageviews-"), F.col("label"), F.lit("-00"))).cast("date")
    later = F.slice(F.split("domain_code", r"\."), 2, 1 << 30)
    parts = domains.select(
        day.alias("day"),
        F.substring_index("domain_code", ".", 1).alias("language"),
        F.array_join(F.filter(later, lambda x: x != "m"), ".").alias("project"),
        F.when(F.array_contains(later, "m"), "mobile").otherwise("desktop").alias("access"),
        "views",
        "pages",
    ).where(F.col("day").isNotNull())
    split = ["language", "project", "access"]
    sets = [["day", *kept] for size in range(4) for kept in combinations(split, size)]
    cube = parts.groupingSets([[F.col(c) for c in kept] for kept in sets], "day", *split)
    return cube.agg(F.coalesce(F.sum("views"), F.lit(0)).alias("views"), F.sum("pages").alias("pages"))


def daily_traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic by language, project and access mode with all subtotals, after the blacklist."""
    return traffic_cube(read_table(spark, tables_dir, "pageviews"), blacklist(spark, tables_dir))


def hourly_spike_pages(
    spark: SparkSession,
    tables_dir: str,
    since: str = "2024-03-02T00:00",
    min_views: int = 1000,
    factor: float = 10.0,
) -> DataFrame:
    """Page-hours with at least ``min_views`` and ``factor`` times the page's average of the 24 hours before.

    The average is over the 24 preceding clock hours, an absent hour counting 0;
    it is a range window over the hour, so a page's hours are ordered once.
    """
    totals = period_totals(clean_history(spark, tables_dir), "hour").where(
        F.col("domain_code").isNotNull() & F.col("page_title").isNotNull()
    )
    w = Window.partitionBy("domain_code", "page_title").orderBy(hour_index(F.col("period_start"))).rangeBetween(-24, -1)
    with_prev = totals.withColumn(
        "prev_avg", F.coalesce(F.sum("count_views").over(w), F.lit(0)).cast("double") / 24.0
    )
    return with_prev.where(
        (F.col("period_start") >= ntz_lit(parse_iso_param(since)))
        & (F.col("count_views") >= min_views)
        & (F.col("count_views") >= F.lit(factor) * F.col("prev_avg"))
    ).select("period_start", "domain_code", "page_title", "count_views", "prev_avg")


def page_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last hour, hours present and total views of every page in the clean history."""
    clean = _named_pages(clean_history(spark, tables_dir))
    return clean.groupBy("domain_code", "page_title").agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.count_distinct("hour").alias("hours"),
        F.sum("count_views").alias("views"),
    )


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average views per domain for each hour of the day, over the hours present in the history."""
    raw = history(spark, tables_dir)
    clean = drop_from(raw, spark, tables_dir).where(F.col("domain_code").isNotNull() & F.col("hour").isNotNull())
    # At most 24 rows: how many distinct hours of each hour of day the history has.
    hours_per_slot = (
        raw.where(F.col("hour").isNotNull())
        .groupBy(F.hour("hour").alias("hour_of_day"))
        .agg(F.count_distinct("hour").alias("slots"))
    )
    views = clean.groupBy("domain_code", F.hour("hour").alias("hour_of_day")).agg(F.sum("count_views").alias("views"))
    return views.join(F.broadcast(hours_per_slot), "hour_of_day").select(
        "domain_code",
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "views",
        (F.col("views") / F.col("slots")).alias("avg_views"),
    )


def response_bytes_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes served per domain and date, from the size column the reports drop."""
    clean = clean_history(spark, tables_dir).where(F.col("hour").isNotNull())
    return clean.groupBy(F.col("hour").cast("date").alias("day"), "domain_code").agg(
        F.sum("total_response_size").alias("bytes"),
        F.count_if(F.col("total_response_size") > 0).alias("sized_rows"),
        F.count("*").alias("rows"),
    )


def distinct_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct domains of the raw history and of the rows left after the blacklist, in one pass."""
    flagged = flag_blacklisted(history(spark, tables_dir).select("domain_code", "page_title"), blacklist(spark, tables_dir))
    return flagged.agg(
        F.count_distinct("domain_code").alias("raw_domains"),
        F.count_distinct(F.when(~F.col("blacklisted"), F.col("domain_code"))).alias("clean_domains"),
    )


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw views, the blacklist and the cleaned views, in one row."""
    blocked = blacklist(spark, tables_dir)
    flagged = flag_blacklisted(history(spark, tables_dir).select("domain_code", "page_title"), blocked)
    counts = flagged.agg(
        F.count("*").alias("raw_rows"), F.count_if(~F.col("blacklisted")).alias("clean_rows")
    )
    return counts.select(
        "raw_rows", blocked.select(F.count("*")).scalar().alias("blacklist_rows"), "clean_rows"
    )


STAGE_VIEWS = {
    "pageviews_raw": "raw view rows with their hour",
    "pageviews_blacklist": "the blacklist as stored",
    "pageviews_clean": "view rows left after the blacklist",
    "pageviews_totals": "views summed per hour and page",
    "pageviews_report": "hourly top-25 per domain with ties",
}


def register_stage_views(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> dict[str, DataFrame]:
    """Expose each report stage as a session temporary view for SQL users."""
    raw = history(spark, tables_dir)
    blocked = blacklist(spark, tables_dir)
    clean = drop_blacklisted(raw, blocked)
    totals = period_totals(clean, "hour")
    report = top_pages(totals, n, ["period_start"])
    stages = {
        "pageviews_raw": raw,
        "pageviews_blacklist": blocked,
        "pageviews_clean": clean,
        "pageviews_totals": totals,
        "pageviews_report": report,
    }
    for name, df in stages.items():
        df.createOrReplaceTempView(name)
    return stages


def stage_sql_views(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Register the stage views and summarise each through SQL: rows and distinct domains."""
    register_stage_views(spark, tables_dir, n)
    parts = [
        f"SELECT '{name}' AS view_name, '{about}' AS stage, COUNT(*) AS row_count, "
        f"COUNT(DISTINCT domain_code) AS domains FROM {name}"
        for name, about in STAGE_VIEWS.items()
    ]
    return spark.sql(" UNION ALL ".join(parts))

