"""Approximate and trend queries against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from trafficrank.functions.periods import hour_file_name
from trafficrank.plans import analytics, forecasting, sketches
from trafficrank.plans.history import clean_history, period_totals

VIEWS_SCHEMA = (
    "domain_code string, page_title string, count_views bigint, total_response_size bigint, "
    "source_file string, landed_at timestamp_ntz"
)


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def _exact_pairs(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_distinct_page_estimates(spark, tables):
    est = _exact_pairs(sketches.approx_distinct_pages(spark, tables), ["day", "domain_code"], "est_pages")
    exact = _exact_pairs(analytics.domain_daily_totals(spark, tables), ["day", "domain_code"], "distinct_pages")
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert est[key] == n
        else:
            assert abs(est[key] - n) <= 0.05 * n


def test_quantiles_are_within_rank_error(spark, tables):
    got = {(r.day, r.domain_code): r for r in sketches.approx_view_quantiles(spark, tables).collect()}
    totals = period_totals(clean_history(spark, tables), "day").where(
        F.col("domain_code").isNotNull() & F.col("count_views").isNotNull()
    )
    per_group = {}
    for r in totals.select(F.col("period_start").cast("date").alias("day"), "domain_code", "count_views").collect():
        per_group.setdefault((r.day, r.domain_code), []).append(r.count_views)
    assert got.keys() == per_group.keys()
    for key, values in per_group.items():
        values.sort()
        n = len(values)
        assert got[key].pages == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, tables):
    got = _exact_pairs(sketches.approx_heavy_hitters(spark, tables), ["domain_code", "page_title"], "est_views")
    clean = clean_history(spark, tables).where(F.col("domain_code").isNotNull() & (F.col("count_views") > 0))
    domain_total = _exact_pairs(clean.groupBy("domain_code").agg(F.sum("count_views").alias("t")), ["domain_code"], "t")
    page_sum = _exact_pairs(
        clean.where(F.col("page_title").isNotNull()).groupBy("domain_code", "page_title").agg(F.sum("count_views").alias("v")),
        ["domain_code", "page_title"], "v",
    )
    for (d, t), v in page_sum.items():
        share = v / domain_total[(d,)]
        if share >= 0.01:
            assert (d, t) in got
        if share < 0.009:
            assert (d, t) not in got
    for key, est in got.items():
        assert abs(est - page_sum[key]) <= 0.001 * domain_total[(key[0],)]


def test_trending_score_equals_hour_by_hour_recursion(spark, scratch):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1)
    hours = [start + dt.timedelta(hours=i) for i in range(48)]
    rows = []
    for page in range(40):
        for h in rng.sample(hours, 6):
            rows.append(("d" if page % 2 else "e", f"P{page:02d}", rng.choice([1, 2, 3, 50, None]), 0, hour_file_name(h), h))
    rows += [("d", "Twin_a", 4, 0, hour_file_name(hours[10]), hours[10]), ("d", "Twin_b", 4, 0, hour_file_name(hours[10]), hours[10])]
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, VIEWS_SCHEMA).write.parquet(os.path.join(folder, "pageviews.parquet"))
    spark.createDataFrame([], "domain_code string, page_title string").write.parquet(os.path.join(folder, "blocked_pages.parquet"))
    got = forecasting.ewma_trending_pages(spark, folder, "2024-03-01T00:00", "2024-03-02T23:00", n=5).collect()
    per_hour = {}
    for d, t, c, _, _, h in rows:
        per_hour.setdefault((d, t), {}).setdefault(h, 0)
        per_hour[(d, t)][h] += c or 0
    scores = {}
    for key, views in per_hour.items():
        s = 0.0
        for h in hours:
            s = 0.3 * views.get(h, 0) + 0.7 * s
        scores[key] = s
    for domain in ("d", "e"):
        ranked = sorted(((k[1], s) for k, s in scores.items() if k[0] == domain), key=lambda x: (-round(x[1], 9), x[0]))[:5]
        mine = sorted((r for r in got if r.domain_code == domain), key=lambda r: r.trend_rank)
        assert [r.page_title for r in mine] == [t for t, _ in ranked]
        for r, (_, s) in zip(mine, ranked):
            assert math.isclose(r.score, s, rel_tol=1e-9, abs_tol=1e-12)


def test_forecast_and_anomalies_are_well_formed(spark, tables):
    fc = forecasting.forecast_domain_hourly_views(spark, tables)
    rows = fc.collect()
    assert rows and all(r.forecast_views >= 0 for r in rows)
    assert len({r.forecast_hour for r in rows}) == 1
    assert fc.select("domain_code").distinct().count() == fc.count()
    anomalies = forecasting.domain_traffic_anomalies(spark, tables)
    for r in anomalies.limit(50).collect():
        assert abs(r.views - r.expected_views) >= 100
        assert r.direction == ("spike" if r.views > r.expected_views else "drop")


def test_stage_views_are_registered_for_sql(spark, tables):
    summary = {r.view_name: r.row_count for r in analytics.stage_sql_views(spark, tables).collect()}
    assert set(summary) == set(analytics.STAGE_VIEWS)
    assert spark.sql("SELECT COUNT(*) FROM pageviews_clean").first()[0] == summary["pageviews_clean"]
    assert summary["pageviews_clean"] <= summary["pageviews_raw"]


def _tables(spark, folder: str, rows: list[tuple]) -> str:
    """A table folder with the given (hour file, domain, title, views) rows and an empty blacklist."""
    views = spark.createDataFrame(rows, "source_file string, domain_code string, page_title string, count_views long")
    views.write.parquet(f"{folder}/pageviews.parquet")
    spark.createDataFrame([], "domain_code string, page_title string").write.parquet(f"{folder}/blocked_pages.parquet")
    return folder


def test_trending_scores_that_differ_slightly_are_no_tie(spark, scratch):
    from trafficrank.plans.forecasting import ewma_trending_pages

    name = "2024/2024-03/pageviews-202403{}0000.gz"
    big = 10**12
    rows = [(name.format("14-23"), "a", "Early", big), (name.format("14-23"), "a", "Late", big + 1)]
    rows += [(name.format(h), "b", page, 7) for page in ("Two", "One") for h in ("14-20", "14-22")]
    got = ewma_trending_pages(spark, _tables(spark, scratch + "/t", rows)).collect()
    ranks = {(r.domain_code, r.page_title): r.trend_rank for r in got}
    assert ranks == {("a", "Late"): 1, ("a", "Early"): 2, ("b", "One"): 1, ("b", "Two"): 2}


def test_long_tail_share_keeps_domains_without_titles(spark, scratch):
    from trafficrank.plans.analytics import long_tail_share

    file = "2024/2024-03/pageviews-20240301-050000.gz"
    rows = [(file, "a", None, 1), (file, "b", "x", 1), (file, "b", "y", 2), (file, "b", None, 1)]
    got = {r.domain_code: (r.pages, r.single_view_pages, r.single_share) for r in long_tail_share(spark, _tables(spark, scratch + "/t", rows)).collect()}
    assert got == {"a": (0, 0, 0.0), "b": (2, 1, 0.5)}


def test_outages_and_short_histories_are_scored(spark, scratch):
    name = "2024/2024-03/pageviews-202403{:02d}-{:02d}0000.gz"
    hours = [(day, hour) for day in range(1, 6) for hour in range(24)]
    rows = [(name.format(*h), "steady", "Page", 1000) for h in hours]
    rows += [(name.format(*h), "outage", "Page", 1000) for h in hours if h != (4, 7)]
    rows += [(name.format(5, hour), "new", "Page", 9000 if hour == 20 else 500) for hour in range(12, 24)]
    got = forecasting.domain_traffic_anomalies(spark, _tables(spark, scratch + "/t", rows)).collect()
    found = {(r.domain_code, r.period_start.day, r.period_start.hour, r.views, r.expected_views, r.direction) for r in got}
    assert found == {("outage", 4, 7, 0, 1000, "drop"), ("new", 5, 20, 9000, 500, "spike")}
