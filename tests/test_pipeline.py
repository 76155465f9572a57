"""Cleaning, summing and ranking on small hand-made rows, nulls and ties included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import as_bag
from trafficrank.operators.cleaning import drop_blacklisted
from trafficrank.operators.ranking import number_all_pages, rank_all_pages, rank_pages, top_pages
from trafficrank.operators.totals import page_totals
from trafficrank.schemas import BLACKLIST, TOTALS, VIEWS

HOUR_10 = [("xx", "Alpha", 9, 0), ("xx", "Beta", 4, 0), ("xx", "Café_d'été", 4, 0), ("xx", "Delta", 2, 0),
           ("xx", "Hidden", 50, 0), ("yy", "Hidden", 7, 0), ("yy", "Alpha", 1, 0)]
HOUR_11 = [("xx", "Alpha", 1, 0), ("xx", "Beta", 3, 0), ("xx", "Café_d'été", 3, 0), ("xx", "Delta", 3, 0),
           ("xx", "hidden", 1, 0), ("yy", "Alpha", 6, 0)]
BLOCKED = [("xx", "Hidden"), ("xx", "Hidden"), ("zz", "Alpha")]


def _pipeline(spark):
    views = spark.createDataFrame(HOUR_10 + HOUR_11, VIEWS)
    return views, spark.createDataFrame(BLOCKED, BLACKLIST)


def test_cleaning_keeps_other_rows_and_columns(spark):
    views, blocked = _pipeline(spark)
    clean = drop_blacklisted(views, blocked)
    assert clean.columns == views.columns
    assert clean.count() == 12
    assert clean.where((F.col("domain_code") == "xx") & (F.col("page_title") == "Hidden")).count() == 0
    # The same title in another domain and a case variant survive.
    assert clean.where(F.col("page_title") == "Hidden").count() == 1
    assert clean.where(F.col("page_title") == "hidden").count() == 1


def test_report_with_ties(spark):
    views, blocked = _pipeline(spark)
    report = top_pages(page_totals(drop_blacklisted(views, blocked)), 25)
    assert report.columns == ["domain_code", "count_views", "page_title", "domain_rank"]
    assert as_bag(report.collect()) == as_bag([
        ("xx", 10, "Alpha", 1), ("xx", 7, "Beta", 2), ("xx", 7, "Café_d'été", 2), ("xx", 5, "Delta", 4),
        ("xx", 1, "hidden", 5), ("yy", 7, "Alpha", 1), ("yy", 7, "Hidden", 1),
    ])
    types = dict(report.dtypes)
    assert types["count_views"] == "bigint" and types["domain_rank"] == "int"


def test_cutoffs_under_both_policies(spark):
    views, blocked = _pipeline(spark)
    totals = page_totals(drop_blacklisted(views, blocked))
    with_ties = [top_pages(totals, n).count() for n in (1, 2, 3)]
    exact = [top_pages(totals, n, policy="exact").count() for n in (1, 2, 3)]
    assert with_ties == [3, 5, 5]
    assert exact == [2, 4, 5]
    subset = top_pages(totals, 2, policy="exact").select("domain_code", "page_title")
    assert subset.subtract(top_pages(totals, 2).select("domain_code", "page_title")).count() == 0


def test_exact_policy_breaks_ties_by_title(spark):
    views, blocked = _pipeline(spark)
    exact = top_pages(page_totals(drop_blacklisted(views, blocked)), 25, policy="exact")
    got = {(r.domain_code, r.page_title): r.row_number for r in exact.collect()}
    assert got[("xx", "Beta")] == 2 and got[("xx", "Café_d'été")] == 3
    assert got[("yy", "Alpha")] == 1 and got[("yy", "Hidden")] == 2


def test_nulls_are_carried_and_never_match(spark):
    totals = spark.createDataFrame([("a", None, 1), ("a", "x", None), ("a", "y", 2), (None, "z", 3)], TOTALS)
    blocked = spark.createDataFrame([("a", None), (None, "z")], BLACKLIST)
    clean = drop_blacklisted(totals, blocked)
    assert clean.count() == 4
    ranks = {(r.domain_code, r.page_title): r.domain_rank for r in rank_pages(page_totals(clean)).collect()}
    assert ranks == {("a", "y"): 1, ("a", None): 2, ("a", "x"): 3, (None, "z"): 1}


def test_sum_skips_null_counts_and_groups_null_keys(spark):
    rows = [("a", "p", 1, 0), ("a", "p", None, 0), ("a", None, 2, 0), ("a", None, 3, 0), ("b", "q", None, 0)]
    totals = page_totals(spark.createDataFrame(rows, VIEWS))
    assert as_bag(totals.collect()) == as_bag([("a", "p", 1), ("a", None, 5), ("b", "q", None)])


def test_ranking_accepts_extra_columns(spark):
    # Ties at the top, in the middle and at the end; the last column isn't ranked.
    views = {"news": [40, 40, 40, 7], "maps": [3], "wiki": [90, 25, 25, 12, 12, 1]}
    rows = [(site, f"{site}-{i}", n, 100 - i) for site, counts in views.items() for i, n in enumerate(counts)]
    ranks: dict[str, list[int]] = {}
    for row in rank_pages(spark.createDataFrame(rows, VIEWS)).orderBy("domain_rank").collect():
        ranks.setdefault(row.domain_code, []).append(row.domain_rank)
    assert ranks == {"news": [1, 1, 1, 4], "maps": [1], "wiki": [1, 2, 2, 4, 4, 6]}

def test_a_large_domain_is_ranked_across_partitions(spark):
    pages = [("big", f"t{i * 7919 % 3000:04d}", i % 40 or None) for i in range(3000)] + [(None, "a", 5), ("big", None, 39)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        totals = spark.createDataFrame(pages, TOTALS)
        numbered = number_all_pages(totals, ["domain_code"]).collect()
        ranked = rank_all_pages(totals, ["domain_code"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    order = sorted((p for p in pages if p[0]), key=lambda p: (p[2] is None, -(p[2] or 0), p[1] is None, p[1] or ""))
    places = {p[1]: k for k, p in enumerate(order, 1)}
    first = {}
    for k, p in enumerate(order, 1):
        first.setdefault(p[2], k)
    assert as_bag(numbered) == as_bag([(*p, places[p[1]] if p[0] else 1) for p in pages])
    assert as_bag(ranked) == as_bag([(*p, first[p[2]] if p[0] else 1) for p in pages])
