"""Analyses on small hand-made tables, and the histogram rank against a brute-force rank."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import as_bag
from trafficrank.functions.periods import hour_file_name
from trafficrank.operators.ranking import rank_table
from trafficrank.plans.analytics import daily_vs_hourly_top_gap, daily_rank_movers, title_cross_domain_top

VIEWS_SCHEMA = (
    "domain_code string, page_title string, count_views bigint, total_response_size bigint, "
    "source_file string, landed_at timestamp_ntz"
)


def _tables(spark, scratch, rows, blocked=()):
    folder = os.path.join(scratch, "tables")
    data = [
        (d, t, c, 0, hour_file_name(h), h + dt.timedelta(hours=1, minutes=5)) for d, t, c, h in rows
    ]
    spark.createDataFrame(data, VIEWS_SCHEMA).write.parquet(os.path.join(folder, "pageviews.parquet"))
    spark.createDataFrame(list(blocked), "domain_code string, page_title string").write.parquet(
        os.path.join(folder, "blocked_pages.parquet")
    )
    return folder


H1 = dt.datetime(2024, 3, 2, 1)
H2 = dt.datetime(2024, 3, 2, 2)


def test_page_first_for_the_day_but_never_first_in_an_hour(spark, scratch):
    rows = [("d", "A", 5, H1), ("d", "A", 5, H2), ("d", "B", 6, H1), ("d", "C", 6, H2)]
    got = daily_vs_hourly_top_gap(spark, _tables(spark, scratch, rows), n=1)
    assert as_bag(got.collect()) == [(dt.date(2024, 3, 2), "d", "A", 10, 1, 2)]


def test_movers_and_cross_domain_titles(spark, scratch):
    day1, day2 = dt.datetime(2024, 3, 2, 5), dt.datetime(2024, 3, 3, 5)
    rows = [("d", "A", 9, day1), ("d", "B", 5, day1), ("d", "A", 1, day2), ("d", "B", 7, day2),
            ("e", "B", 3, day2), ("f", "B", 3, day2), ("g", "X", 1, day2)]
    tables = _tables(spark, scratch, rows, blocked=[("g", "X")])
    movers = daily_rank_movers(spark, tables, n=2)
    assert as_bag(movers.collect()) == as_bag([
        (dt.date(2024, 3, 3), "d", "A", 2, 1, -1), (dt.date(2024, 3, 3), "d", "B", 1, 2, 1),
    ])
    cross = title_cross_domain_top(spark, tables)
    assert as_bag(cross.collect()) == [(dt.date(2024, 3, 3), "B", 3, 1)]


def test_histogram_rank_equals_window_rank(spark):
    rng = random.Random(7)
    rows = [(g, f"p{i}", rng.choice([None, 1, 1, 1, 2, 3, 5, 8, 13, 100])) for g in ("a", "b", None) for i in range(300)]
    totals = spark.createDataFrame(rows, "domain_code string, page_title string, count_views bigint")
    table = rank_table(totals, ["domain_code"])
    r = table.alias("r")
    t = totals.alias("t")
    via_table = t.join(
        r, F.col("t.domain_code").eqNullSafe(F.col("r.domain_code")) & F.col("t.count_views").eqNullSafe(F.col("r.count_views"))
    ).select("t.domain_code", "t.page_title", "r.domain_rank")
    w = Window.partitionBy("domain_code").orderBy(F.col("count_views").desc_nulls_last())
    brute = totals.select("domain_code", "page_title", F.rank().over(w).alias("domain_rank"))
    assert as_bag(via_table.collect()) == as_bag(brute.collect())
