"""Large tables are summed where they are read: only sums are dealt to other tasks."""

from __future__ import annotations

import datetime as dt

from trafficrank import session
from trafficrank.plans.merge import add_views
from trafficrank.plans.selected import report_periods

DAY = dt.date(2024, 3, 1)


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.select("*").explain()
    return capsys.readouterr().out


def test_new_views_join_the_daily_totals_in_one_exchange(spark, capsys):
    pages = spark.createDataFrame([(DAY, "en", "A", 5, 2), (DAY, "en", None, None, 1)], "day date, domain_code string, page_title string, views long, hours int")
    rows = [(DAY, dt.datetime(2024, 3, 1, h), "en", t, n) for h, t, n in ((3, "A", 1), (3, "A", 2), (23, "A", None), (0, "B", None), (0, None, 4))]
    new = spark.createDataFrame(rows, "day date, hour timestamp_ntz, domain_code string, page_title string, count_views long")
    merged = add_views(pages, new)
    assert {(r.page_title, r.views, r.hours) for r in merged.collect()} == {("A", 8, 4), (None, 4, 2), ("B", None, 1)}
    assert plan(merged, capsys).count("Exchange") == 1


def test_views_are_not_sorted_to_find_their_periods(spark, capsys):
    files = [("en", "A", 1, f"2024/2024-03/pageviews-20240301-{h:02}0000.gz", dt.datetime(2024, 3, 1, h)) for h in range(2)]
    views = spark.createDataFrame(files, "domain_code string, page_title string, count_views long, source_file string, hour timestamp_ntz")
    blocked = spark.createDataFrame([], "domain_code string, page_title string")
    wanted = [("hour", dt.datetime(2024, 3, 1, 1), 3), ("day", dt.datetime(2024, 3, 1), 3)]
    periods = session.materialise(spark.createDataFrame(wanted, "grain string, period_start timestamp_ntz, top_rank int"))
    reports, failed = report_periods(views, blocked, periods)
    assert [(r.grain, r.count_views) for r in reports.collect()] == [("hour", 1)]
    assert [(r.grain, r.hours_present) for r in failed.collect()] == [("day", 2)]
    text = plan(reports.drop("domain_rank"), capsys)
    assert "SortMergeJoin [hour" not in text and "hashpartitioning(hour" not in text
