"""Reports of chosen periods: cutoffs by period, failures that don't stop others, and restated reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import as_bag
from trafficrank.plans.analytics import traffic_cube
from trafficrank.plans.selected import ReportRoots, stale_periods, write_reports
from trafficrank.schemas import BLACKLIST, LISTING
from trafficrank.sources.listing import list_report_root
from trafficrank.sources.tables import with_hour

DAY = dt.datetime(2024, 3, 6)
VIEWS = "domain_code STRING, page_title STRING, count_views BIGINT, source_file STRING, landed_at TIMESTAMP_NTZ"


def view(hour: int, domain: str, title: str | None, views: int | None, landed: int = 30, day: int = 6) -> tuple:
    return domain, title, views, f"2024/2024-03/pageviews-202403{day:02d}-{hour:02d}0000.gz", DAY + dt.timedelta(hours=landed)


@pytest.fixture()
def views(spark):
    rows = [view(h, "aa", "Alpha", 2) for h in range(24)] + [view(5, "aa", "Beta", 9), view(5, "aa", "Hidden", 99), view(5, "aa", "Gamma", 1)]
    return with_hour(spark.createDataFrame([*rows, view(3, "aa", "Alpha", 1, day=7)], VIEWS))


@pytest.fixture()
def blocked(spark):
    return spark.createDataFrame([("aa", "Hidden")], BLACKLIST)


def test_each_period_has_its_cutoff_and_failures_are_recorded(spark, views, blocked, scratch):
    roots = ReportRoots.below(scratch)
    periods = [("hour", DAY.replace(hour=5), 1), ("hour", DAY.replace(hour=6), 3), ("day", DAY, 2), ("day", DAY.replace(day=7), 2), ("hour", DAY.replace(day=9), 1)]
    table = spark.createDataFrame(periods, "grain string, period_start timestamp_ntz, top_rank int")
    got = write_reports(spark, views, blocked, table, roots)
    assert as_bag(got.collect()) == as_bag([
        ("hour", DAY.replace(hour=5), "aa", 9, "Beta", 1), ("hour", DAY.replace(hour=6), "aa", 2, "Alpha", 1),
        ("day", DAY, "aa", 48, "Alpha", 1), ("day", DAY, "aa", 9, "Beta", 2),
    ])
    failed = spark.read.parquet(roots.failures).select("grain", "period_start", "hours_present").collect()
    assert as_bag(failed) == as_bag([("day", DAY.replace(day=7), 1), ("hour", DAY.replace(day=9), 0)])

    def markers(root: str) -> list[str]:
        return sorted(os.path.dirname(r.path).split("day=")[1] for r in list_report_root(spark, root).where("path LIKE '%/_SUCCESS'").collect())

    assert (markers(roots.hour), markers(roots.day)) == (["06/hour=05", "06/hour=06"], ["06"])
    write_reports(spark, views, blocked, table.where("grain = 'day'"), roots)
    assert markers(roots.hour) == ["06/hour=05", "06/hour=06"]
    assert write_reports(spark, views, blocked, table.limit(0), roots).collect() == []


def test_only_whole_periods_with_later_rows_are_stale(spark, views):
    base = "format=csv/year=2024/month=03"
    done = {"day=06/hour=05": 29, "day=06/hour=06": 31, "day=06": 29, "day=07": 1, "day=09/hour=01": 1, "day=6/hour=07": 1}
    listing = spark.createDataFrame([(f"{base}/{d}/_SUCCESS", 0, DAY + dt.timedelta(hours=h)) for d, h in done.items()], LISTING)
    assert as_bag(stale_periods(listing, views).collect()) == as_bag([("hour", DAY.replace(hour=5)), ("day", DAY)])


def test_cube_splits_domains_and_sums_all_subtotals(spark, blocked):
    rows = [view(0, "xx.m.d", "A", 5), view(1, "xx.m.d", "A", 5), view(0, "xx.d", None, 2), view(0, "m", "A", None), view(0, None, "A", 9)]
    cube = {tuple(r)[1:] for r in traffic_cube(spark.createDataFrame(rows, VIEWS), blocked).collect()}
    assert {("xx", "d", "mobile", 10, 1), ("xx", "d", "desktop", 2, 0), ("m", "", "desktop", 0, 1), ("xx", None, None, 12, 1), (None, None, None, 12, 2)} <= cube
    assert len(cube) == 3 + 3 + 3 + 2 + 2 + 2 + 2 + 1
