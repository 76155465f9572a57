"""Hourly reports stored as Parquet: layout, markers, odd titles, and reruns that keep finished hours."""

from __future__ import annotations

import datetime as dt
import glob
import os

from tests.conftest import as_bag
from trafficrank.plans.history import parquet_hourly_reports
from trafficrank.schemas import BLACKLIST

H = [dt.datetime(2023, 7, 9, h) for h in (4, 5, 6)]
VIEWS = "domain_code string, page_title string, count_views long, source_file string"


def _tables(spark, folder: str, rows: list[tuple]) -> str:
    named = [(d, t, v, f"2023/2023-07/pageviews-20230709-{h.hour:02d}0000.gz") for h, d, t, v in rows]
    spark.createDataFrame(named, VIEWS).write.parquet(f"{folder}/pageviews.parquet")
    spark.createDataFrame([("zz", "Gone")], BLACKLIST).write.parquet(f"{folder}/blocked_pages.parquet")
    return folder


def test_rerun_writes_only_unfinished_hours(spark, scratch):
    root = os.path.join(scratch, "reports")
    first = [(H[0], "kk", 'a "b", c', 2), (H[0], "kk", "", 9), (H[0], None, None, None), (H[1], "zz", "Gone", 5)]
    got = parquet_hourly_reports(spark, _tables(spark, f"{scratch}/one", first), output_root=root)
    known = [(H[0], "kk", 9, "", 1), (H[0], "kk", 2, 'a "b", c', 2), (H[0], None, None, None, 1)]
    assert as_bag(got.collect()) == as_bag(known)
    markers = glob.glob(f"{root}/format=parquet/year=2023/month=07/day=09/hour=*/_SUCCESS")
    assert sorted(m.split("/")[-2] for m in markers) == ["hour=04", "hour=05"]

    second = [(H[0], "kk", "changed", 99), (H[2], "kk", "new", 1)]
    got = parquet_hourly_reports(spark, _tables(spark, f"{scratch}/two", second), output_root=root)
    assert as_bag(got.collect()) == as_bag([*known, (H[2], "kk", 1, "new", 1)])
