"""The merged daily totals table and the Parquet ingest, against one-shot batch computations."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import as_bag
from trafficrank.plans.history import clean_view_history, top_pages_every_day
from trafficrank.plans.merge import daily_totals, daily_totals_merge, merge_hours
from trafficrank.sources.tables import read_table, with_hour


def test_merging_an_hour_twice_counts_it_once(spark, data_root, scratch):
    tables = str(data_root / "sf0.001")
    root = os.path.join(scratch, "t")
    blocked = read_table(spark, tables, "blocked_pages")
    views = with_hour(read_table(spark, tables, "pageviews"))
    one_day = views.where(F.col("hour").cast("date") == F.lit("2024-03-05").cast("date"))
    assert merge_hours(spark, root, one_day, blocked) > 0
    first = as_bag(daily_totals(spark, root).collect())
    assert merge_hours(spark, root, one_day, blocked) == 0
    assert as_bag(daily_totals(spark, root).collect()) == first
