"""Summing views per page.

``SUM`` skips null counts and is null when a group has none; null keys form
their own group. Spark aggregates partially on the map side before the
shuffle, so a page that holds a large share of all rows reaches the shuffle as
one partial sum per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_totals(clean: DataFrame, period_cols: Sequence[str] = ()) -> DataFrame:
    """One row per (period..., domain_code, page_title) with the summed ``count_views``."""
    return clean.groupBy(*period_cols, "domain_code", "page_title").agg(
        F.sum("count_views").alias("count_views")
    )
