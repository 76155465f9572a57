"""Ranking pages inside a domain and keeping the top of each.

Three tie policies are offered:

* ``rank``: ties share a rank and leave a gap (1, 2, 2, 4); keeping rank <= n
  can give a domain more than n rows.
* ``dense``: ties share a rank without gaps (1, 2, 2, 3).
* ``exact``: numbers 1, 2, 3, ... with ties broken by title, so at most n rows.

Pages are ordered by ``count_views`` descending with null totals last. The
filter on the rank is written directly after the window so that Spark plans a
``WindowGroupLimit``: every map task keeps only its own top of each domain
before the shuffle, which bounds what reaches the task ranking a large domain.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficrank import session
from trafficrank.schemas import REPORT_COLUMNS

POLICIES = {"rank": "domain_rank", "dense": "dense_rank", "exact": "row_number"}
DEFAULT_TOP_N = 25


def rank_window(period_cols: Sequence[str] = (), policy: str = "rank"):
    order = [F.col("count_views").desc_nulls_last()]
    if policy == "exact":
        order.append(F.col("page_title").asc_nulls_last())
    return Window.partitionBy(*period_cols, "domain_code").orderBy(*order)


def rank_pages(
    totals: DataFrame,
    period_cols: Sequence[str] = (),
    policy: str = "rank",
    rank_col: str | None = None,
) -> DataFrame:
    """``totals`` with the rank of each page in its domain (and period), uncut."""
    fn = {"rank": F.rank, "dense": F.dense_rank, "exact": F.row_number}[policy]
    name = rank_col or POLICIES[policy]
    return totals.withColumn(name, fn().over(rank_window(period_cols, policy)))


def top_pages(
    totals: DataFrame,
    n: int = DEFAULT_TOP_N,
    period_cols: Sequence[str] = (),
    policy: str = "rank",
    rank_col: str | None = None,
) -> DataFrame:
    """The pages ranked ``n`` or better in each domain (and period), in report column order."""
    if n < 1:
        raise ValueError(f"the rank cutoff must be at least 1, got {n}")
    name = rank_col or POLICIES[policy]
    ranked = rank_pages(totals, period_cols, policy, name).where(F.col(name) <= n)
    return ranked.select(*period_cols, "domain_code", "count_views", "page_title", name)


def rank_table(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The rank every distinct total has in its group: 1 + the pages with a larger total.

    Built from a histogram (pages per distinct total), so the window sorts the
    distinct totals of a group rather than all its pages. View counts are
    heavy-tailed and tie a lot, so even a group holding a large share of all
    pages has few distinct totals. Null totals rank after every non-null one.
    """
    hist = totals.groupBy(*group_cols, "count_views").agg(F.count("*").alias("pages"))
    before = (
        Window.partitionBy(*group_cols)
        .orderBy(F.col("count_views").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (F.lit(1) + F.coalesce(F.sum("pages").over(before), F.lit(0))).cast("int")
    return hist.select(*group_cols, "count_views", rank.alias("domain_rank"))


def rank_all_pages(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``totals`` with the rank of every page in its group, looked up in :func:`rank_table`.

    No task has to sort all pages of a group, however large it is.
    """
    keys = [*group_cols, "count_views"]
    ranks = rank_table(totals, group_cols).select(*[F.col(c).alias(f"_{c}") for c in keys], "domain_rank")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
    return totals.join(ranks, same).select(*totals.columns, "domain_rank")


def number_all_pages(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``totals`` with every page's ``row_number`` in its group by views, ties broken by title.

    Pages are dealt out in that order, so a large group spans several partitions. They are numbered
    within each, and the pages of the group in the partitions before are added.
    """
    order = [F.col("count_views").desc_nulls_last(), F.col("page_title").asc_nulls_last()]
    dealt = totals.repartitionByRange(*group_cols, *order).withColumn("_part", F.spark_partition_id())
    # Stored, since a second run could choose other bounds.
    dealt = session.materialise(dealt)
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(*group_cols, "_part").agg(F.count("*").alias("_pages"))
    starts = counts.select(
        *[F.col(c).alias(f"_{c}") for c in group_cols], F.col("_part").alias("_at"), F.coalesce(F.sum("_pages").over(before), F.lit(0)).alias("_before")
    )
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group_cols], F.col("_part") == F.col("_at"))
    place = F.row_number().over(Window.partitionBy("_part", *group_cols).orderBy(*order))
    numbered = dealt.withColumn("_place", place).join(starts, same)
    return numbered.select(*totals.columns, (F.col("_before") + F.col("_place")).cast("int").alias("row_number"))


def report_order(period_cols: Sequence[str] = ()) -> list:
    """Order of rows inside a report file: domain, then views descending, then title."""
    return [
        *[F.col(c) for c in period_cols],
        F.col("domain_code").asc_nulls_last(),
        F.col("count_views").desc_nulls_last(),
        F.col("page_title").asc_nulls_last(),
    ]


def top_pages_report(
    clean: DataFrame,
    n: int = DEFAULT_TOP_N,
    period_cols: Sequence[str] = (),
    policy: str = "rank",
) -> DataFrame:
    """Sum the clean rows per page, then keep each domain's top ``n``."""
    from trafficrank.operators.totals import page_totals

    return top_pages(page_totals(clean, period_cols), n, period_cols, policy)


__all__ = ["POLICIES", "REPORT_COLUMNS", "rank_pages", "rank_table", "top_pages", "top_pages_report", "report_order"]
