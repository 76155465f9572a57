"""Removing blacklisted pages.

A view row is dropped when both its domain and its title equal a blacklist
pair, exactly as stored. It is an equi anti join: a null key never matches, so
rows with a null domain or title always survive, and repeated blacklist rows
change nothing. Only rows are removed; every column and every repeat of the
rows that stay are kept, in the input's column order.

Spark picks the join: a blacklist below ``spark.sql.autoBroadcastJoinThreshold`` is sent to every
task, a larger one is joined by shuffle, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ("domain_code", "page_title")


def blacklist_pairs(blacklist: DataFrame) -> DataFrame:
    """The pairs that can match anything: both values non-null."""
    return blacklist.select(*KEYS).where(F.col("domain_code").isNotNull() & F.col("page_title").isNotNull())


def drop_blacklisted(views: DataFrame, blacklist: DataFrame) -> DataFrame:
    """``views`` without the rows whose (domain_code, page_title) is blacklisted."""
    pairs = blacklist_pairs(blacklist)
    b = pairs.alias("b")
    cond = (F.col("v.domain_code") == F.col("b.domain_code")) & (F.col("v.page_title") == F.col("b.page_title"))
    return views.alias("v").join(b, cond, "left_anti").select(*[F.col(f"v.`{c}`") for c in views.columns])


def flag_blacklisted(views: DataFrame, blacklist: DataFrame, flag: str = "blacklisted") -> DataFrame:
    """``views`` with a boolean column telling whether the row is blacklisted.

    Used where both the removed and the kept rows are counted. The blacklist is
    made distinct so that a left join cannot repeat view rows.
    """
    pairs = blacklist_pairs(blacklist).distinct().withColumn(flag, F.lit(True))
    b = pairs.alias("b")
    cond = (F.col("v.domain_code") == F.col("b.domain_code")) & (F.col("v.page_title") == F.col("b.page_title"))
    return views.alias("v").join(b, cond, "left").select(
        *[F.col(f"v.`{c}`") for c in views.columns], F.coalesce(F.col(f"b.{flag}"), F.lit(False)).alias(flag)
    )


def fold(text: Column) -> Column:
    """Lower case without leading and trailing white space, for near-miss checks."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
