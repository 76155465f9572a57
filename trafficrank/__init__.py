"""trafficrank: top-page reports over hourly page-view dumps, built on Spark.

The library turns hourly page-view dumps into per-domain rankings of the most
viewed pages. Every stage is a DataFrame transformation, so one hour, one day,
a backfill over many periods and a streaming micro-batch all run through the
same plan with the period carried as a column.
"""

__all__ = ["schemas"]
