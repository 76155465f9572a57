"""The physical plans the reports rely on: anti join, top-n below the shuffle, no Python on the row path."""

from __future__ import annotations

from trafficrank.plans.history import clean_history, period_top_pages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_report_plan(spark, data_root):
    report = period_top_pages(clean_history(spark, str(data_root / "sf0.001")), "day", 25)
    plan = _plan(report)
    assert "LeftAnti" in plan
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    report = period_top_pages(clean_history(spark, str(data_root / "sf0.001")), "hour", 25)
    formatted = report._jdf.queryExecution().executedPlan().toString()
    assert "total_response_size" not in formatted.split("ReadSchema")[1].split("\n")[0]
    assert "landed_at" not in formatted


BAD_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_period_filter_reaches_the_parquet_reader(spark, data_root):
    import datetime as dt

    from pyspark.sql import functions as F

    from trafficrank.functions.periods import in_hours
    from trafficrank.sources.tables import history

    views = history(spark, str(data_root / "sf0.001"))
    hour = dt.datetime(2024, 3, 6, 14)
    rows = views.where(in_hours(F.col("hour"), F.col("source_file"), hour, hour + dt.timedelta(hours=1)))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(rows)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(source_file,2024/2024-03/pageviews-20240306-140000.gz)" in plan


def test_a_long_range_still_reaches_the_reader(spark, data_root):
    import datetime as dt

    from pyspark.sql import functions as F

    from trafficrank.functions.periods import in_hours
    from trafficrank.sources.tables import history

    start = dt.datetime(2024, 1, 15)
    rows = history(spark, str(data_root / "sf0.001")).where(in_hours(F.col("hour"), F.col("source_file"), start, start + dt.timedelta(days=60)))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(rows)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThan(source_file,2024/2024-03/pageviews-20240315-000000.gz)" in plan
