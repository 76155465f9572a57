"""Reports defined in SQL: stages, parameters, failures, and jobs side by side."""

from __future__ import annotations

import datetime as dt
import os

from tests.conftest import as_bag, duck
from trafficrank.plans.sql_reports import read_definitions, report_stages, run_sql_reports, sql_report_jobs
from trafficrank.schemas import BLACKLIST
from trafficrank.sources.tables import with_hour

DAY = dt.datetime(2024, 3, 6)
VIEWS = "domain_code STRING, page_title STRING, count_views BIGINT, source_file STRING"


def test_definitions_run_side_by_side(spark, scratch):
    rows = [("aa", title, views, f"2024/2024-03/pageviews-20240306-{h:02d}0000.gz") for h, title, views in [(0, "A", 5), (1, "A", 6), (1, "Hidden", 9), (2, "B", 1)]]
    views, blocked = with_hour(spark.createDataFrame(rows, VIEWS)), spark.createDataFrame([("aa", "Hidden")], BLACKLIST)
    os.makedirs(f"{scratch}/definitions")
    texts = {
        "sums": "-- views by page\nSELECT page_title, SUM(count_views) AS views FROM {page_totals} WHERE hour < :period_end GROUP BY page_title",
        "counts": "WITH a AS (SELECT COUNT(*) AS n FROM {views}), b AS (SELECT COUNT(*) AS clean FROM {clean}) SELECT a.n, b.clean, :period_start AS start FROM a, b",
        "broken": "SELECT nothing FROM {clean}", "unknown": "SELECT * FROM {secrets}", "command": "CREATE TABLE t (a INT)",
    }
    for name, text in texts.items():
        with open(f"{scratch}/definitions/{name}.sql", "w") as f:
            f.write(text)
    definitions = read_definitions(spark, f"{scratch}/definitions")
    assert definitions == texts

    tables = spark.catalog.listTables()
    early, late = [(DAY, DAY.replace(hour=2)), (DAY.replace(hour=2), DAY.replace(hour=3))]
    jobs = [run_sql_reports(spark, report_stages(views, blocked, *p), definitions, *p, f"{scratch}/out") for p in (early, late)]
    got = [{r.report: r for r in job.collect()} for job in jobs]
    assert [{name: r.status for name, r in job.items()} for job in got] == [{n: "written" if n in ("sums", "counts") else "failed" for n in texts}] * 2
    assert "nothing" in got[0]["broken"].error and "query" in got[0]["command"].error

    def written(job: int, name: str) -> list:
        return as_bag(spark.read.parquet(got[job][name].output_path).collect())

    assert (written(0, "sums"), written(1, "sums")) == ([("A", 11)], [("B", 1)])
    assert (written(0, "counts"), written(1, "counts")) == ([(3, 2, DAY)], [(1, 1, DAY.replace(hour=2))])
    assert spark.catalog.listTables() == tables


def test_standard_reports(spark, data_root, scratch):
    tables = data_root / "sf0.001"
    status = {r.report: r for r in sql_report_jobs(spark, str(tables), output_root=scratch).collect()}
    assert {r.status for r in status.values()} == {"written"}
    hidden = duck(tables).sql("""
        SELECT domain_code, COUNT(*), SUM(count_views)::BIGINT FROM pageviews p
        WHERE source_file LIKE '%pageviews-20240306-%' AND (domain_code, page_title) IN (SELECT (domain_code, page_title) FROM blocked_pages
          WHERE domain_code IS NOT NULL AND page_title IS NOT NULL) AND page_title IS NOT NULL AND domain_code IS NOT NULL GROUP BY ALL""")
    assert as_bag(spark.read.parquet(status["hidden_views"].output_path).collect()) == as_bag(hidden.fetchall())
