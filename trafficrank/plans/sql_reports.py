"""Reports that analysts define in plain SQL, run for a period and written without code of theirs.

A definition is a name and a query, kept as a file ``<name>.sql`` or a row of a table. The query reads the stages
of the report by name in braces, and the period by parameters::

    SELECT domain_code, SUM(count_views) AS views FROM {page_totals}
    WHERE hour >= :period_start AND hour < :period_end GROUP BY domain_code

Stages: ``{views}`` (raw rows of the period with their ``hour``), ``{blacklist}``, ``{clean}`` (rows left after the
blacklist), ``{page_totals}`` (views by hour and page) and ``{top_pages}`` (the period's ranking). Spark binds them to
the one query, so nothing is registered under a fixed name and jobs in one session don't disturb each other.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank import session
from trafficrank.functions.periods import in_hours, parse_iso_param
from trafficrank.operators.cleaning import drop_blacklisted
from trafficrank.operators.ranking import DEFAULT_TOP_N, top_pages
from trafficrank.operators.totals import page_totals
from trafficrank.sources.tables import blacklist, history

STATUS = "report STRING, status STRING, row_count BIGINT, output_path STRING, error STRING"

#: Definitions that every deployment can run.
STANDARD_REPORTS = {
    "busiest_hours": """
        SELECT domain_code, hour, views FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY domain_code ORDER BY views DESC NULLS LAST, hour) AS place
          FROM (SELECT domain_code, hour, SUM(count_views) AS views FROM {page_totals} GROUP BY domain_code, hour))
        WHERE place = 1""",
    "hidden_views": """
        SELECT v.domain_code, COUNT(*) AS row_count, SUM(v.count_views) AS views FROM {views} v
        LEFT SEMI JOIN {blacklist} b ON v.domain_code = b.domain_code AND v.page_title = b.page_title GROUP BY v.domain_code""",
    "leading_pages": """
        SELECT :period_start AS period_start, domain_code, page_title, count_views FROM {top_pages} WHERE domain_rank = 1""",
}

# A query, after any comments; everything else that Spark would run is refused.
_QUERY = re.compile(r"\s*(?:--[^\n]*\n\s*|/\*.*?\*/\s*)*\(*\s*(?:SELECT|WITH|FROM|VALUES)\b", re.IGNORECASE | re.DOTALL)


def read_definitions(spark: SparkSession, folder: str) -> dict[str, str]:
    """The queries of all ``.sql`` files in ``folder``, by file name."""
    files = spark.read.option("pathGlobFilter", "*.sql").text(folder, wholetext=True).select("value", F.col("_metadata.file_name").alias("name"))
    return {r.name.removesuffix(".sql"): r.value for r in files.collect()}


def report_stages(views: DataFrame, blocked: DataFrame, start: dt.datetime, end: dt.datetime, n: int = DEFAULT_TOP_N) -> dict[str, DataFrame]:
    """The stages of the report over the hours of ``[start, end)``."""
    rows = views.where(in_hours(F.col("hour"), F.col("source_file"), start, end))
    clean = drop_blacklisted(rows, blocked)
    # All definitions share the totals, which are worked out once.
    totals = session.materialise(page_totals(clean, ["hour"]))
    return {"views": rows, "blacklist": blocked, "clean": clean, "page_totals": totals, "top_pages": top_pages(page_totals(totals), n)}


def run_sql_reports(
    spark: SparkSession, stages: dict[str, DataFrame], definitions: dict[str, str], start: dt.datetime, end: dt.datetime, output_root: str
) -> DataFrame:
    """Run every definition and write its result as Parquet, one status row each.

    Results go to ``<output_root>/report=<name>/period=<start>``. A definition that fails is told with its error and
    doesn't stop the others.
    """
    period = {"period_start": start, "period_end": end}
    done = []
    for name, query in sorted(definitions.items()):
        path = f"{output_root.rstrip('/')}/report={name}/period={start:%Y%m%dT%H}"
        try:
            if not _QUERY.match(query):
                raise ValueError("a report must be a query")
            used = {stage: df for stage, df in stages.items() if f"{{{stage}}}" in query}
            typed = {k: F.expr(f"TIMESTAMP_NTZ'{v:%Y-%m-%d %H:%M:%S}'") for k, v in period.items() if f":{k}" in query}
            spark.sql(query, args=typed, **used).write.mode("overwrite").parquet(path)
            done.append((name, "written", spark.read.parquet(path).count(), path, None))
        except (PySparkException, ValueError, KeyError) as error:
            done.append((name, "failed", None, None, str(error).strip().splitlines()[0]))
    return spark.createDataFrame(done, STATUS)


def sql_report_jobs(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2024-03-06T00:00",
    end: str = "2024-03-07T00:00",
    definitions: dict[str, str] | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Run report definitions over the hours of ``[start, end)``; the standard ones if none are given."""
    first, last = parse_iso_param(start), parse_iso_param(end)
    stages = report_stages(history(spark, tables_dir), blacklist(spark, tables_dir), first, last)
    root = output_root or session.fresh_dir(spark, "sql-reports")
    return run_sql_reports(spark, stages, STANDARD_REPORTS if definitions is None else definitions, first, last, root)
