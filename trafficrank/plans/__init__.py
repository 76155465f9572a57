"""Named jobs and reports, each a plan over the stored tables.

Every public function named like a report takes ``(spark, tables_dir)`` and
returns a DataFrame; ``tables_dir`` is the folder holding the Parquet tables
(``pageviews``, ``blocked_pages``, ``landing_lines``, ``run_requests``,
``report_files``). Keyword arguments carry the run's parameters.
"""
