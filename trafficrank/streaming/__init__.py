"""Incremental processing of hour files as they land, with Structured Streaming.

An hour is one whole file, so a micro-batch always holds whole hours: hourly
reports need no state or watermark, a late file is simply a later batch, and a
replayed batch rewrites the same period directories. The file source's
checkpoint records which files are done, so a restart reads only new files.
"""
