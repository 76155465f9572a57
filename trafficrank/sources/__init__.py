"""Inputs: stored tables, raw hour files, report-root listings and remote fetches."""
