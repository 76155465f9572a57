"""Outputs: period-partitioned report files and their completion markers."""
