"""Relational building blocks: cleaning, totals, ranking and profiling."""
