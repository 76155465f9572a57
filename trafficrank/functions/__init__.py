"""Column expressions shared by the jobs: periods, paths and line parsing."""
