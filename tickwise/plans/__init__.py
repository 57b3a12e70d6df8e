"""Whole jobs: each reads the landed tables from a folder, runs the
operators and returns (and where the job stores results, also writes) its
result.  Every function takes ``(spark, folder)``."""
