"""Jobs and reports that apply the operators to concrete tables, with one package per domain.

In each package, ``tables`` declares the stored tables and ``model`` holds shared definitions. Jobs
take a warehouse, input DataFrames and a period. ``queries`` runs every job and report end to end
on a directory of raw tables, and ``sql`` provides equivalent DuckDB queries for the tests.
"""
