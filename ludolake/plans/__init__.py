"""Batch jobs, one package per subject area.

In each package, ``queries`` holds the entry points that take a session and an input folder, and
``sql`` holds the DuckDB reference queries that tests use to verify deterministic results. The other
modules transform DataFrames.
"""
