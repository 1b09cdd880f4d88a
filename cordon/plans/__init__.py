"""Runnable jobs, each taking ``(spark, landing)`` and returning a DataFrame.

* ``lakehouse``: the refresh of stored Silver and Gold tables, shared by mart readers.
* ``analysis``: conforming, validation, Silver, zones, marts, answers and dashboard datasets.
* ``exploration``: shuffle, scan, join, numbering and layout workloads.
* ``profiling``: profiles of the raw feeds.
* ``governance``: per-reader extracts and entitlement changes.
* ``release``: registration, reconciliation, the gate, releases and the whole build run.
* ``ingestion``: incremental ingest and streaming validation.

The ``*_sql`` modules restate the jobs in DuckDB SQL for the tests.
"""
