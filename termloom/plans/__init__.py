"""Batch jobs. Each is a function of (spark, inputs) that reads tables, applies operators and returns a DataFrame.

``inputs`` is a directory of Parquet tables, or a mapping from table names to paths. Jobs that write output also take
``output_dir``. A job runs eagerly up to its last materialized step; the returned DataFrame evaluates the rest lazily.

The ``.sql`` files next to the jobs contain equivalent queries in plain DuckDB SQL; see ``definitions``.
"""
