"""Predefined queries: each takes a session and a folder of Parquet tables and returns a DataFrame.

Queries that write data use scratch space, which lasts for the lifetime of the application. To
persist results, call the underlying job in :mod:`taxonrisk.plans` with an output folder.

Most modules have a companion ``_sql`` module with the equivalent queries in DuckDB SQL.
"""
