"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` are reports over the standard tables in that directory.
Each ``*_sql`` module reimplements its sibling module's exact reports in DuckDB SQL for the tests.
"""
