"""Batch jobs. Each job is a function that takes ``(spark, source)`` and returns a DataFrame.

Unless a job documents otherwise, input rows are not deduplicated, null amounts are treated as 0,
strings are trimmed and then compared exactly, and null keys form their own group.
Each ``*_sql`` module holds DuckDB SQL reference queries used to test its sibling modules.
"""
