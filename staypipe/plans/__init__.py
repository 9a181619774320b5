"""Named queries: functions that take ``(spark, data_dir)`` and run a full job or report on a dataset directory.

Queries that write tables use a new scratch directory and never modify the dataset. Each ``*_sql`` module
contains reference DuckDB SQL for the corresponding query module, which the tests use to verify its results.
"""
