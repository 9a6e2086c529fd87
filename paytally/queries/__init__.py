"""Predefined queries: functions of ``(spark, data_dir)`` over a folder of Parquet tables.

Each ``*_sql`` module provides DuckDB SQL reference implementations for the matching query module.
The tests compare the results of the two.
"""
