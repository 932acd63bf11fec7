"""Named queries that run the library's jobs and reports against a directory of recorded tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write use
their own new directory and namespace. Each ``*_sql`` module defines the expected results of the
corresponding queries in DuckDB SQL, and the tests compare the two.
"""
