"""Named queries: each binds operators to the input tables of a folder.

Every query is a function ``(spark, folder) -> DataFrame``.  Where plain SQL can state the
answer, the query's module also holds that SQL as a constant named for what it computes; the
tests run it on DuckDB over the same parquet files and compare.
"""
