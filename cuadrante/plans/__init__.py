"""Named analysis jobs.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
project's tables from ``data_dir`` and returns one lazy result.  Jobs whose
result can be stated in SQL carry that statement beside them as a
``<NAME>_SQL`` constant (DuckDB dialect, tables as views under their names).
"""
