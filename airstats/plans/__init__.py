"""Runnable jobs: ``job(spark, tables_dir, **params) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` (one
``<name>.parquet`` per table) and returns a lazy DataFrame. Jobs that write
a store take the store's location as an argument, or use a fresh folder
under the session's ``spark.checkpoint.dir``.

Where a job's result can be stated in plain SQL, the SQL sits beside it as a
module constant over views named like the tables; the test suite runs it on
DuckDB and compares.
"""
