"""airstats: air-quality sensor network analytics on Spark.

Stations report hourly values of pollutants and weather. Cities hold lists of
nearby stations. This package turns landed API responses into typed station
and reading tables, keeps the readings store current in batch or as a
Structured Streaming job, and answers the network's statistics (limit
exceedances, city rankings, daily profiles, station series) as lazy
DataFrames built from built-in Spark operators.

Layout:

* ``functions``  column expressions: strict time parsing, UTC calendar
  arithmetic, great-circle distance, JSON body parsing, formatting.
* ``sources``    table loading, payload parsing and the stores (Parquet and
  JSON lines) that jobs read and write.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      runnable jobs ``(spark, tables_dir, **params) -> DataFrame``
  that load the tables and compose operators.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
