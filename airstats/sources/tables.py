"""Loading the network's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: ``provinces``, ``parameters``,
``cities``, ``city_stations``, ``readings`` and ``payloads``. Each is read
with its declared schema so that a changed file fails loudly instead of
silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats import schemas

TABLE_SCHEMAS = {
    "provinces": schemas.PROVINCES,
    "parameters": schemas.PARAMETERS,
    "cities": schemas.CITIES,
    "city_stations": schemas.CITY_STATIONS,
    "readings": schemas.RAW_READINGS,
    "payloads": schemas.PAYLOADS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, read lazily with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


# Session setting naming a typed readings store (see ``sources.store``). When
# set, jobs that use valid readings read it instead of parsing the raw
# ``readings`` table: times are parsed once, at load, and period filters
# prune its day partitions.
READINGS_STORE_CONF = "airstats.readings.store"
# Session setting naming a table of stored sums (see ``plans.totals``).
TOTALS_STORE_CONF = "airstats.totals.store"


class Tables:
    """Lazy accessors for the tables of one folder.

    ``readings`` is the typed store when the session names one in
    ``airstats.readings.store`` (or ``readings_store`` is given), else the
    raw table; ``raw_readings`` is always the raw table, for jobs that look
    at rows the store never holds (bad times, null or NaN values, the
    stored hour column).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, readings_store: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.readings_store = readings_store or spark.conf.get(READINGS_STORE_CONF, None) or None

    @property
    def readings(self) -> DataFrame:
        if self.readings_store:
            from airstats.sources.store import read_readings_store

            return read_readings_store(self.spark, self.readings_store)
        return read_table(self.spark, self.tables_dir, "readings")

    def readings_of(self, station_id: int) -> DataFrame:
        """One station's rows of ``readings``; a typed store reads only its bucket."""
        if self.readings_store:
            from airstats.sources.store import read_readings_store

            return read_readings_store(self.spark, self.readings_store, [station_id])
        return self.readings.where(F.col("station_id") == station_id)

    @property
    def hour_totals(self) -> DataFrame | None:
        """Stored sums of the readings, if the session names any."""
        path = self.spark.conf.get(TOTALS_STORE_CONF, None)
        return self.spark.read.schema(schemas.HOUR_TOTALS).parquet(path) if path else None

    @property
    def raw_readings(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "readings")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
