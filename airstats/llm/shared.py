"""Small helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats.sources.tables import table_path
from airstats.sources.workspace import checkpoint_root, fresh_folder

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read lazily."""
    return spark.read.parquet(table_path(tables_dir, name))


def cut(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder, without their lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder as Parquet and read from there.

    Unlike ``cut``, this computes them once.
    """
    path = fresh_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text: its runs of characters other than ``SPACES``."""
    return F.filter(F.split(F.translate(text, SPACES[1:], " " * 5), " "), lambda w: w != "")
