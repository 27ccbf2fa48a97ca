"""Join helpers with an explicit size check before broadcasting.

Catalogue tables (parameters, provinces) have a fixed handful of rows. City
lists and the city catalogue grow with the network, so they are broadcast
only after counting them; past the bound the join stays a shuffle join, and
adaptive execution splits a hot station's partition (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows of a side that is broadcast to every executor. A
# membership row is a city id and a station id, well under 100 bytes, so
# this keeps a broadcast under about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       bound: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Counting runs one small job; only call this on list or catalogue sized
    tables, never on readings. ``bound`` may name a table with at least as
    many rows as ``df`` (its source before a distinct or a filter), which is
    cheaper to count because it needs no shuffle.
    """
    probe = df if bound is None else bound
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
