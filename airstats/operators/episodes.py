"""Episodes that spread between neighbouring stations from hour to hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstats.operators.geo import connected_components
from airstats.sources.workspace import stored

DAY = 24


def unbroken_runs(hours: DataFrame) -> DataFrame:
    """Runs of consecutive hours ``h`` per station: ``station_id, start, end, peak``."""
    order = Window.partitionBy("station_id").orderBy("h")
    run = F.col("h") - F.row_number().over(order)
    return (hours.withColumn("run", run).groupBy("station_id", "run")
            .agg(F.min("h").alias("start"), F.max("h").alias("end"), F.max("value").alias("peak")).drop("run"))


def touching_runs(runs: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs of runs (``src``, ``dst``) of stations that ``near`` pairs, at most an hour apart, each pair once.

    Runs meet by the days they reach, so a station's history is never paired
    with a neighbour's as a whole.
    """
    # A run also reaches the hour after its end, where a neighbour's may begin.
    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") + 1) / DAY))
    placed = runs.select("station_id", "id", "start", "end", F.explode(days).alias("day"))
    left = placed.join(near.where("station_id < neighbour_id").select("station_id", "neighbour_id"), "station_id").select(
        "neighbour_id", "day", F.col("id").alias("src"), F.col("start").alias("a"), F.col("end").alias("b"))
    right = placed.select(F.col("station_id").alias("neighbour_id"), "day", F.col("id").alias("dst"), "start", "end")
    # Both runs reach the day in which the later one begins; other common days would repeat the pair.
    met = (F.col("a") <= F.col("end") + 1) & (F.col("start") <= F.col("b") + 1) & (F.col("day") == F.floor(F.greatest("a", "start") / DAY))
    return left.join(right, ["neighbour_id", "day"]).where(met).select("src", "dst")


def spreading_episodes(hours: DataFrame, near: DataFrame) -> DataFrame:
    """One row per set of station-hours linked through touching ones.

    ``hours`` has ``station_id``, the hour number ``h`` and a ``value``, once per
    station and hour; ``near`` pairs stations in both directions. Station-hours
    touch when their hours are equal or consecutive and their stations are the same
    or near. An episode is named by its first hour and the smallest station then.
    """
    # A station's unbroken run is linked in itself, so only runs need to be compared.
    # They are numbered by their start, so that linked runs have numbers close to each other.
    runs = stored(unbroken_runs(hours).repartitionByRange("start", "station_id").withColumn("id", F.monotonically_increasing_id()))
    labels = connected_components(runs, touching_runs(runs, near))
    return (runs.join(labels, "id").groupBy("label")
            .agg(F.min(F.struct("start", "station_id")).alias("first"), F.max("end").alias("end"),
                 F.count_distinct("station_id").alias("n_stations"),
                 F.sum(F.col("end") - F.col("start") + 1).alias("station_hours"), F.max("peak").alias("peak"))
            .select(F.col("first.start").alias("start"), F.col("first.station_id").alias("first_station_id"),
                    "end", "n_stations", "station_hours", "peak"))
