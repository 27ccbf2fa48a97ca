"""Distance joins between city centres and stations without cross joins.

Points are bucketed into a latitude/longitude grid whose cells are at least
as wide as the search radius. Each centre is replicated only into the cells
its radius can reach (3 rows of latitude cells, and as many longitude cells
as the radius spans at that latitude, wrapping at the antimeridian), then
joined to points on the cell id and filtered on the exact haversine
distance. The result is exact, and the work grows with the number of
candidate pairs rather than with the product of the two sides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstats.sources.workspace import stored
from airstats.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE, haversine_km


def _cell_degrees(radius_km: float) -> float:
    return min(180.0, max(radius_km / KM_PER_DEGREE, 1e-6) * 1.000001)


def pairs_within(centres: DataFrame, points: DataFrame, radius_km: float,
                 centre_key: str, point_key: str) -> DataFrame:
    """Every (centre, point) pair at most ``radius_km`` apart, with ``distance_km``.

    ``centres`` has ``centre_key, lat, lon``; ``points`` has ``point_key, lat, lon``.
    """
    c = _cell_degrees(radius_km)
    # Longitude cells divide the circle evenly and are at least c wide, so the
    # cells on either side of the antimeridian are full-width neighbours.
    n_lon = max(1, int(math.floor(360.0 / c)))
    c_lon = 360.0 / n_lon
    ang = radius_km / EARTH_RADIUS_KM
    # Longitude half-width of the radius at the centre's latitude, in cells.
    far_lat = F.least(F.lit(89.999999), F.abs(F.col("lat")) + F.lit(c))
    ratio = F.lit(math.sin(min(ang, math.pi / 2))) / F.cos(F.radians(far_lat))
    dlon = F.when((ratio >= 1) | (F.lit(ang) >= math.pi / 2), F.lit(180.0)) \
            .otherwise(F.degrees(F.asin(ratio)))
    kx = F.least(F.ceil(dlon / F.lit(c_lon)).cast("int"), F.lit(n_lon // 2 + 1))

    pts = points.select(F.col(point_key), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"),
                        F.floor(F.col("lat") / c).cast("long").alias("cy"),
                        F.pmod(F.floor((F.col("lon") + 180.0) / c_lon).cast("long"),
                               F.lit(n_lon)).alias("cx"))
    reach = (centres.select(F.col(centre_key), "lat", "lon",
                            F.floor(F.col("lat") / c).cast("long").alias("y0"),
                            F.floor((F.col("lon") + 180.0) / c_lon).cast("long").alias("x0"),
                            kx.alias("kx"))
             .withColumn("dy", F.explode(F.sequence(F.lit(-1), F.lit(1))))
             .withColumn("dx", F.explode(F.sequence(-F.col("kx"), F.col("kx"))))
             .select(centre_key, F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"),
                     (F.col("y0") + F.col("dy")).alias("cy"),
                     F.pmod(F.col("x0") + F.col("dx"), F.lit(n_lon)).alias("cx"))
             .distinct())
    d = haversine_km(F.col("c_lat"), F.col("c_lon"), F.col("p_lat"), F.col("p_lon"))
    return (reach.join(pts, ["cy", "cx"])
            .select(centre_key, point_key, d.alias("distance_km"))
            .where(F.col("distance_km") <= radius_km))


def nearest_within(centres: DataFrame, points: DataFrame, radius_km: float, k: int,
                   centre_key: str = "city_id", point_key: str = "station_id") -> DataFrame:
    """Per centre the k nearest points within the radius, ranked by distance then key."""
    pairs = pairs_within(centres, points, radius_km, centre_key, point_key)
    w = Window.partitionBy(centre_key).orderBy("distance_km", point_key)
    return (pairs.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(centre_key, "rank", point_key, "distance_km"))


# Search radii tried in turn when assigning each point to its nearest centre;
# the last is half the Earth's circumference, so every point is assigned.
NEAREST_SEARCH_RADII_KM = (5.0, 50.0, 500.0, 5000.0, math.pi * EARTH_RADIUS_KM)


def nearest_centre(points: DataFrame, centres: DataFrame, point_key: str = "station_id",
                   centre_key: str = "city_id") -> DataFrame:
    """Per point the nearest centre (ties: smallest centre key) and its distance.

    Radii grow until every point has a centre; a point whose nearest centre
    lies within radius r is found exactly in the pass with that radius.
    """
    remaining = points
    found = []
    for r in NEAREST_SEARCH_RADII_KM:
        pairs = pairs_within(remaining, centres, r, point_key, centre_key)
        best = (pairs.groupBy(point_key)
                .agg(F.min(F.struct("distance_km", centre_key)).alias("b"))
                .select(point_key, F.col(f"b.{centre_key}").alias(centre_key),
                        F.col("b.distance_km").alias("distance_km")))
        found.append(best)
        remaining = remaining.join(best.select(point_key), point_key, "left_anti")
        if remaining.limit(1).count() == 0:
            break
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def neighbour_agreement(hourly: DataFrame, stations: DataFrame, radius_km: float) -> DataFrame:
    """How each station's hourly values compare with those of the stations around it.

    ``hourly`` has one ``value`` per ``station_id`` and ``hour``; ``stations`` has
    ``station_id, lat, lon``. An hour counts when the station and a neighbour
    have a value; the level around is the median of the neighbours' values.
    """
    near = pairs_within(stations, stations.withColumnRenamed("station_id", "neighbour_id"), radius_km,
                        "station_id", "neighbour_id").where("station_id <> neighbour_id")
    around = (hourly.withColumnRenamed("station_id", "neighbour_id")
              .join(near.select("station_id", "neighbour_id"), "neighbour_id")
              .groupBy("station_id", "hour").agg(F.median("value").alias("around")))
    return (hourly.join(around, ["station_id", "hour"]).groupBy("station_id")
            .agg(F.count("*").alias("n_hours"), F.median("value").alias("median_value"),
                 F.median("around").alias("median_around"),
                 F.median(F.abs(F.col("value") - F.col("around"))).alias("median_gap")))


# Links that a task joins up at a time.
LINKS_AT_ONCE = 2_000_000


def _stars(links: pd.DataFrame) -> pd.DataFrame:
    """Each node of ``links`` (a, b) that has a smaller one in reach, beside the smallest."""
    ids, ends = np.unique(np.concatenate([links["a"], links["b"]]), return_inverse=True)
    a, b = ends[:len(links)], ends[len(links):]
    low = np.arange(len(ids))
    while (low[a] != low[b]).any():
        np.minimum.at(low, np.maximum(low[a], low[b]), np.minimum(low[a], low[b]))
        while (low != low[low]).any():
            low = low[low]
    lower = low < np.arange(len(ids))
    return pd.DataFrame({"a": ids[lower], "b": ids[low[lower]]})


def _joined_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for part in parts:
        held, size = [*held, part], size + len(part)
        if size >= LINKS_AT_ONCE:
            yield _stars(pd.concat(held))
            held, size = [], 0
    if size:
        yield _stars(pd.concat(held))


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Component label (the smallest node id) of every node.

    ``nodes`` has ``id``; ``edges`` has ``src, dst``. Every task first joins up the
    links it holds, which leaves at most one per node. Then two steps alternate until
    each linked node hangs on its component's smallest node alone: a node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows. The
    rounds grow with the logarithm of the longest chain that is left. Links are
    checkpointed so the lineage stays one step long.
    """
    kind = edges.schema["src"].dataType.simpleString()

    def joined_up(links: DataFrame) -> DataFrame:
        out = links.mapInPandas(_joined_up, f"a {kind}, b {kind}")
        return stored(out) if checkpoint else out.persist()

    # Neighbouring ids are dealt to the same task, as they are often linked.
    links = joined_up(joined_up(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).repartitionByRange("a"))
    while True:
        # Done when no node has two links down, or one to a node that has a link down itself.
        roots = links.select(F.col("b").alias("a"), F.lit(1).alias("up"), F.lit(0).alias("down")).distinct()
        ends = links.select("a", F.lit(0).alias("up"), F.lit(1).alias("down")).union(roots)
        if ends.groupBy("a").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).where("down > 1 or (up > 0 and down > 0)").isEmpty():
            return nodes.select("id").join(links.withColumnRenamed("a", "id"), "id", "left").select("id", F.coalesce("b", "id").alias("label"))
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = joined_up(links.join(lowest.withColumnRenamed("a", "b"), "b", "left")
                          .select("a", F.coalesce("low", "b").alias("b")).repartitionByRange("a"))
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        handed = links.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = joined_up(handed.union(lowest.select("a", F.col("low").alias("b"))).repartitionByRange("a"))
