"""Learned jobs: PM10 forecast, daily-profile clusters, sensor faults, imputation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstats.functions.time import SECONDS_PER_HOUR, hour_index
from airstats.operators import models as mo
from airstats.operators import readings as rd
from airstats.operators.joins import broadcast_if_small
from airstats.operators.quality import MAD_TO_SIGMA
from airstats.sources.tables import Tables
from airstats.sources.workspace import stored

FORECAST_CUTOFF = "2024-12-24T00:00:00Z"
FORECAST_END = "2024-12-30T23:00:00Z"


def _by_hour(rows: DataFrame) -> DataFrame:
    """The readings with their clock hour ``h``, dealt out by station and hour.

    So the readings of an hour meet before they are summed up: sums for each
    hour in each part of the input would take memory that grows with the part.
    """
    return (rows.select("station_id", "param", hour_index("from_ts").alias("h"), "value")
            .repartition("station_id", "h"))


def _hourly(rows: DataFrame, with_param: bool = False) -> DataFrame:
    keys = ["station_id", "param"] if with_param else ["station_id"]
    return _by_hour(rows).groupBy(*keys, "h").agg(F.avg("value").alias("v"))


def _ts(h: F.Column) -> F.Column:
    return F.timestamp_seconds(h * SECONDS_PER_HOUR)


def pm10_forecast(spark: SparkSession, tables_dir: str, cutoff=FORECAST_CUTOFF,
                  horizon_end=FORECAST_END) -> DataFrame:
    """Hourly PM10 forecast per listed station for the week after ``cutoff``.

    Trained only on readings starting before ``cutoff``: an empirical-Bayes
    seasonal profile per station and hour of day, fitted on plausible values
    (no negative concentrations or failure values).
    """
    t = Tables(spark, tables_dir)
    rows = rd.listed_readings(t.readings.where(F.col("param") == "PM10"), t.city_stations)
    # One pass gives both the hourly values and the hourly values of plausible
    # readings only; the small hourly table is cached for the model's passes.
    both = (_by_hour(rows).groupBy("station_id", "h")
            .agg(F.avg("value").alias("v"),
                 F.avg(F.when(mo.is_plausible(F.col("value")), F.col("value"))).alias("pv"))
            .cache())
    all_hourly = both.select("station_id", "h", "v")
    train_hourly = both.where(F.col("pv").isNotNull()).select("station_id", "h",
                                                              F.col("pv").alias("v"))
    pred, _ = mo.seasonal_forecast(train_hourly, all_hourly, cutoff, horizon_end)
    return pred.select("station_id", _ts(F.col("h")).alias("hour_ts"), "predicted")


def station_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 3,
                             seed: int = 7) -> DataFrame:
    """Cluster listed stations by the shape of their normalised daily PM10 profile.

    Each cluster is named by its centre's shape: 'traffic' (morning peak),
    'heating' (evening and night peak) or 'background' (flat).
    """
    t = Tables(spark, tables_dir)
    hourly = _hourly(mo.plausible(rd.listed_readings(t.readings.where(F.col("param") == "PM10"),
                                                     t.city_stations)))
    prof = mo.daily_profiles(hourly.withColumn("hod", F.pmod("h", F.lit(24)).cast("int")))
    cols = [f"h{i}" for i in range(24)]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(prof).cache()
    n = vec.count()
    if n == 0:
        return spark.createDataFrame(
            [], "station_id bigint, cluster int, kind string, level double, peak_hour int")
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    kinds = [(i, mo.profile_kind(list(c))) for i, c in enumerate(model.clusterCenters())]
    names = spark.createDataFrame(kinds, "cluster int, kind string")
    peak = F.array_position(F.array(*[F.col(c) for c in cols]),
                            F.array_max(F.array(*[F.col(c) for c in cols]))) - 1
    return (model.transform(vec).join(F.broadcast(names), "cluster")
            .select("station_id", "cluster", "kind", "level", peak.cast("int").alias("peak_hour")))


def reading_anomaly_model(spark: SparkSession, tables_dir: str, stuck_hours: int = 6,
                          glitch_score: float = 8.0, drift_score: float = 3.0) -> DataFrame:
    """Sensor faults per listed station: stuck values, glitches and PM drift.

    * stuck: a code's hourly mean repeats unchanged for ``stuck_hours`` or more.
    * glitch: a known failure value, or an hourly mean more than
      ``glitch_score`` scaled MADs from the station's median for the code.
    * drift: PM25 departs from what the station's learned PM25-PM10 line
      predicts, over a trailing three-day window.
    """
    t = Tables(spark, tables_dir)
    # One pass over the readings: hourly means without failure values, and whether one occurred.
    failed = F.col("value").isin(*mo.SENTINEL_VALUES)
    hourly = (_by_hour(rd.listed_readings(t.readings, t.city_stations))
              .groupBy("station_id", "param", "h")
              .agg(F.avg(F.when(~failed, F.col("value"))).alias("v"), F.max(failed).alias("sentinel"))
              .cache())
    stuck = (mo.stuck_runs(hourly.where(F.col("v").isNotNull()), stuck_hours)
             .select("station_id", "param", _ts(F.col("h1")).alias("start_ts"),
                     _ts(F.col("h2")).alias("end_ts"), F.lit("stuck").alias("fault"),
                     F.col("n").cast("double").alias("score")))
    med = hourly.groupBy("station_id", "param").agg(F.median("v").alias("m"))
    dev = hourly.join(broadcast_if_small(med), ["station_id", "param"]) \
                .withColumn("d", F.abs(F.col("v") - F.col("m")))
    mad = dev.groupBy("station_id", "param").agg(F.median("d").alias("mad"))
    scored = (dev.join(broadcast_if_small(mad), ["station_id", "param"])
              .withColumn("score", F.when(F.col("mad") > 0, F.col("d") / (MAD_TO_SIGMA * F.col("mad")))))
    glitch = (scored.where(F.col("sentinel") | (F.col("score") > glitch_score))
              .select("station_id", "param", _ts(F.col("h")).alias("start_ts"),
                      _ts(F.col("h")).alias("end_ts"), F.lit("glitch").alias("fault"),
                      F.coalesce("score", F.lit(float("inf"))).alias("score")))
    pairs = (hourly.where(F.col("param").isin("PM25", "PM10"))
             .groupBy("station_id", "h")
             .agg(F.avg(F.when(F.col("param") == "PM10", F.col("v"))).alias("x"),
                  F.avg(F.when(F.col("param") == "PM25", F.col("v"))).alias("y"))
             .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    drift = (mo.pair_drift(pairs, threshold=drift_score)
             .select("station_id", F.lit("PM25").alias("param"), _ts(F.col("h")).alias("start_ts"),
                     _ts(F.col("h")).alias("end_ts"), F.lit("drift").alias("fault"), "score"))
    return stuck.unionByName(glitch).unionByName(drift)


# Which code predicts which, for imputation from the same station.
PARTNER_CODES = {"PM10": "PM25", "PM25": "PM10"}


def impute_hourly(hourly: DataFrame, membership: DataFrame) -> DataFrame:
    """Observed hourly values plus imputed ones for hours a station lacks a code.

    Two per-station lines are learned for each code: from the station's
    partner code (PM25 for PM10 and back) and from the mean of the other
    stations of its city lists at that hour. Where a code is missing in an
    hour in which the station reported something, the available predictor
    with the smaller training error fills it.
    """
    partners = F.create_map(*[x for kv in PARTNER_CODES.items() for x in map(F.lit, kv)])
    codes = list(PARTNER_CODES)
    obs = hourly.where(F.col("param").isin(*codes))
    nb = mo.neighbour_means(obs, membership)
    partner = obs.select("station_id", F.col("h"), F.col("param").alias("pcode"),
                         F.col("v").alias("pv"))
    station_hours = hourly.select("station_id", "h").distinct()
    # Every hour a station reported anything, for each imputed code.
    grid = station_hours.withColumn("param", F.explode(F.array(*[F.lit(c) for c in codes])))
    # Stored, as both lines and the estimates read them.
    feats = stored(grid.join(obs, ["station_id", "param", "h"], "left")
                   .withColumn("pcode", partners[F.col("param")])
                   .join(partner, ["station_id", "h", "pcode"], "left")
                   .join(nb, ["station_id", "param", "h"], "left"))
    lp = mo.fit_line(feats, ["station_id", "param"], "pv", "v") \
           .select("station_id", "param", F.col("a").alias("ap"), F.col("b").alias("bp"),
                   F.col("rmse").alias("ep"))
    ln = mo.fit_line(feats, ["station_id", "param"], "nb", "v") \
           .select("station_id", "param", F.col("a").alias("an"), F.col("b").alias("bn"),
                   F.col("rmse").alias("en"))
    est = feats.join(lp, ["station_id", "param"], "left").join(ln, ["station_id", "param"], "left")
    by_partner = F.col("ap") + F.col("bp") * F.col("pv")
    by_neigh = F.col("an") + F.col("bn") * F.col("nb")
    use_p = by_partner.isNotNull() & (by_neigh.isNull() | (F.col("ep") <= F.col("en")))
    filled = F.when(use_p, by_partner).otherwise(by_neigh)
    method = F.when(use_p, "partner").when(by_neigh.isNotNull(), "neighbours")
    return (est.withColumn("value", F.coalesce("v", filled))
            .withColumn("imputed", F.col("v").isNull())
            .withColumn("method", F.when(F.col("v").isNull(), method))
            .where(F.col("value").isNotNull())
            .select("station_id", "param", "h", "value", "imputed", "method"))


def missing_value_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly PM10 and PM25 per listed station with missing hours filled by a learned
    model from the partner code and neighbouring stations."""
    t = Tables(spark, tables_dir)
    known = rd.listed_readings(t.readings, t.city_stations).where(~F.col("value").isin(*mo.SENTINEL_VALUES))
    hourly = _hourly(known, with_param=True).cache()
    out = impute_hourly(hourly, broadcast_if_small(rd.membership(t.city_stations)))
    return out.select("station_id", "param", _ts(F.col("h")).alias("hour_ts"), "value",
                      "imputed", "method")
