"""Learned models over hourly station series: forecasting, profile clustering,
fault detection and imputation.

All fitting runs as Spark aggregations or Spark ML estimators on hourly rows
(one per station, code and clock hour), never on collected data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstats.functions.time import SECONDS_PER_HOUR, to_instant

# --- Forecasting -----------------------------------------------------------


def _hod(h: F.Column) -> F.Column:
    return F.pmod(h, F.lit(24)).cast("int")


# Shrinkage strengths tried for the station x hour-of-day means, in pseudo
# observations of the pooled estimate; 0 keeps the raw means and None uses
# the pooled estimate alone.
SHRINKAGE_GRID = (0.0, 2.0, 5.0, 10.0, 20.0, 50.0, None)


def _fit_profile(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Aggregates of the pooled seasonal model: per station and hour of day
    (mean m, count n), per station (level sm), per hour of day (network
    deviation dh) and the global mean."""
    tr = train.withColumn("hod", _hod(F.col("h")))
    g = tr.agg(F.avg("v")).first()[0]
    g = 0.0 if g is None else float(g)
    sh = tr.groupBy("station_id", "hod").agg(F.avg("v").alias("m"), F.count(F.lit(1)).alias("n"))
    st = tr.groupBy("station_id").agg(F.avg("v").alias("sm"))
    net = tr.groupBy("hod").agg((F.avg("v") - F.lit(g)).alias("dh"))
    return sh, st, net, g


def _predict(model, targets: DataFrame, k: float | None) -> DataFrame:
    """Shrunk profile: (n m + k pooled) / (n + k), pooled = station level + hour shape."""
    sh, st, net, g = model
    j = (targets.withColumn("hod", _hod(F.col("h")))
         .join(sh, ["station_id", "hod"], "left").join(st, "station_id", "left")
         .join(F.broadcast(net), "hod", "left"))
    pooled = F.coalesce(F.col("sm") + F.coalesce("dh", F.lit(0.0)), F.col("sm"),
                        F.lit(g) + F.coalesce("dh", F.lit(0.0)))
    if k is None:
        pred = pooled
    else:
        pred = F.coalesce((F.col("n") * F.col("m") + F.lit(k) * pooled) / (F.col("n") + F.lit(k)),
                          pooled)
    return j.withColumn("predicted", pred).drop("hod", "m", "n", "sm", "dh")


def is_plausible(value: F.Column, low: float = 0.0) -> F.Column:
    """A concentration fit for training: not negative and not a failure value."""
    return (value >= low) & ~value.isin(*SENTINEL_VALUES)


def plausible(rows: DataFrame, low: float = 0.0) -> DataFrame:
    """Readings fit for training: no negative concentrations, no failure values."""
    return rows.where(is_plausible(F.col("value"), low))


def seasonal_forecast(train_hourly: DataFrame, all_hourly: DataFrame, cutoff, horizon_end,
                      validation_days: int = 7) -> tuple[DataFrame, float | None]:
    """Forecast hourly values after ``cutoff`` up to ``horizon_end`` (inclusive).

    The model is an empirical-Bayes seasonal profile: each station's
    hour-of-day mean is shrunk toward a pooled estimate (the station's level
    plus the network's hour-of-day deviation) with strength k, so sparse
    station-hours borrow from the network. ``train_hourly`` (station_id, h,
    v) holds the values fit for training; k is chosen on the last
    ``validation_days`` before the cutoff, scored against ``all_hourly``,
    then the model is refitted on all training hours. Returns predictions
    for every (station_id, h) of ``all_hourly`` in the horizon and the k.
    """
    cut_h = int(to_instant(cutoff).timestamp()) // SECONDS_PER_HOUR
    end_h = int(to_instant(horizon_end).timestamp()) // SECONDS_PER_HOUR
    val_h = cut_h - 24 * validation_days
    fit = _fit_profile(train_hourly.where(F.col("h") < val_h))
    held = all_hourly.where((F.col("h") >= val_h) & (F.col("h") < cut_h))
    scores = [(_predict(fit, held, k).agg(F.avg(F.abs(F.col("predicted") - F.col("v"))))
               .first()[0], i) for i, k in enumerate(SHRINKAGE_GRID)]
    scored = [(s, i) for s, i in scores if s is not None]
    best = SHRINKAGE_GRID[min(scored)[1]] if scored else SHRINKAGE_GRID[3]
    model = _fit_profile(train_hourly.where(F.col("h") < cut_h))
    targets = all_hourly.where((F.col("h") >= cut_h) & (F.col("h") <= end_h)).select("station_id", "h")
    return _predict(model, targets, best), best


# --- Profile clustering ----------------------------------------------------


def daily_profiles(hourly: DataFrame) -> DataFrame:
    """Per station the 24 hour-of-day means divided by the station's mean level.

    Stations missing an hour of day or with a non-positive level are left out.
    """
    prof = (hourly.groupBy("station_id").pivot("hod", list(range(24))).agg(F.avg("v")))
    cols = [str(i) for i in range(24)]
    level = sum(F.col(c) for c in cols) / 24.0
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return (prof.where(complete).withColumn("level", level).where(F.col("level") > 0)
            .select("station_id", "level",
                    *[(F.col(c) / F.col("level")).alias(f"h{c}") for c in cols]))


def profile_kind(centre: list[float]) -> str:
    """Name a cluster centre's daily shape.

    Traffic sites have a peak of its own in the morning rush (6-9 h UTC),
    above both the night before and the midday after; other sites that vary
    are heating sites, which peak in the evening; flat shapes are background
    sites.
    """
    amp = max(centre) - min(centre)
    if amp < 0.25:
        return "background"
    morning = sum(centre[6:10]) / 4
    around = max(sum(centre[1:5]) / 4, sum(centre[11:15]) / 4)
    return "traffic" if morning - around >= 0.1 * amp else "heating"


# --- Fault detection ---------------------------------------------------------

# Values the sensors send when they fail.
SENTINEL_VALUES = [-999.0, 9999.0]


def stuck_runs(hourly_code: DataFrame, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive clock hours with the same value.

    A run is read off its last hour, which knows the run's first one, so the many
    short runs are dropped as they pass and never held as groups.
    """
    w = Window.partitionBy("station_id", "param").orderBy("h")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = hourly_code.withColumn("brk", F.coalesce(
        (F.lag("h").over(w) != F.col("h") - 1) | (F.lag("v").over(w) != F.col("v"))
        | F.lag("h").over(w).isNull(), F.lit(False)))
    runs = (step.withColumn("run", F.sum(F.col("brk").cast("int")).over(so_far))
            .withColumn("h1", F.max(F.when(F.col("brk"), F.col("h"))).over(so_far))
            .withColumn("last", F.lead("brk", 1, True).over(w)))
    return (runs.where("last").withColumn("n", F.col("h") - F.col("h1") + 1)
            .where(F.col("n") >= min_hours)
            .select("station_id", "param", "run", "h1", F.col("h").alias("h2"), "n", "v"))


def pair_drift(pairs: DataFrame, window_hours: int = 72, threshold: float = 3.0) -> DataFrame:
    """Hours where a station's PM25 departs from what its PM10 predicts.

    Per station a least-squares line PM25 = a + b * PM10 is fitted from
    aggregates (the normal joint behaviour); the trailing mean residual over
    ``window_hours`` is scored against the residual spread, and hours scoring
    above ``threshold`` are flagged as drift.
    """
    fit = (pairs.groupBy("station_id")
           .agg(F.covar_samp("x", "y").alias("cxy"), F.var_samp("x").alias("vx"),
                F.avg("x").alias("mx"), F.avg("y").alias("my"), F.count(F.lit(1)).alias("n"))
           .where((F.col("n") >= 48) & (F.col("vx") > 0))
           .withColumn("b", F.col("cxy") / F.col("vx"))
           .withColumn("a", F.col("my") - F.col("b") * F.col("mx")))
    res = (pairs.join(fit.select("station_id", "a", "b"), "station_id")
           .withColumn("r", F.col("y") - (F.col("a") + F.col("b") * F.col("x"))))
    sd = res.groupBy("station_id").agg(F.stddev_samp("r").alias("sd"))
    w = (Window.partitionBy("station_id").orderBy("h")
         .rangeBetween(-(window_hours - 1), 0))
    return (res.join(sd, "station_id").where(F.col("sd") > 0)
            .withColumn("roll", F.avg("r").over(w))
            .withColumn("score", F.abs(F.col("roll")) / F.col("sd"))
            .where(F.col("score") > threshold))


# --- Imputation --------------------------------------------------------------


def neighbour_means(hourly: DataFrame, membership: DataFrame) -> DataFrame:
    """Per station, code and hour the mean of the other stations of its city lists.

    Built from per-city hourly sums minus the station's own value, so no
    station pairs are formed; a station in several lists takes the mean over
    its cities.
    """
    per_city = (hourly.join(membership, "station_id")
                .groupBy("city_id", "param", "h")
                .agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n")))
    own = hourly.select("station_id", "param", "h", F.col("v").alias("own"))
    cand = (membership.join(per_city, "city_id")
            .join(own, ["station_id", "param", "h"], "left")
            .withColumn("nb", F.when(F.col("own").isNull(), F.col("s") / F.col("n"))
                        .when(F.col("n") > 1, (F.col("s") - F.col("own")) / (F.col("n") - 1))))
    return (cand.where(F.col("nb").isNotNull())
            .groupBy("station_id", "param", "h").agg(F.avg("nb").alias("nb")))


def fit_line(df: DataFrame, keys: list[str], x: str, y: str, min_n: int = 24) -> DataFrame:
    """Least-squares ``y = a + b x`` per key from aggregates, with residual RMSE."""
    return (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                 F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
                 F.var_pop(y).alias("vy"))
            .where((F.col("n") >= min_n) & (F.col("vx") > 0))
            .withColumn("b", F.col("cxy") / F.col("vx"))
            .withColumn("a", F.col("my") - F.col("b") * F.col("mx"))
            .withColumn("rmse", F.sqrt(F.greatest(F.lit(0.0),
                                                  F.col("vy") - F.col("b") * F.col("cxy"))))
            .select(*keys, "a", "b", "rmse"))
