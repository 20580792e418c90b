"""Unusual-volume scoring learned from the candle table.

The fixed rule flags a minute whose volume exceeds twice the symbol's mean over the
whole table; it ignores that volume follows the time of day and comes in bursts. This
model learns, per symbol:

* a baseline: the median of log(1 + volume) for each UTC hour of day, and a robust
  spread (1.4826 x the median absolute deviation) around it;
* a recent-activity term: how far above or below its baseline the symbol traded in the
  previous clock hour, weighted by a per-symbol least-squares coefficient in [0, 1].

A candle's score is its deviation from baseline, minus the recent-activity term, in
units of spread. Everything is an aggregation combined on the map side (medians via
``percentile_approx`` sketches) plus joins on (symbol, hour) keys: no window runs over
a whole symbol, so a hot symbol stays spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.bars import HIGH_VOLUME_FACTOR, high_volume
from barforge.operators.volume import with_symbol_mean_volume

MAD_TO_SIGMA = 1.4826
# Smallest spread used, in log-volume units, so a flat history does not flag every change.
MIN_SPREAD = 0.05
SCORE_THRESHOLD = 3.5
ACCURACY = 10_000


def _features(candles: DataFrame) -> DataFrame:
    c = candles.where(F.col("total_volume").isNotNull() & (F.col("total_volume") >= 0))
    return c.select(
        "candle_time", "symbol", "total_volume",
        F.log1p("total_volume").alias("y"),
        F.hour("candle_time").alias("hour_of_day"),
        F.date_trunc("hour", "candle_time").alias("hour_start"),
    )


def fit_volume_model(candles: DataFrame, accuracy: int = ACCURACY) -> tuple[DataFrame, DataFrame]:
    """Learn (baseline and spread per symbol and hour of day, weight per symbol)."""
    f = _features(candles)
    base = f.groupBy("symbol", "hour_of_day").agg(F.percentile_approx("y", 0.5, accuracy).alias("baseline"))
    r = f.join(base, ["symbol", "hour_of_day"]).withColumn("resid", F.col("y") - F.col("baseline"))
    spread = r.groupBy("symbol", "hour_of_day").agg(
        (F.percentile_approx(F.abs("resid"), 0.5, accuracy) * F.lit(MAD_TO_SIGMA)).alias("spread")
    )
    profile = base.join(spread, ["symbol", "hour_of_day"])
    x = _with_recent(r)
    weight = x.groupBy("symbol").agg(
        F.sum(F.col("recent") * F.col("resid")).alias("sxy"), F.sum(F.col("recent") * F.col("recent")).alias("sxx")
    ).select(
        "symbol",
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(F.try_divide("sxy", "sxx"), F.lit(0.0)))).alias("weight"),
    )
    return profile, weight


def _with_recent(r: DataFrame) -> DataFrame:
    """Add ``recent``: the symbol's mean residual in the previous clock hour (0 if none)."""
    hourly = r.groupBy("symbol", "hour_start").agg(F.avg("resid").alias("recent"))
    shifted = hourly.select(
        "symbol", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), "recent"
    )
    return r.join(shifted, ["symbol", "hour_start"], "left").withColumn("recent", F.coalesce("recent", F.lit(0.0)))


def score_volume(candles: DataFrame, profile: DataFrame, weight: DataFrame,
                 threshold: float = SCORE_THRESHOLD, factor: float = HIGH_VOLUME_FACTOR) -> DataFrame:
    """Score every candle with a volume against a fitted model.

    Output: candle_time, symbol, total_volume, hour_of_day, expected_volume (the volume
    the model expects), score, is_unusual (score above ``threshold``) and rule_flag (the
    fixed twice-the-mean rule over the same candles, for comparison)."""
    f = _features(candles)
    r = f.join(profile, ["symbol", "hour_of_day"], "left").withColumn("resid", F.col("y") - F.col("baseline"))
    x = _with_recent(r).join(weight, "symbol", "left")
    w = F.coalesce(F.col("weight"), F.lit(0.0))
    expected_log = F.col("baseline") + w * F.col("recent")
    spread = F.greatest(F.coalesce(F.col("spread"), F.lit(MIN_SPREAD)), F.lit(MIN_SPREAD))
    score = (F.col("y") - expected_log) / spread
    scored = x.select(
        "candle_time", "symbol", "total_volume", "hour_of_day",
        F.expm1(expected_log).alias("expected_volume"),
        score.alias("score"),
    ).withColumn("is_unusual", F.coalesce(F.col("score") > F.lit(threshold), F.lit(False)))
    rule = with_symbol_mean_volume(candles.select("candle_time", "symbol", "total_volume")).select(
        "candle_time", "symbol", high_volume(F.col("total_volume"), F.col("_mean_volume"), factor).alias("rule_flag")
    )
    return scored.join(rule, ["candle_time", "symbol"], "left")


def volume_anomaly_model(candles: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Fit on the candle table and score the same candles."""
    profile, weight = fit_volume_model(candles)
    return score_volume(candles, profile, weight, threshold)
