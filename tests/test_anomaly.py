"""The volume model against a brute-force pandas version, and its held-out accuracy on
injected volume spikes. The candles of the first test are made up."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barforge import schemas
from barforge.operators import anomaly
from barforge.sources.tables import read_table


def _lower_median(values):
    v = sorted(values)
    return v[math.ceil(0.5 * len(v)) - 1]


def _brute_force(pdf: pd.DataFrame) -> pd.DataFrame:
    d = pdf.dropna(subset=["total_volume"]).copy()
    d = d[d.total_volume >= 0]
    d["y"] = np.log1p(d.total_volume)
    d["h"] = d.candle_time.dt.hour
    d["hour_start"] = d.candle_time.dt.floor("h")
    base = d.groupby(["symbol", "h"])["y"].apply(lambda s: _lower_median(list(s))).rename("baseline")
    d = d.join(base, on=["symbol", "h"])
    d["resid"] = d.y - d.baseline
    spread = d.groupby(["symbol", "h"])["resid"].apply(lambda s: _lower_median(list(s.abs())) * 1.4826).rename("spread")
    d = d.join(spread, on=["symbol", "h"])
    hourly = d.groupby(["symbol", "hour_start"])["resid"].mean().rename("recent").reset_index()
    hourly["hour_start"] = hourly.hour_start + pd.Timedelta(hours=1)
    d = d.merge(hourly, on=["symbol", "hour_start"], how="left")
    d["recent"] = d.recent.fillna(0.0)
    w = d.groupby("symbol").apply(
        lambda g: min(1.0, max(0.0, (g.recent * g.resid).sum() / (g.recent**2).sum())) if (g.recent**2).sum() else 0.0,
        include_groups=False,
    ).rename("weight")
    d = d.join(w, on="symbol")
    d["score"] = (d.y - (d.baseline + d.weight * d.recent)) / d.spread.clip(lower=anomaly.MIN_SPREAD)
    return d[["candle_time", "symbol", "score"]]


def test_matches_brute_force(spark):
    rnd = random.Random(11)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for sym, level in [("AAAUSDT", 5.0), ("BBBUSDT", 1.0)]:
        for m in range(0, 3 * 24 * 60, 3):
            when = start + dt.timedelta(minutes=m)
            vol = math.exp(level + math.sin(when.hour / 24 * 6.28) + rnd.gauss(0, 0.4))
            if rnd.random() < 0.01:
                vol = None
            rows.append((when, sym, 1.0, 1.0, 1.0, 1.0, vol, 1, 1.0, 0.0, 0.0, False))
    candles = spark.createDataFrame(rows, schemas.CANDLES)
    got = anomaly.volume_anomaly_model(candles).select("candle_time", "symbol", "score").toPandas()
    want = _brute_force(candles.toPandas())
    m = got.merge(want, on=["candle_time", "symbol"], suffixes=("_got", "_want"))
    assert len(m) == len(want) == len(got)
    assert np.allclose(m.score_got, m.score_want, rtol=1e-9, atol=1e-9)


def test_finds_injected_spikes(spark, sf001):
    candles = read_table(spark, sf001, "candles_1m")
    busy = candles.groupBy("symbol").count().where("count >= 100").select("symbol")
    marked = candles.join(busy, "symbol", "left_semi").withColumn(
        "_spike", F.xxhash64("candle_time", "symbol") % 100 == 0
    )
    spiked = marked.withColumn(
        "total_volume", F.when(F.col("_spike"), F.col("total_volume") * 200 + 1).otherwise(F.col("total_volume"))
    )
    scored = anomaly.volume_anomaly_model(spiked.drop("_spike")).join(
        marked.select("candle_time", "symbol", "_spike"), ["candle_time", "symbol"]
    )
    stats = scored.groupBy("_spike").agg(F.avg(F.col("is_unusual").cast("double")).alias("rate")).collect()
    rate = {r["_spike"]: r["rate"] for r in stats}
    assert rate[True] >= 0.8
    assert rate[False] <= 0.05
