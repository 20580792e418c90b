"""How prices move after high-volume minutes, compared with ordinary ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
DAY_US = 1440 * MINUTE_US


def high_volume_outcomes(candles: DataFrame, horizons: Sequence[int] = (5, 15, 60)) -> DataFrame:
    """Per symbol, horizon (minutes) and flag: candles counted, mean move, mean absolute move
    and the share that rose.

    A move is the change in percent from a candle's close to that of the symbol's latest candle
    after it and within the horizon. Candles without a later one there don't count, and those
    without a positive close are left out altogether.

    Windows run per symbol and day. Each part also gets the next part's first candles, as far as
    the longest horizon reaches, so no task holds a symbol's whole history.
    """
    reach = max(horizons) * MINUTE_US
    length = max(DAY_US, reach)
    at = F.unix_micros("candle_time")
    usable = candles.where("close_price > 0").select("symbol", at.alias("at"), "close_price", "is_high_volume")
    own = F.floor(F.col("at") / length)
    near_start = F.col("at") - own * length < reach + 1
    parts = usable.withColumn("own", own).withColumn(
        "part", F.explode(F.when(near_start, F.array(own, own - 1)).otherwise(F.array(own)))
    )
    by_time = Window.partitionBy("symbol", "part").orderBy("at")
    later = [
        F.struct(F.lit(h).cast("int").alias("horizon_minutes"), F.last("close_price").over(by_time.rangeBetween(1, h * MINUTE_US)).alias("later"))
        for h in horizons
    ]
    ahead = parts.withColumn("ahead", F.array(*later)).where("part = own")
    moves = ahead.select("symbol", "is_high_volume", "close_price", F.inline("ahead")).where("later IS NOT NULL")
    move = (F.col("later") - F.col("close_price")) / F.col("close_price") * 100
    return moves.withColumn("move", move).groupBy("symbol", "horizon_minutes", "is_high_volume").agg(
        F.count("*").alias("candles"),
        F.avg("move").alias("mean_move_pct"),
        F.avg(F.abs("move")).alias("mean_abs_move_pct"),
        F.avg((F.col("move") > 0).cast("double")).alias("up_share"),
    )
