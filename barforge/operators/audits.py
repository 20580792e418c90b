"""Audits and reconciliations over the candle tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.rounding import round_half_away
from barforge.operators.bars import CHANGE_PLACES, change_pct
from barforge.operators.sequence import with_previous

MINUTE_US = 60_000_000


def reconcile_klines_with_trades(trade_candles: DataFrame, kline_candles: DataFrame) -> DataFrame:
    """Trade-built and kline-built candles side by side where both have the minute."""
    t = trade_candles.select(
        "candle_time", "symbol",
        F.col("close_price").alias("close_trades"),
        F.col("total_volume").alias("volume_trades"),
        F.col("trade_count").alias("count_trades"),
    )
    k = kline_candles.select(
        "candle_time", "symbol",
        F.col("close_price").alias("close_klines"),
        F.col("total_volume").alias("volume_klines"),
        F.col("trade_count").alias("count_klines"),
    )
    j = t.join(k, ["candle_time", "symbol"], "inner")
    diff = F.try_divide(F.col("close_klines") - F.col("close_trades"), F.col("close_trades")) * F.lit(100.0)
    return j.select(
        "candle_time", "symbol", "close_trades", "close_klines", "volume_trades", "volume_klines",
        "count_trades", "count_klines", diff.alias("close_diff_pct"),
    )


def reconcile_trade_bars_with_candles(built: DataFrame, stored: DataFrame, first, last) -> DataFrame:
    """Built and stored candles minute by minute over the built time span [first, last].

    ``first`` and ``last`` are the built span's bounds as literals, so the stored
    side's time filter reaches the Parquet scan and its date partitions.
    """
    if first is None:
        stored = stored.where(F.lit(False))
    else:
        stored = stored.where(F.col("candle_time").between(F.lit(first), F.lit(last)))
    b = built.select(
        "candle_time", "symbol", F.lit(True).alias("_b"),
        F.col("open_price").alias("open_built"),
        F.col("close_price").alias("close_built"),
        F.col("total_volume").alias("volume_built"),
        F.col("trade_count").alias("count_built"),
    )
    s = stored.select(
        "candle_time", "symbol", F.lit(True).alias("_s"),
        F.col("open_price").alias("open_stored"),
        F.col("close_price").alias("close_stored"),
        F.col("total_volume").alias("volume_stored"),
        F.col("trade_count").alias("count_stored"),
    )
    j = b.join(s, ["candle_time", "symbol"], "full_outer")
    both = F.col("_b").isNotNull() & F.col("_s").isNotNull()
    side = F.when(both, "both").when(F.col("_b").isNotNull(), "built_only").otherwise("stored_only")
    open_differs = F.when(both, ~F.col("open_built").eqNullSafe(F.col("open_stored")))
    return j.select(
        "candle_time", "symbol", side.alias("side"),
        "close_built", "close_stored", "volume_built", "volume_stored", "count_built", "count_stored",
        open_differs.alias("open_differs"),
    )


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Missing minutes between consecutive stored candles of a symbol."""
    seq = with_previous(candles.select("symbol", "candle_time"), ["symbol"], "candle_time", ["candle_time"])
    prev = F.col("_prev.candle_time")
    gaps = seq.where(prev.isNotNull() & (F.unix_micros("candle_time") - F.unix_micros(prev) > MINUTE_US))
    start = prev + F.expr("INTERVAL 1 MINUTE")
    missing = F.floor((F.unix_micros("candle_time") - F.unix_micros(start)) / F.lit(MINUTE_US)).cast("long")
    return gaps.select(
        "symbol", start.alias("gap_start"), F.col("candle_time").alias("gap_end"), missing.alias("missing_minutes")
    )


NULL_PRICE = "null_price"
HIGH_BELOW_LOW = "high_below_low"
OPEN_OUTSIDE = "open_outside_range"
CLOSE_OUTSIDE = "close_outside_range"
NEGATIVE_VOLUME = "negative_volume"
VWAP_ZERO_VOLUME = "vwap_with_zero_volume"


def candle_integrity_audit(candles: DataFrame) -> DataFrame:
    """One row per stored candle and broken invariant; comparisons with NULL raise nothing
    but ``null_price``."""
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    v = F.col("total_volume")
    checks = [
        (o.isNull() | h.isNull() | lo.isNull() | c.isNull(), NULL_PRICE),
        (h < lo, HIGH_BELOW_LOW),
        ((o < lo) | (o > h), OPEN_OUTSIDE),
        ((c < lo) | (c > h), CLOSE_OUTSIDE),
        (v < 0, NEGATIVE_VOLUME),
        ((v == 0) & F.col("vwap").isNotNull() & (F.col("trade_count") > 0), VWAP_ZERO_VOLUME),
    ]
    issues = F.array(*[F.when(cond, F.lit(name)) for cond, name in checks])
    return candles.select(
        "candle_time", "symbol", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")
    )


def stored_change_audit(candles: DataFrame, tolerance: float = 0.00005) -> DataFrame:
    """Stored candles whose change disagrees with the previous stored close."""
    seq = with_previous(
        candles.select("candle_time", "symbol", "close_price", "price_change_pct"),
        ["symbol"], "candle_time", ["close_price"],
    )
    prev = F.col("_prev.close_price")
    expected = change_pct(F.col("close_price"), prev, lambda x: round_half_away(x, CHANGE_PLACES))
    df = seq.select(
        "candle_time", "symbol", F.col("price_change_pct").alias("stored_pct"),
        expected.alias("expected_pct"), prev.alias("prev_close"),
    )
    s, e = F.col("stored_pct"), F.col("expected_pct")
    differs = (F.abs(s - e) > F.lit(tolerance)) | (s.isNull() != e.isNull())
    return df.where(F.coalesce(differs, F.lit(False)))


def symbol_coverage(
    trades: DataFrame, records: DataFrame, candles: DataFrame, pages: DataFrame, assets: DataFrame
) -> DataFrame:
    """Which symbols occur in trades, the topic, candles, kline requests and the dimension."""
    sources = {
        "in_trades": trades.select("symbol"),
        "in_topic": records.select(F.col("key").cast("string").alias("symbol")),
        "in_candles": candles.select("symbol"),
        "in_klines": pages.select("symbol"),
        "in_assets": assets.select("symbol"),
    }
    flags = list(sources)
    parts = []
    for flag, df in sources.items():
        part = df.where(F.col("symbol").isNotNull()).distinct()
        parts.append(part.select("symbol", *[F.lit(f == flag).alias(f) for f in flags]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    present = union.groupBy("symbol").agg(*[F.bool_or(f).alias(f) for f in flags])
    names = assets.select("symbol", "name")
    folded = assets.groupBy(F.upper(F.trim("symbol")).alias("_folded")).agg(F.min("symbol").alias("folded_match"))
    j = present.join(names, "symbol", "left")
    j = j.join(folded, F.upper(F.trim(j["symbol"])) == folded["_folded"], "left")
    return j.select(
        "symbol", *flags, "name",
        F.when(~F.col("in_assets"), F.col("folded_match")).alias("folded_match"),
    )
