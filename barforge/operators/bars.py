"""One-minute bars and candles from stored trades.

``minute_trade_bars`` is one aggregation per (UTC minute, symbol): open and close are
the prices of the first and last trade by (trade_time, trade_id), high/low/volume/
count are plain aggregates and VWAP is sum(price x quantity) / volume. The partial
aggregate runs before the shuffle, so only per-minute states cross the network.

``minute_candles`` adds the two per-symbol measures: the change against the previous
candle's close and the high-volume flag against the symbol's mean minute volume.
Both come from ``operators.sequence``, which keeps a hot symbol spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge import schemas
from barforge.functions.rounding import round_half_away
from barforge.operators.sequence import with_previous
from barforge.session import materialize

VWAP_PLACES = 2
CHANGE_PLACES = 4
HIGH_VOLUME_FACTOR = 2.0


def bar_aggregates() -> list[Column]:
    """Aggregates of one bar: open/close by (trade_time, trade_id), high, low, volume,
    count and the notional sum for VWAP."""
    sequence = F.struct("trade_time", "trade_id")
    return [
        F.min_by("price", sequence).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sequence).alias("close_price"),
        F.sum("quantity").alias("total_volume"),
        F.count(F.lit(1)).cast("int").alias("trade_count"),
        F.sum(F.col("price") * F.col("quantity")).alias("_notional"),
    ]


def finish_bars(aggregated: DataFrame, vwap_places: int = VWAP_PLACES) -> DataFrame:
    """The ten bar columns from ``bar_aggregates`` output (with ``candle_time``)."""
    return aggregated.select(
        "candle_time", "symbol", "open_price", "high_price", "low_price", "close_price",
        "total_volume", "trade_count",
        round_half_away(F.try_divide(F.col("_notional"), F.col("total_volume")), vwap_places).alias("vwap"),
        (F.col("high_price") - F.col("low_price")).alias("price_range"),
    )


def minute_trade_bars(trades: DataFrame, vwap_places: int = VWAP_PLACES) -> DataFrame:
    """Ten bar columns per symbol and UTC minute holding a trade.

    Trades with a NULL symbol or time are skipped. Ties on trade_time are broken by the
    lower trade_id opening first; a NULL price on the opening or closing trade gives a
    NULL open or close. VWAP is rounded half away from zero on its 15-digit value and is
    NULL at zero volume.
    """
    t = trades.where(F.col("symbol").isNotNull() & F.col("trade_time").isNotNull())
    bars = t.groupBy(
        F.date_trunc("minute", F.col("trade_time")).alias("candle_time"), F.col("symbol")
    ).agg(*bar_aggregates())
    return finish_bars(bars, vwap_places)


def change_pct(close: Column, prev_close: Column, rounding) -> Column:
    """((close - prev) / prev) x 100, rounded; 0 without a positive previous close."""
    raw = ((close - prev_close) / prev_close) * F.lit(100.0)
    return (
        F.when(prev_close.isNull() | (prev_close <= 0), F.lit(0.0))
        .when(close.isNull(), F.lit(None).cast("double"))
        .otherwise(rounding(raw))
    )


def high_volume(volume: Column, mean_volume: Column, factor: float) -> Column:
    """volume > factor x mean; false (never NULL) otherwise."""
    return F.coalesce(volume > mean_volume * F.lit(float(factor)), F.lit(False))


def candles_from_bars(
    bars: DataFrame,
    factor: float = HIGH_VOLUME_FACTOR,
    change_places: int = CHANGE_PLACES,
) -> DataFrame:
    """Add price_change_pct and is_high_volume to trade bars; further columns stay, at the end.

    The previous close is that of the symbol's previous bar in this input, across gaps;
    the mean volume is over all of the symbol's bars here, later ones included.
    """
    seq = with_previous(
        materialize(bars),
        keys=["symbol"],
        order="candle_time",
        values=["close_price"],
        totals={
            "_volume_sum": F.col("total_volume"),
            "_volume_n": F.col("total_volume").isNotNull().cast("long"),
        },
    )
    return with_measures(seq, [c for c in bars.columns if c not in schemas.CANDLE_COLUMNS], factor, change_places)


def with_measures(bars: DataFrame, extra: Sequence[str] = (), factor: float = HIGH_VOLUME_FACTOR, change_places: int = CHANGE_PLACES) -> DataFrame:
    """Candles from bars that carry ``_prev.close_price`` of their symbol's previous bar and the sum and number of its volumes (``_volume_sum``, ``_volume_n``)."""
    mean_volume = F.try_divide(F.col("_volume_sum"), F.col("_volume_n"))
    return bars.select(
        *schemas.BAR_COLUMNS,
        change_pct(
            F.col("close_price"), F.col("_prev.close_price"), lambda c: round_half_away(c, change_places)
        ).alias("price_change_pct"),
        high_volume(F.col("total_volume"), mean_volume, factor).alias("is_high_volume"),
        *extra,
    )


def minute_candles(trades: DataFrame, factor: float = HIGH_VOLUME_FACTOR) -> DataFrame:
    """The full twelve-column one-minute candle from stored trades."""
    return candles_from_bars(minute_trade_bars(trades), factor=factor)
