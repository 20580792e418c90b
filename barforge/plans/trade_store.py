"""Storing trades together with the minute bars built from them.

``trade_bars`` is either empty or equal to the bars of all stored trades. Whatever adds
trades therefore goes through ``store_trades``; the first restatement, or refresh that keeps bars, fills the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge import schemas
from barforge.operators import bars
from barforge.session import Intermediates, materialize
from barforge.sources.warehouse import Warehouse


def build_trade_bars(wh: Warehouse) -> None:
    """Fill ``trade_bars`` from all stored trades when it is empty."""
    if not wh.dates("trade_bars"):
        wh.overwrite_dates("trade_bars", bars.minute_trade_bars(wh.read("trades")))


def rebuilt_bars(wh: Warehouse, touching: DataFrame) -> DataFrame:
    """The bars of the (symbol, minute) pairs that the trades ``touching`` fall in, built from the
    stored trades of their dates."""
    minute = F.date_trunc("minute", "trade_time")
    touched = materialize(
        touching.where(F.col("symbol").isNotNull() & F.col("trade_time").isNotNull())
        .select("symbol", minute.alias("candle_time")).distinct()
    )
    trades = wh.read_dates("trades", bar_dates(touched)).withColumn("candle_time", minute)
    return materialize(bars.minute_trade_bars(trades.join(touched, schemas.CANDLE_KEY, "left_semi")))


def bar_dates(keyed: DataFrame) -> list[dt.date]:
    """The dates of ``candle_time``, one small row each."""
    return sorted(r["d"] for r in keyed.select(F.to_date("candle_time").alias("d")).distinct().collect())


def replace_bars(wh: Warehouse, rebuilt: DataFrame) -> None:
    """Put the (stored) bars ``rebuilt`` in the place of those with the same keys."""
    if dates := bar_dates(rebuilt):
        kept = wh.read_dates("trade_bars", dates).join(rebuilt, schemas.CANDLE_KEY, "left_anti")
        wh.overwrite_dates("trade_bars", kept.unionByName(rebuilt))


@Intermediates()
def refresh_trade_bars(wh: Warehouse, touching: DataFrame) -> None:
    """Rebuild, from the stored trades, the bars of the (symbol, minute) pairs that the
    trades ``touching`` fall in. Does nothing while ``trade_bars`` is empty."""
    if wh.dates("trade_bars"):
        replace_bars(wh, rebuilt_bars(wh, touching))


def store_trades(wh: Warehouse, new: DataFrame, batch: DataFrame) -> None:
    """Append ``new`` to ``trades`` and rebuild the bars that any trade of ``batch`` touches.

    ``batch`` holds all trades that were delivered, stored earlier or not, so that a batch
    replayed after a failure between the two steps repairs the bars."""
    wh.append("trades", new)
    refresh_trade_bars(wh, batch)
