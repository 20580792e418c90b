"""Read-only queries over a data folder of exported tables.

Each function takes ``(spark, folder)``, where ``folder`` holds ``<table>.parquet``
files, and returns a DataFrame with the documented columns. Those that use an intermediate
result twice, like ``minute_candles``, write it to the shared folder when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import schemas
from barforge.operators import anomaly, audits, bars, labels, monitoring, orders, outcomes, rollups
from barforge.plans import jobs
from barforge.sources.tables import read_table


def minute_candles(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute OHLCV candles per symbol from stored trades, with VWAP, range,
    change against the previous candle and the high-volume flag."""
    return bars.minute_candles(read_table(spark, folder, "trades"))


def minute_trade_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars per symbol from stored trades, without the per-symbol measures."""
    return bars.minute_trade_bars(read_table(spark, folder, "trades"))


# Default backfill window: the week before 2025-11-17 00:00 UTC, in epoch ms.
BACKFILL_START_MS = 1762732800000
BACKFILL_END_MS = 1763337600000


# --- minute candle table -------------------------------------------------------------


def label_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Stored candles with display name and icon from the symbol dimension."""
    return labels.label_symbols(read_table(spark, folder, "candles_1m"), read_table(spark, folder, "assets"))


def candle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing minutes between each symbol's consecutive stored candles."""
    return audits.candle_gaps(read_table(spark, folder, "candles_1m"))


def candle_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored candles breaking candle invariants, one row per issue."""
    return audits.candle_integrity_audit(read_table(spark, folder, "candles_1m"))


def stored_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored candles whose change disagrees with the previous stored close."""
    return audits.stored_change_audit(read_table(spark, folder, "candles_1m"))


def hourly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rollup of the stored minute candles with day, month and year keys."""
    return rollups.hourly_candles(read_table(spark, folder, "candles_1m"))


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, day, month and year series per symbol from the hourly rollup, labelled."""
    hourly = rollups.hourly_rollup(read_table(spark, folder, "candles_1m"))
    return rollups.dashboard_series(hourly, read_table(spark, folder, "assets"))


def reconcile_trade_bars_with_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Candles rebuilt from stored trades against the stored candle table, minute by minute."""
    trades = read_table(spark, folder, "trades")
    built = bars.minute_candles(trades)
    span = (
        trades.where(F.col("symbol").isNotNull() & F.col("trade_time").isNotNull())
        .agg(F.min("trade_time").alias("lo"), F.max("trade_time").alias("hi"))
        .select(F.date_trunc("minute", "lo").alias("lo"), F.date_trunc("minute", "hi").alias("hi"))
        .first()
    )
    return audits.reconcile_trade_bars_with_candles(
        built, read_table(spark, folder, "candles_1m"), span["lo"], span["hi"]
    )


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Where each symbol occurs: trades, topic, candles, kline requests, dimension."""
    return audits.symbol_coverage(
        read_table(spark, folder, "trades"),
        read_table(spark, folder, "trade_records"),
        read_table(spark, folder, "candles_1m"),
        read_table(spark, folder, "kline_pages"),
        read_table(spark, folder, "assets"),
    )


# --- feed frames and topic records ---------------------------------------------------


def trade_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Trade ids used by more than one symbol across stored trades and the topic."""
    return monitoring.trade_id_collisions(read_table(spark, folder, "trades"), read_table(spark, folder, "trade_records"))


def topic_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per record key: redelivered, conflicting and undecodable records."""
    return monitoring.topic_redeliveries(read_table(spark, folder, "trade_records"))


def watermark_drop_report(spark: SparkSession, folder: str, lateness_ms: int = 120_000) -> DataFrame:
    """Per symbol, topic trades arriving later than ``lateness_ms`` behind the newest seen."""
    return monitoring.watermark_drop_report(read_table(spark, folder, "trade_records"), lateness_ms)


def approx_trade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and hour: valid topic records and estimated distinct trades."""
    return monitoring.approx_trade_counts(read_table(spark, folder, "trade_records"))


# --- refresh accounting --------------------------------------------------------------

# Default time of a refresh cycle: 2025-11-17 00:00 UTC.
REFRESH_AS_OF = "2025-11-17T00:00:00"


def run_counts(spark: SparkSession, folder: str, as_of: str = REFRESH_AS_OF) -> DataFrame:
    """Row counts a refresh cycle at ``as_of`` reports: expired trades and candles, and
    candles upserted, inserted and updated."""
    return jobs.run_counts(read_table(spark, folder, "trades"), read_table(spark, folder, "candles_1m"), as_of)


def volume_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Stored candles scored against a learned per-symbol volume profile (time of day
    and previous-hour activity), next to the fixed twice-the-mean flag."""
    return anomaly.volume_anomaly_model(read_table(spark, folder, "candles_1m"))


# --- history and signals ---------------------------------------------------------------


def taker_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The market orders behind the stored trades: side, fills, value and how far each moved the price."""
    return orders.taker_orders(read_table(spark, folder, "trades"))
