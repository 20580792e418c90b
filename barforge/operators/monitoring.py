"""Ingest monitoring over the trade topic and the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.sequence import running_max_before, with_previous
from barforge.session import materialize
from barforge.sources.records import ARRIVAL_ORDER, all_records, valid_trades

#: Trade ids that are searched for gaps together.
ID_RANGE = 1_000_000
TRADE_FIELDS = ["symbol", "price", "quantity", "trade_time", "is_buyer_maker"]


def topic_redeliveries(records: DataFrame) -> DataFrame:
    """Per record key: all records, undecodable ones, distinct trades, redeliveries and
    trade ids whose deliveries disagree. Three aggregation levels, each partially
    aggregated before its shuffle, so a trade delivered very often stays cheap."""
    d = all_records(records).select(
        F.col("key").cast("string").alias("key_symbol"), "is_valid", "trade_id", *TRADE_FIELDS
    )
    variants = d.groupBy("key_symbol", "is_valid", "trade_id", *TRADE_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    per_trade = variants.groupBy("key_symbol", "is_valid", "trade_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants")
    )
    valid = F.col("is_valid")
    per_key = per_trade.groupBy("key_symbol").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(~valid, F.col("n"))), F.lit(0)).alias("invalid"),
        F.count_if(valid).alias("distinct_trades"),
        F.coalesce(F.sum(F.when(valid, F.col("n") - 1)), F.lit(0)).alias("repeated"),
        F.count_if(valid & (F.col("variants") > 1)).alias("conflicting"),
    )
    return per_key.select(
        F.col("key_symbol").alias("symbol"),
        F.col("records").cast("long"), F.col("invalid").cast("long"), F.col("distinct_trades").cast("long"),
        F.col("repeated").cast("long"), F.col("conflicting").cast("long"),
    )


def trade_id_collisions(trades: DataFrame, records: DataFrame) -> DataFrame:
    """Trade ids used by two or more symbols across stored trades and the topic."""
    stored = trades.where(F.col("symbol").isNotNull()).select(
        "trade_id", "symbol", F.lit(1).alias("_stored"), F.lit(0).alias("_topic")
    )
    topic = valid_trades(records).select(
        "trade_id", "symbol", F.lit(0).alias("_stored"), F.lit(1).alias("_topic")
    )
    per_symbol = stored.unionByName(topic).groupBy("trade_id", "symbol").agg(
        F.sum("_stored").alias("_stored"), F.sum("_topic").alias("_topic")
    )
    per_id = per_symbol.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("_symbols"),
        F.array_sort(F.collect_list("symbol")).alias("symbols"),
        F.max(F.when(F.col("_stored") > 0, F.col("symbol"))).alias("stored_symbol"),
        F.sum("_topic").cast("long").alias("topic_records"),
    )
    return per_id.where(F.col("_symbols") >= 2).select("trade_id", "symbols", "stored_symbol", "topic_records")


def watermark_drop_report(records: DataFrame, lateness_ms: int = 120_000) -> DataFrame:
    """Per symbol, valid records arriving more than ``lateness_ms`` behind the newest
    trade time seen before them (any symbol, in arrival order)."""
    valid = valid_trades(records).select(
        *ARRIVAL_ORDER, "symbol", F.unix_millis("trade_time").alias("_t")
    )
    seen = running_max_before(valid, ARRIVAL_ORDER, "_t", "_high")
    behind = F.col("_high") - F.col("_t")
    return seen.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(behind > F.lit(lateness_ms)).alias("late_records"),
        F.greatest(F.coalesce(F.max(behind), F.lit(0)), F.lit(0)).cast("long").alias("max_behind_ms"),
    )


def first_receipts(wire: DataFrame) -> DataFrame:
    """One wire trade per (symbol, trade_id): the first received (received_at, frame_seq)."""
    first = F.struct("received_at", "frame_seq")
    kept = wire.groupBy("symbol", "trade_id").agg(
        F.min_by(F.struct("received_at", "frame_seq", "price", "quantity", "trade_time", "is_buyer_maker"), first).alias("_f")
    )
    return kept.select("symbol", "trade_id", "_f.*")


def feed_latency_quantiles(wire: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: trades, approximate p50/p90/p99 and the exact maximum of the delay
    from trade time to first receipt, in ms. ``percentile_approx`` keeps a bounded
    sketch per symbol and merges partial sketches, so a hot symbol stays cheap."""
    firsts = first_receipts(wire)
    delay = (F.unix_millis("received_at") - F.col("trade_time")).alias("delay")
    d = firsts.select("symbol", delay)
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"), F.max("delay").alias("max_ms"))
    return agg.select(
        "symbol", "trades",
        F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p90_ms"),
        F.col("_q")[2].cast("long").alias("p99_ms"),
        F.col("max_ms").cast("long").alias("max_ms"),
    )


def approx_trade_counts(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per symbol and UTC hour: exact valid records and HyperLogLog distinct trade ids.
    Repeated deliveries hash to the same register and cannot raise the estimate."""
    valid = valid_trades(records)
    return valid.groupBy("symbol", F.date_trunc("hour", "trade_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("trade_id", rsd).alias("approx_trades"),
    )


def lost_trade_ranges(trades: DataFrame) -> DataFrame:
    """Runs of trade ids that no row of ``trades`` (symbol, trade_id, trade_time) holds, between two ids of a symbol.

    An exchange numbers a symbol's trades without gaps, so these trades were lost and can be
    requested again. Repeats count once. ``lost_after`` and ``lost_before`` are the times of the trades around
    a run. The search for the previous id runs per symbol and range of ids, so no task holds a whole symbol.
    """
    known = trades.where("symbol IS NOT NULL AND trade_id IS NOT NULL")
    known = materialize(known.groupBy("symbol", "trade_id").agg(F.min("trade_time").alias("trade_time")))
    pairs = with_previous(known, ["symbol"], "trade_id", ["trade_id", "trade_time"], unit=ID_RANGE)
    first = F.col("_prev.trade_id") + 1
    return pairs.where(F.col("trade_id") > first).select(
        "symbol", first.alias("first_id"), (F.col("trade_id") - 1).alias("last_id"),
        (F.col("trade_id") - first).alias("missing"),
        F.col("_prev.trade_time").alias("lost_after"), F.col("trade_time").alias("lost_before"),
    )
