"""Topic -> trades: store each trade once, keyed by trade_id (or symbol and trade_id).

Within a micro-batch the first arrival of a key wins, found with a map-side-combined
``min_by`` aggregation; across batches the anti join against the stored table keeps
later copies out. A replayed batch therefore appends nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge import schemas
from barforge.operators import dedup
from barforge.plans.trade_store import store_trades
from barforge.session import Intermediates, materialize
from barforge.sources import frames as frames_src
from barforge.sources.records import ARRIVAL_ORDER, decode_trade_records
from barforge.sources.warehouse import Warehouse
from barforge.functions.timekeys import from_epoch_ms
from barforge.streaming.common import run_to_end, write_batch
from barforge.streaming.publish import split_classified, to_records

RECORD_QUARANTINE_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


BATCH_COUNTS = "batch_id long, records long, invalid long, valid long, appended long"


def ingest_batch(
    wh: Warehouse, records: DataFrame, quarantine_folder: str | None, batch_id: int,
    key: Sequence[str] = schemas.TRADE_KEY, metrics_folder: str | None = None,
    store: Callable[[Warehouse, DataFrame, DataFrame], None] = store_trades,
) -> DataFrame:
    """Store the new trades of one batch of topic records; quarantine undecodable
    records; with ``metrics_folder``, write the batch's counts (records, invalid,
    valid, appended) there. Returns the appended trades (checkpointed).

    ``store`` gets the new trades and all valid ones, both with their arrival columns."""
    # Stored, not cached: a cached partition is as large as its uncompressed records. Only the quarantine needs keys and values.
    invalid = ~F.col("_d.is_valid")
    raw = [F.when(invalid, F.col(c)).alias(c) for c in ("key", "value")]
    decoded = materialize(decode_trade_records(records).select(*ARRIVAL_ORDER, *raw, "_d"))
    try:
        if metrics_folder:
            seen = decoded.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_d.is_valid")).alias("v")).first()
        if quarantine_folder:
            write_batch(decoded.where(invalid).select(*RECORD_QUARANTINE_COLUMNS), quarantine_folder, batch_id)
        valid = decoded.where("_d.is_valid").select(*ARRIVAL_ORDER, *[f"_d.{c}" for c in schemas.TRADE_COLUMNS])
        new = dedup.new_first_arrivals(valid, wh.read("trades"), list(key), ARRIVAL_ORDER)
        new = materialize(new)
        store(wh, new, valid)
    finally:
        Intermediates().delete(decoded)
    if metrics_folder:
        appended = new.count()
        row = [(int(batch_id), seen["n"], seen["n"] - seen["v"], seen["v"], appended)]
        counts = wh.spark.createDataFrame(row, BATCH_COUNTS).drop("batch_id")
        write_batch(counts, metrics_folder, batch_id)
    return new.select(*schemas.TRADE_COLUMNS)


def ingest_trade_topic(
    wh: Warehouse, records_stream: DataFrame, quarantine_folder: str, checkpoint: str,
    key: Sequence[str] = schemas.TRADE_KEY, metrics_folder: str | None = None,
) -> None:
    """Consume the topic from its earliest record until caught up, storing each trade
    once; resumes from ``checkpoint`` after a stop. With ``metrics_folder``, each
    micro-batch also writes its counts there."""
    wh.ensure_tables()

    @Intermediates()
    def store(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(wh, batch, quarantine_folder, batch_id, key, metrics_folder)

    run_to_end(records_stream.writeStream.foreachBatch(store), checkpoint)


def bounded_capture(wh: Warehouse, records: DataFrame, max_rows: int = 500) -> DataFrame:
    """Consume only the first ``max_rows`` records in arrival order (repeated and
    invalid ones count) and store the new trades among them; returns them."""
    first = records.orderBy(*ARRIVAL_ORDER).limit(max_rows)
    return ingest_batch(wh, first, None, 0)


def live_trades_from_frames(
    wh: Warehouse,
    frames_stream: DataFrame,
    topic_folder: str,
    quarantine_folder: str,
    checkpoint: str,
    symbols: Iterable[str] | None = None,
) -> None:
    """The whole live path in one streaming job: each micro-batch of landed frames is
    published to the topic folder (invalid frames quarantined) and its trades are
    stored once per trade_id, first arrival (received_at, frame_seq) winning."""
    wh.ensure_tables()

    @Intermediates()
    def run(batch: DataFrame, batch_id: int) -> None:
        wire, rejects = split_classified(materialize(frames_src.classify_frames(batch)), symbols)
        write_batch(to_records(wire), topic_folder, batch_id)
        write_batch(rejects, quarantine_folder, batch_id)
        trades = wire.select(
            "received_at", "frame_seq", "trade_id", "symbol", "price", "quantity",
            from_epoch_ms(F.col("trade_time")).alias("trade_time"), "is_buyer_maker",
        )
        new = dedup.new_first_arrivals(trades, wh.read("trades"), ["trade_id"], ["received_at", "frame_seq"])
        store_trades(wh, materialize(new.select(*schemas.TRADE_COLUMNS)), trades)

    run_to_end(frames_stream.writeStream.foreachBatch(run), checkpoint)


def capture_stream(
    wh: Warehouse, records_stream: DataFrame, quarantine_folder: str, checkpoint: str,
    max_rows: int = 500, max_seconds: float = 300.0,
) -> None:
    """The live consumer with caps: store new trades from at most ``max_rows`` records
    (counted in the stream's delivery order, repeats and invalid records included) and
    stop after ``max_seconds`` at the latest. ``bounded_capture`` is the batch form that
    orders a topic dump by arrival first."""
    wh.ensure_tables()

    @Intermediates()
    def store(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(wh, batch, quarantine_folder, batch_id)

    query = (
        records_stream.limit(max_rows).writeStream.outputMode("append").foreachBatch(store)
        .option("checkpointLocation", checkpoint).start()
    )
    try:
        query.awaitTermination(max_seconds)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
