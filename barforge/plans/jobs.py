"""Jobs that change warehouse tables.

Every job is safe to rerun: merges and appends are set-based against what is
stored, and a rerun with the same inputs finds nothing left to change. One writer
per table is assumed, as multi-date writes are not atomic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge import schemas
from barforge.functions.timekeys import retention_cutoff, ts_literal
from barforge.operators import bars, dedup, klines, merge, rollups, volume
from barforge.plans.trade_store import build_trade_bars, refresh_trade_bars, store_trades
from barforge.session import Intermediates, materialize
from barforge.sources import klines as klines_src
from barforge.sources.kline_fetch import scan_klines
from barforge.sources.records import ARRIVAL_ORDER, valid_trades
from barforge.sources.warehouse import Warehouse

HOURLY_VIEW = "candles_1h"
RETENTION = dt.timedelta(days=7)


def _distinct_dates(df: DataFrame, time_col: str) -> list[dt.date]:
    """Storage dates touched by ``df`` (one small row per date reaches the driver)."""
    rows = df.select(F.to_date(time_col).alias("d")).where(F.col("d").isNotNull()).distinct().collect()
    return sorted(r["d"] for r in rows)


# --- candle upsert -----------------------------------------------------------------


@Intermediates()
def upsert_candles(wh: Warehouse, incoming: DataFrame) -> dict[str, int]:
    """Merge candles into ``candles_1m``: new keys are inserted; existing keys keep the
    stored open_price and take the other nine measures, NULLs included.

    Incoming candles are compared with the stored ones of their dates in one join,
    which also yields the counts. Only rows that are new or differ in a replaced
    measure are merged, and only the dates holding such rows are rewritten, so a
    rerun or a rebuild that changes little rewrites little. Returns the numbers of
    incoming, inserted and updated candles.
    """
    key = schemas.CANDLE_KEY
    incoming = materialize(incoming.select(*schemas.CANDLE_COLUMNS))
    stored = wh.read_dates("candles_1m", _distinct_dates(incoming, "candle_time"))
    replaced = schemas.CANDLE_UPDATE_COLUMNS
    tagged = stored.select(*key, F.lit(True).alias("_stored"), *[F.col(c).alias(f"_s_{c}") for c in replaced])
    compared = incoming.join(tagged, key, "left")
    same = F.lit(True)
    for c in replaced:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    compared = materialize(
        compared.select(*schemas.CANDLE_COLUMNS, F.col("_stored").isNotNull().alias("_existed"),
                        (F.col("_stored").isNull() | ~same).alias("_changed"))
    )
    counts = compared.agg(
        F.count(F.lit(1)).alias("upserted"),
        F.count_if(~F.col("_existed")).alias("inserted"),
        F.count_if(F.col("_existed")).alias("updated"),
    ).first()
    changed = compared.where(F.col("_changed")).select(*schemas.CANDLE_COLUMNS)
    dates = _distinct_dates(changed, "candle_time")
    if dates:
        merged = merge.merge_candles(wh.read_dates("candles_1m", dates), changed)
        wh.overwrite_dates("candles_1m", merged.select(*schemas.CANDLE_COLUMNS))
    return {k: int(counts[k] or 0) for k in ("upserted", "inserted", "updated")}


@Intermediates()
def reflag_high_volume(wh: Warehouse, factor: float = bars.HIGH_VOLUME_FACTOR) -> int:
    """Recompute ``is_high_volume`` on every stored candle against its symbol's mean
    minute volume over the whole table, and write the flags back.

    Only dates where some flag changes are rewritten. Returns the flags changed."""
    stored = wh.read("candles_1m")
    flagged = volume.reflag_high_volume(stored.withColumnRenamed("is_high_volume", "_old_flag").withColumn(
        "is_high_volume", F.lit(None).cast("boolean")), factor)
    flagged = materialize(
        flagged.withColumn("_flip", ~F.col("is_high_volume").eqNullSafe(F.col("_old_flag")))
    )
    flips = flagged.where(F.col("_flip"))
    changed = flips.count()
    dates = _distinct_dates(flips, "candle_time")
    if dates:
        rows = flagged.where(F.to_date("candle_time").isin(dates)).select(*schemas.CANDLE_COLUMNS)
        wh.overwrite_dates("candles_1m", rows, checkpointed=True)
    return int(changed)


# --- retention ---------------------------------------------------------------------


@Intermediates()
def _expire(wh: Warehouse, table: str, time_col: str, cutoff: dt.datetime) -> int:
    """Delete rows with ``time_col < cutoff`` (NULL times stay): whole dates before the
    cutoff's date are dropped, the cutoff's own date is rewritten. Returns rows removed."""
    cutoff_day = cutoff.date()
    stored = wh.dates(table)
    old = [d for d in stored if d is not None and d < cutoff_day]
    boundary = [d for d in stored if d == cutoff_day]
    if not old and not boundary:
        return 0
    expired = F.col(time_col) < ts_literal(cutoff)
    counts = (
        wh.read_dates(table, old + boundary)
        .agg(
            F.count_if(expired).alias("n"),
            F.count_if(expired & (F.to_date(time_col) == F.lit(cutoff_day))).alias("on_boundary"),
        )
        .first()
    )
    removed = counts["n"]
    if boundary and counts["on_boundary"]:
        keep = materialize(wh.read_dates(table, boundary).where(~expired))
        if keep.isEmpty():
            wh.drop_dates(table, boundary)
        else:
            wh.overwrite_dates(table, keep, checkpointed=True)
    if old:
        wh.drop_dates(table, old)
    return int(removed)


@Intermediates()
def expire_trades(wh: Warehouse, as_of, keep: dt.timedelta = RETENTION) -> int:
    """Drop stored trades older than ``as_of - keep`` and their bars; returns trades removed."""
    cutoff = retention_cutoff(as_of, keep)
    removed = _expire(wh, "trades", "trade_time", cutoff)
    minute = cutoff.replace(second=0, microsecond=0)
    if minute == cutoff:
        _expire(wh, "trade_bars", "candle_time", cutoff)
    else:
        # The minute that the cutoff splits is built again from the trades left in it.
        following = minute + dt.timedelta(minutes=1)
        _expire(wh, "trade_bars", "candle_time", following)
        refresh_trade_bars(wh, wh.read_dates("trades", [minute.date()]).where(F.col("trade_time") < ts_literal(following)))
    return removed


def expire_candles(wh: Warehouse, as_of, keep: dt.timedelta = RETENTION) -> int:
    """Drop stored minute candles older than ``as_of - keep``, from either writer."""
    return _expire(wh, "candles_1m", "candle_time", retention_cutoff(as_of, keep))


# --- hourly view ---------------------------------------------------------------------


def publish_hourly_view(wh: Warehouse, view: str = HOURLY_VIEW) -> DataFrame:
    """(Re)create ``view`` in the warehouse's database over the hourly rollup of ``candles_1m``.

    It is stored in the catalog as SQL text, so other sessions can read it and every read
    re-plans against the table as it is then."""
    wh.spark.sql(rollups.hourly_view_sql(wh.name(view), wh.name("candles_1m")))
    return wh.spark.table(wh.name(view))


# --- refresh cycle -------------------------------------------------------------------


@Intermediates()
def refresh_cycle(wh: Warehouse, as_of, keep: dt.timedelta = RETENTION, keep_bars: bool = False) -> DataFrame:
    """Expire trades and candles with one cutoff, rebuild minute candles from the
    surviving trades, upsert them and republish the hourly view.

    With ``keep_bars``, the trades' bars stay in ``trade_bars`` for the next cycle. Only minutes with
    trades stored since are then aggregated again, instead of all stored trades in every cycle.

    Returns the step counts (step, row_count) the cycle reports.
    """
    trades_expired = expire_trades(wh, as_of, keep)
    candles_expired = expire_candles(wh, as_of, keep)
    if keep_bars:
        build_trade_bars(wh)
        candles = bars.candles_from_bars(wh.read("trade_bars"))
    else:
        candles = bars.minute_candles(wh.read("trades"))
    counts = upsert_candles(wh, candles)
    publish_hourly_view(wh)
    rows = [
        ("trades_expired", trades_expired),
        ("candles_expired", candles_expired),
        ("candles_upserted", counts["upserted"]),
        ("candles_inserted", counts["inserted"]),
        ("candles_updated", counts["updated"]),
    ]
    schema = T.StructType([T.StructField("step", T.StringType()), T.StructField("row_count", T.LongType())])
    return wh.spark.createDataFrame(rows, schema)


def run_counts(trades: DataFrame, candles: DataFrame, as_of, keep: dt.timedelta = RETENTION) -> DataFrame:
    """The counts a refresh cycle with ``as_of`` reports, computed without writing:
    expired trades and candles, and the candles built from surviving trades split into
    inserted (key not among surviving candles) and updated."""
    cutoff = ts_literal(retention_cutoff(as_of, keep))
    t_old = trades.where(F.col("trade_time") < cutoff).agg(F.count(F.lit(1)).alias("n"))
    c_old = candles.where(F.col("candle_time") < cutoff).agg(F.count(F.lit(1)).alias("n"))
    surviving_trades = trades.where(F.col("trade_time").isNull() | (F.col("trade_time") >= cutoff))
    surviving_candles = candles.where(F.col("candle_time") >= cutoff)
    built = bars.minute_trade_bars(surviving_trades).select(*schemas.CANDLE_KEY)
    marked = built.join(
        surviving_candles.select(*schemas.CANDLE_KEY, F.lit(True).alias("_stored")), schemas.CANDLE_KEY, "left"
    )
    split = marked.agg(
        F.count(F.lit(1)).alias("upserted"),
        F.count_if(F.col("_stored").isNull()).alias("inserted"),
        F.count_if(F.col("_stored").isNotNull()).alias("updated"),
    )
    steps = (
        t_old.select(F.lit("trades_expired").alias("step"), F.col("n").alias("row_count"))
        .unionByName(c_old.select(F.lit("candles_expired").alias("step"), F.col("n").alias("row_count")))
        .unionByName(split.select(F.lit("candles_upserted").alias("step"), F.col("upserted").alias("row_count")))
        .unionByName(split.select(F.lit("candles_inserted").alias("step"), F.col("inserted").alias("row_count")))
        .unionByName(split.select(F.lit("candles_updated").alias("step"), F.col("updated").alias("row_count")))
    )
    return steps.select("step", F.col("row_count").cast("long"))


# --- backfill ------------------------------------------------------------------------


def backfill_candles(
    wh: Warehouse,
    pages: DataFrame,
    symbols: Iterable[str] | None,
    start_ms: int,
    end_ms: int,
    factor: float = bars.HIGH_VOLUME_FACTOR,
) -> DataFrame:
    """Decode kline pages, derive candle metrics, upsert into ``candles_1m`` and then
    re-flag high volume over the whole table.

    Returns the page accounting per symbol (data, empty and error pages, klines).
    """
    with Intermediates() as stored:
        exploded = materialize(klines_src.explode_pages(pages))
        audit = stored.keep(materialize(klines.audit_exploded(exploded)))
        scanned = klines_src.scan_exploded(exploded, symbols, start_ms, end_ms)
        upsert_candles(wh, klines.derive_kline_metrics(scanned))
        reflag_high_volume(wh, factor)
    return audit


def backfill_from_endpoint(
    wh: Warehouse, symbols: Iterable[str], start_ms: int, end_ms: int, factor: float = bars.HIGH_VOLUME_FACTOR, **source: str | int,
) -> DataFrame:
    """Request the klines of ``symbols`` in ``[start_ms, end_ms)`` from an endpoint and backfill ``candles_1m`` with them.

    ``source`` holds the options of :func:`barforge.sources.kline_fetch.scan_klines`: ``url``, or ``fetcher`` for
    another way to get a page. Slices of all symbols are fetched in parallel. A refused symbol keeps its
    stored candles and stops no other. Returns the accounting per symbol: data, empty and error pages, klines.
    """
    # Stored at once: reading the source again would request every page again.
    with Intermediates() as stored:
        pages = materialize(scan_klines(wh.spark, list(symbols), start_ms, end_ms, **source))
        return stored.keep(backfill_candles(wh, pages, None, start_ms, end_ms, factor))


# --- dimension -----------------------------------------------------------------------


@Intermediates()
def seed_assets(wh: Warehouse, rows: Iterable[tuple[str, str]] = tuple(schemas.CORE_ASSETS)) -> int:
    """Add seed (symbol, name) rows whose symbol matches no stored symbol exactly;
    existing rows stay as they are. Returns rows added."""
    seed = wh.spark.createDataFrame(
        [(s, n, None) for s, n in rows], schemas.ASSETS
    )
    new = materialize(dedup.only_new_keys(seed, wh.read("assets"), schemas.ASSET_KEY))
    added = new.count()
    if added:
        wh.append("assets", new)
    return added


def table_columns(wh: Warehouse) -> DataFrame:
    """One row per column of the three tables as stored: table_name, position,
    column_name, data_type, is_key. Read from the tables' catalog schemas."""
    rows = []
    for table in ("trades", "candles_1m", "assets"):
        stored = wh.read(table).schema
        keys = set(schemas.TABLE_KEYS[table])
        for i, f in enumerate(stored.fields, start=1):
            rows.append((table, i, f.name, f.dataType.simpleString().upper(), f.name in keys))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("is_key", T.BooleanType()),
        ]
    )
    return wh.spark.createDataFrame(rows, schema)


# --- trade appends -------------------------------------------------------------------


def new_trades_from_records(records: DataFrame, stored: DataFrame, key=("trade_id",)) -> DataFrame:
    """The first valid record (arrival order) of every trade key not stored yet."""
    valid = valid_trades(records).select(*ARRIVAL_ORDER, *schemas.TRADE_COLUMNS)
    rows = dedup.new_first_arrivals(valid, stored, list(key), ARRIVAL_ORDER)
    return rows.select(*schemas.TRADE_COLUMNS)


def append_new_trades(wh: Warehouse, records: DataFrame, key=("trade_id",)) -> DataFrame:
    """Append the new trades of a topic dump to ``trades``; returns the appended rows
    (checkpointed, so they stay the rows of this append after the table changes)."""
    new = materialize(new_trades_from_records(records, wh.read("trades"), key))
    store_trades(wh, new, new)
    return new


# --- maintenance -------------------------------------------------------------------


@Intermediates()
def compact(wh: Warehouse, table: str, dates: list[dt.date]) -> None:
    """Rewrite the given dates of a fact table as a few files clustered by (symbol, time).

    Streaming appends leave many small files per date; run this for closed dates."""
    if dates:
        wh.overwrite_dates(table, wh.read_dates(table, list(dates)))
