"""Keep stored candles exact while trades arrive, late ones included.

Each micro-batch of topic records is ingested into ``trades`` once per trade id. ``trade_bars`` holds
the bars that the candles were last built from. Bars that have more trades now are rebuilt from the stored trades of
their minutes; their symbols are the only ones whose candles change.

The change and the high-volume flag of a candle depend on other candles: on the previous close, and on the symbol's mean
volume. One small row per symbol and day (last close, sum and number of volumes) carries both, so that only these days are built again:
days with a changed bar, the day after each, and days with a volume between the old and the new threshold. A symbol that a
run meets for the first time is built again whole, as others may have written its candles.

``trade_bars`` is written last. If a batch fails before, its replay finds the same bars to restate.

Topic records count as arriving in batches of one UTC hour, however many hours a micro-batch brings: a new candle opens with the first
trade of its minute among those that had arrived by the hour that created it. A micro-batch should bring whole hours, in order of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge import schemas
from barforge.operators import bars
from barforge.plans.jobs import upsert_candles
from barforge.plans.trade_store import bar_dates, build_trade_bars, rebuilt_bars, replace_bars
from barforge.session import Intermediates, materialize
from barforge.sources.warehouse import Warehouse
from barforge.streaming.common import run_to_end
from barforge.streaming.ingest import ingest_batch

DAY = ["symbol", "day"]


def day_rows(of_bars: DataFrame) -> DataFrame:
    """Per symbol and day what other days need to know: the last close, and the sum and number of volumes."""
    return of_bars.groupBy("symbol", F.to_date("candle_time").alias("day")).agg(
        F.max_by(F.struct("close_price"), "candle_time").alias("tail"), F.sum("total_volume").alias("volume"), F.count("total_volume").alias("n"),
    )


def threshold(factor: float) -> Column:
    """The volume above which a candle is flagged, from the sums over the symbol's days."""
    return F.try_divide(F.sum("volume"), F.sum("n")) * F.lit(float(factor))


def days_to_rebuild(of_bars: DataFrame, days: DataFrame, changed_days: DataFrame, known: DataFrame | None, factor: float) -> DataFrame:
    """The days whose candles can differ, with the close before them (``_tail``) and their symbol's volumes (``_volume_sum``, ``_volume_n``).

    ``days`` are the current day rows of the changed symbols, ``known`` those of before.
    """
    by_time, whole = Window.partitionBy("symbol").orderBy("day"), Window.partitionBy("symbol")
    marked = days.join(changed_days.select(*DAY, F.lit(True).alias("hit")), DAY, "left")
    marked = materialize(marked.select(
        *DAY, F.lag("tail").over(by_time).alias("_tail"), F.sum("volume").over(whole).alias("_volume_sum"), F.sum("n").over(whole).alias("_volume_n"),
        (F.col("hit").isNotNull() | F.lag("hit").over(by_time).isNotNull()).alias("redo"),
    ))
    redo = marked.where("redo").select(*DAY)
    if known is not None:
        moved = days.groupBy("symbol").agg(threshold(factor).alias("new")).join(known.groupBy("symbol").agg(threshold(factor).alias("old")), "symbol")
        moved = materialize(moved.where("not (new <=> old)"))
        volumes = of_bars.select("symbol", F.to_date("candle_time").alias("day"), "total_volume").join(moved, "symbol")
        # Without a volume so far there was no threshold, and every candle can have crossed it.
        between = (F.col("total_volume") > F.least("old", "new")) & (F.col("total_volume") <= F.greatest("old", "new"))
        redo = redo.union(volumes.where(between | F.col("old").isNull() | F.col("new").isNull()).select(*DAY)).distinct()
    return materialize(marked.drop("redo").join(redo, DAY, "left_semi"))


def opening_prices(wh: Warehouse, changed: DataFrame, new: DataFrame) -> DataFrame:
    """The price that opens each changed minute, were its candle created now: candle_time, symbol, opening.

    A candle is created in the hour in which its minute has a trade and its symbol a new one. Later arrivals don't count, whatever their trade time.
    """
    hour = F.date_trunc("hour", "timestamp")
    first = new.groupBy("symbol").agg(F.min(hour).alias("touched"))
    arrived = new.select("symbol", "trade_id", hour.alias("hour"))
    trades = wh.read_dates("trades", bar_dates(changed)).withColumn("candle_time", F.date_trunc("minute", "trade_time"))
    trades = trades.join(changed.select(*schemas.CANDLE_KEY), schemas.CANDLE_KEY, "left_semi").join(arrived, ["symbol", "trade_id"], "left")
    # Trades stored before this batch were there from the start.
    by_hour = trades.groupBy(*schemas.CANDLE_KEY, F.coalesce("hour", F.lit(0).cast("timestamp")).alias("hour")).agg(F.min(F.struct("trade_time", "trade_id", "price")).alias("first"))
    minutes = by_hour.groupBy(*schemas.CANDLE_KEY).agg(F.min("hour").alias("started"), F.collect_list(F.struct("hour", "first")).alias("hours")).join(first, "symbol", "left")
    there = F.filter("hours", lambda h: h["hour"] <= F.greatest("started", "touched"))
    return minutes.select(*schemas.CANDLE_KEY, F.array_min(F.transform(there, lambda h: h["first"]))["price"].alias("opening"))


def restate_batch(
    wh: Warehouse, records: DataFrame, quarantine_folder: str | None, batch_id: int, factor: float = bars.HIGH_VOLUME_FACTOR, known: DataFrame | None = None,
) -> DataFrame | None:
    """Ingest one batch and restate the candles that its new trades change.

    ``known`` is what the previous batch of the same run returned: the day rows of the symbols that it had built whole.
    """
    build_trade_bars(wh)
    arrived: list[DataFrame] = []

    def store(wh: Warehouse, new: DataFrame, valid: DataFrame) -> None:
        wh.append("trades", new.select(*schemas.TRADE_COLUMNS))
        arrived.extend([new, rebuilt_bars(wh, valid)])

    ingest_batch(wh, records, quarantine_folder, batch_id, store=store)
    new, rebuilt = arrived
    # Trades are only ever added, so a bar has changed if it counts more of them.
    stored = wh.read_dates("trade_bars", bar_dates(rebuilt)).select(*schemas.CANDLE_KEY, F.col("trade_count").alias("counted"))
    changed = materialize(rebuilt.join(stored, schemas.CANDLE_KEY, "left").where("not (trade_count <=> counted)").drop("counted"))
    if changed.isEmpty():
        return known

    symbols = materialize(changed.select("symbol").distinct())
    current = wh.read("trade_bars").join(changed, schemas.CANDLE_KEY, "left_anti").unionByName(changed).join(symbols, "symbol", "left_semi")
    day = F.to_date("candle_time").alias("day")
    if known is None:
        before = None
        days = changed_days = materialize(day_rows(current))
    else:
        before = materialize(known.join(symbols, "symbol", "left_semi"))
        touched = changed.select("symbol", day).distinct()
        first_seen = symbols.join(known, "symbol", "left_anti")
        some = wh.read_dates("trade_bars", bar_dates(changed)).join(changed, schemas.CANDLE_KEY, "left_anti").unionByName(changed)
        some = day_rows(some).join(touched, DAY, "left_semi").join(first_seen, "symbol", "left_anti")
        changed_days = materialize(some.unionByName(day_rows(current.join(first_seen, "symbol", "left_semi"))))
        days = materialize(before.join(changed_days, DAY, "left_anti").unionByName(changed_days))
    redo = days_to_rebuild(current, days, changed_days, before, factor)

    dates = [r["day"] for r in redo.select("day").distinct().collect()]
    of_days = wh.read_dates("trade_bars", dates).join(changed, schemas.CANDLE_KEY, "left_anti").unionByName(changed).withColumn("day", day).join(redo, DAY)
    before_it = F.lag(F.struct("close_price")).over(Window.partitionBy(*DAY).orderBy("candle_time"))
    candles = bars.with_measures(of_days.withColumn("_prev", F.coalesce(before_it, "_tail")), factor=factor)
    candles = candles.join(opening_prices(wh, changed, new).withColumn("named", F.lit(True)), schemas.CANDLE_KEY, "left")
    upsert_candles(wh, candles.withColumn("open_price", F.when(F.col("named"), F.col("opening")).otherwise(F.col("open_price"))))
    replace_bars(wh, changed)
    others = days if known is None else known.join(symbols, "symbol", "left_anti").unionByName(days)
    return materialize(others)


def restate_late_trades(
    wh: Warehouse, records_stream: DataFrame, quarantine_folder: str, checkpoint: str,
    factor: float = bars.HIGH_VOLUME_FACTOR,
) -> None:
    """Ingest the topic and keep ``candles_1m`` equal to candles built from all stored
    trades for every symbol with a new trade; resumes from ``checkpoint``."""
    wh.ensure_tables()
    known: DataFrame | None = None

    def run(batch: DataFrame, batch_id: int) -> None:
        nonlocal known
        with Intermediates() as stored:
            after = restate_batch(wh, batch, quarantine_folder, batch_id, factor, known)
            if after is not known:
                stored.keep(after)
                if known is not None:
                    stored.delete(known)
                known = after

    run_to_end(records_stream.writeStream.foreachBatch(run), checkpoint)
    if known is not None:
        Intermediates().delete(known)
