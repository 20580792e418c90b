"""The daily run of a warehouse: load the kline history once, then store, expire and refresh day by day."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.plans import jobs
from barforge.sources.warehouse import Warehouse
from barforge.streaming.ingest import ingest_batch


def run_day(wh: Warehouse, records: DataFrame, day: dt.date, quarantine_folder: str, keep: dt.timedelta = jobs.RETENTION) -> DataFrame:
    """Store the day's new trades among ``records``, quarantine what doesn't decode, then refresh as of the next midnight.

    Days are told apart by append time. Returns the cycle's counts: day, step, row_count.
    """
    start = dt.datetime.combine(day, dt.time())
    today = records.where(F.col("timestamp").between(jobs.ts_literal(start), jobs.ts_literal(start + dt.timedelta(days=1, microseconds=-1))))
    ingest_batch(wh, today, quarantine_folder, day.toordinal())
    counts = jobs.refresh_cycle(wh, start + dt.timedelta(days=1), keep, keep_bars=True)
    return counts.select(F.lit(day).alias("day"), "step", "row_count")


def run_days(wh: Warehouse, records: DataFrame, quarantine_folder: str, keep: dt.timedelta = jobs.RETENTION) -> DataFrame:
    """``run_day`` for every day that has records, in order."""
    days = sorted(r[0] for r in records.select(F.to_date("timestamp")).distinct().collect() if r[0] is not None)
    none = wh.spark.createDataFrame([], "day date, step string, row_count bigint")
    return reduce(DataFrame.unionByName, [run_day(wh, records, day, quarantine_folder, keep) for day in days], none)
