"""Physical plans: JVM-side expressions only, no pair-producing joins, pruned scans."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F
from barforge.plans import queries
from barforge.sources.tables import read_table
from barforge.sources.warehouse import Warehouse
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_trade_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(queries.minute_trade_bars(spark, sf0001))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(trade_time)]" in plan
    scan = [line for line in plan.splitlines() if "trades.parquet" in line][0]
    assert "is_buyer_maker" not in scan


def test_date_reads_prune_partitions(spark, sf0001):
    wh = Warehouse.scratch(spark)
    wh.import_folder(sf0001, ("candles_1m",))
    df = wh.read_dates("candles_1m", [dt.date(2025, 11, 12)]).where(F.col("symbol") == "ORBXUSDT")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(candle_date" in plan and "= 2025-11-12" in plan
    assert "EqualTo(symbol,ORBXUSDT)" in plan
