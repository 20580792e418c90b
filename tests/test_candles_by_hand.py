"""One-minute bars against a plain Python pass over the trades, and values that once stopped a job."""

import datetime as dt
import json
from barforge.operators import bars
from barforge.sources.tables import read_table

NOW = dt.datetime(2025, 11, 3, 12, 0)


def test_bars_equal_a_pass_over_the_trades(spark, sf0001):
    trades = read_table(spark, sf0001, "trades")
    got = {(r["candle_time"], r["symbol"]): r for r in bars.minute_trade_bars(trades).collect()}
    groups = {}
    for r in trades.collect():
        if r["trade_time"] and r["symbol"]:
            groups.setdefault((r["trade_time"].replace(second=0, microsecond=0), r["symbol"]), []).append(r)
    checked = 0
    for key, rows in groups.items():
        if any(r["price"] is None or r["quantity"] is None for r in rows):
            continue
        rows.sort(key=lambda r: (r["trade_time"], r["trade_id"]))
        prices, bar = [r["price"] for r in rows], got[key]
        assert (bar["open_price"], bar["close_price"]) == (prices[0], prices[-1])
        assert (bar["high_price"], bar["low_price"], bar["trade_count"]) == (max(prices), min(prices), len(rows))
        assert abs(bar["total_volume"] - sum(r["quantity"] for r in rows)) < 1e-6
        checked += 1
    assert checked > 100
