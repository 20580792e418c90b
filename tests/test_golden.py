"""Worked cases with hand-computed results. All trades, frames and pages here are made up
for the tests; tickers and prices are invented."""

import datetime as dt

import pytest

from barforge import schemas
from barforge.operators import bars, rollups

D = dt.datetime(2024, 1, 1)


def t(minute, second, ms=0):
    return D + dt.timedelta(minutes=minute, seconds=second, milliseconds=ms)


TRADES = [
    (1, "BTCUSDT", 100.0, 1.0, t(0, 5), False),
    (2, "BTCUSDT", 104.0, 2.0, t(0, 5), True),
    (3, "BTCUSDT", 98.0, 1.0, t(0, 30), True),
    (4, "BTCUSDT", 102.0, 4.0, t(0, 59, 999), False),
    (5, "BTCUSDT", 103.0, 1.0, t(1, 0), True),
    (6, "BTCUSDT", 110.0, 0.0, t(3, 10), True),
    (7, "BTCUSDT", 99.0, 40.0, t(4, 0), False),
    (8, "DOGEUSDT", 0.1234, 10.0, t(0, 10), True),
    (9, "DOGEUSDT", 0.1236, 10.0, t(1, 10), False),
    # Odd rows: no symbol, no time, NULL price.
    (10, None, 1.0, 1.0, t(0, 1), True),
    (11, "BTCUSDT", 1.0, 1.0, None, True),
]


@pytest.fixture()
def trades(spark):
    return spark.createDataFrame(TRADES, schemas.TRADES)


def _rows(df, key=("symbol", "candle_time")):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_minute_candles(trades):
    got = _rows(bars.minute_candles(trades))
    assert len(got) == 6
    b0 = got[("BTCUSDT", t(0, 0))]
    assert (b0["open_price"], b0["high_price"], b0["low_price"], b0["close_price"]) == (100.0, 104.0, 98.0, 102.0)
    assert (b0["total_volume"], b0["trade_count"], b0["vwap"], b0["price_range"]) == (8.0, 4, 101.75, 6.0)
    assert b0["price_change_pct"] == 0.0 and b0["is_high_volume"] is False
    assert got[("BTCUSDT", t(1, 0))]["price_change_pct"] == 0.9804
    b3 = got[("BTCUSDT", t(3, 0))]
    assert b3["vwap"] is None and b3["price_change_pct"] == 6.7961
    b4 = got[("BTCUSDT", t(4, 0))]
    assert b4["price_change_pct"] == -10.0 and b4["is_high_volume"] is True
    d0, d1 = got[("DOGEUSDT", t(0, 0))], got[("DOGEUSDT", t(1, 0))]
    assert d0["vwap"] == 0.12 and d0["price_change_pct"] == 0.0
    assert d1["price_change_pct"] == 0.1621


def test_null_price_on_opening_trade(spark):
    rows = [(1, "X", None, 1.0, t(0, 1), True), (2, "X", 5.0, 1.0, t(0, 2), True)]
    got = bars.minute_trade_bars(spark.createDataFrame(rows, schemas.TRADES)).first()
    assert got["open_price"] is None and got["close_price"] == 5.0 and got["high_price"] == 5.0


def test_hourly_rollup(trades):
    hourly = rollups.hourly_candles(bars.minute_candles(trades))
    h = _rows(hourly)[("BTCUSDT", D)]
    assert h["open_price"] == pytest.approx(103.0) and h["close_price"] == pytest.approx(103.5)
    assert (h["high_price"], h["low_price"], h["total_volume"], h["trade_count"]) == (110.0, 98.0, 49.0, 7)
    assert h["vwap"] == pytest.approx(101.25) and h["price_range"] == 6.0
    assert h["price_change_pct"] == pytest.approx(-0.555875) and h["is_high_volume"] is True
    assert (h["day_start"], h["month_start"], h["year_start"]) == (D, D, D)


FRAMES = [
    (1, t(0, 6), '{"stream":"btcusdt@trade","data":{"t":1,"s":"BTCUSDT","p":"100.00","q":"1.0","T":1704067205000,"m":false,"M":true}}'),
    (2, t(0, 6), '{"t":2,"s":"BTCUSDT","p":"104.00","q":"2.0","T":1704067205000,"m":true}'),
    (3, t(0, 7), '{"result":null,"id":1}'),
    (4, t(0, 8), '{"t":3,"s":"BTCUSDT","p":"abc","q":"1.0","T":1704067230000,"m":true}'),
    (5, t(0, 9), "not json"),
    (6, t(0, 9), '{"t":4,"s":"BTCUSDT","p":"1.0","q":"1.0","m":true}'),
    (7, t(0, 9), '{"t":5,"s":"BTCUSDT","p":1.5,"q":"1.0","T":1704067230000,"m":true}'),
    (8, t(0, 9), '{"t":6,"s":"BTCUSDT","p":"1.5","q":"1.0","T":1704067230000,"m":"true"}'),
    (9, t(0, 9), '{"t":7,"s":null,"p":"1.5","q":"1.0","T":1704067230000,"m":true}'),
    (10, t(0, 9), '{"stream":"x","data":{"t":8,"s":"BTCUSDT","p":"1.5","q":"1.0","T":1.5,"m":true}}'),
    (11, t(0, 9), '{"t":9,"s":"BTCUSDT","p":"1.'),
]


PAGES = [
    (1, "ETHUSDT", 1704067200000, t(0, 1), '[[1704067200000,"3190","3210","3180","3200","10",0,"0",50]]'),
    (2, "ETHUSDT", 1704067200001, t(0, 2),
     '[[1704067260000,"3200","3205","3195","3201","10",0,"0",40],[1704067320000,"3201","3201","3201","3201","40",0,"0",5]]'),
    (3, "ETHUSDT", 1704067320001, t(0, 3), "[]"),
    (4, "ETHUSDT", 1704067320001, t(0, 4), '{"code":-1,"msg":"error"}'),
    (5, "ETHUSDT", 1704067200001, t(0, 5), '[[1704067260000,"3200","","3195","3201","10",0,"0",40], 7]'),
]


def test_audits_on_odd_candles(spark):
    from barforge.operators import audits

    rows = [
        # Made-up stored candles: an open below the low, a NULL close, a zero-volume vwap, a gap.
        (t(0, 0), "X", 90.0, 110.0, 95.0, 100.0, 5.0, 3, 100.0, 15.0, 0.0, False),
        (t(1, 0), "X", 100.0, 101.0, 99.0, None, 1.0, 1, 100.0, 2.0, 1.0, False),
        (t(2, 0), "X", 100.0, 101.0, 99.0, 101.0, 0.0, 2, 100.5, 2.0, 0.0, False),
        (t(6, 0), "X", 101.0, 103.0, 101.0, 102.0, 1.0, 1, 102.0, 2.0, 0.9901, False),
    ]
    candles = spark.createDataFrame(rows, schemas.CANDLES)
    issues = sorted((r["candle_time"], r["issue"]) for r in audits.candle_integrity_audit(candles).collect())
    assert issues == [(t(0, 0), "open_outside_range"), (t(1, 0), "null_price"), (t(2, 0), "vwap_with_zero_volume")]
    audit = {r["candle_time"]: r for r in audits.stored_change_audit(candles).collect()}
    assert audit[t(1, 0)]["expected_pct"] is None and audit[t(1, 0)]["stored_pct"] == 1.0
    assert t(2, 0) not in audit  # previous close is NULL: expected 0, stored 0
    assert t(6, 0) not in audit  # (102 - 101) / 101 * 100 = 0.9901 to 4 places
    assert t(0, 0) not in audit
    gaps = [(r["gap_start"], r["gap_end"], r["missing_minutes"]) for r in audits.candle_gaps(candles).collect()]
    assert gaps == [(t(3, 0), t(6, 0), 3)]
