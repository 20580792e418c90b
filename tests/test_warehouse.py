"""Warehouse jobs on made-up rows: retention, refresh cycle, seeding and reruns."""

import datetime as dt

from barforge import schemas
from barforge.operators import bars
from barforge.plans import jobs, trade_store
from barforge.sources.warehouse import Warehouse
from tests.test_golden import TRADES, t

AS_OF = dt.datetime(2024, 1, 8, 0, 0, 30)


def _loaded(spark):
    wh = Warehouse.scratch(spark)
    wh.ensure_tables()
    trades = spark.createDataFrame(TRADES, schemas.TRADES)
    wh.append("trades", trades)
    wh.append("candles_1m", bars.minute_candles(trades))
    return wh


def test_refresh_cycle_expires_then_rebuilds(spark):
    wh = _loaded(spark)
    counts = {r["step"]: r["row_count"] for r in jobs.refresh_cycle(wh, AS_OF).collect()}
    # Trades 1, 2 and 8, plus the symbol-less trade 10 at 00:00:01; trade 3 is on the cutoff.
    assert counts["trades_expired"] == 4
    assert counts["candles_expired"] == 2
    assert counts["candles_upserted"] == 5
    assert counts["candles_upserted"] == counts["candles_inserted"] + counts["candles_updated"]
    ids = sorted(r["trade_id"] for r in wh.read("trades").collect())
    assert ids == [3, 4, 5, 6, 7, 9, 11]
    candles = {(r["symbol"], r["candle_time"]): r for r in wh.read("candles_1m").collect()}
    b0 = candles[("BTCUSDT", t(0, 0))]
    assert (b0["open_price"], b0["high_price"], b0["low_price"], b0["close_price"]) == (98.0, 102.0, 98.0, 102.0)
    assert (b0["total_volume"], b0["trade_count"], b0["vwap"], b0["price_range"]) == (5.0, 2, 101.2, 4.0)
    assert ("DOGEUSDT", t(0, 0)) not in candles
    assert candles[("DOGEUSDT", t(1, 0))]["price_change_pct"] == 0.0
    hourly = spark.table(wh.name(jobs.HOURLY_VIEW)).collect()
    assert sum(r["trade_count"] for r in hourly) == sum(r["trade_count"] for r in candles.values())
    before = sorted(map(tuple, wh.read("candles_1m").collect()))
    jobs.refresh_cycle(wh, AS_OF)
    assert sorted(map(tuple, wh.read("candles_1m").collect())) == before


def test_seed_twice_equals_once(spark):
    wh = Warehouse.scratch(spark)
    wh.ensure_tables()
    wh.append("assets", spark.createDataFrame([("ORBXUSDT", "Edited name", None), ("orbxusdt", "Twin", None)], schemas.ASSETS))
    assert jobs.seed_assets(wh) == 9
    assert jobs.seed_assets(wh) == 0
    rows = {r["symbol"]: r["name"] for r in wh.read("assets").collect()}
    assert rows["ORBXUSDT"] == "Edited name" and rows["orbxusdt"] == "Twin" and len(rows) == 11


def test_ensure_tables_keeps_data(spark):
    wh = _loaded(spark)
    n = wh.read("trades").count()
    again = Warehouse(spark, wh.root, wh.database)
    assert again.ensure_tables() == []
    assert again.read("trades").count() == n
    cols = jobs.table_columns(wh).collect()
    assert [(c["position"], c["column_name"], c["data_type"]) for c in cols if c["table_name"] == "trades"] == [
        (1, "trade_id", "BIGINT"), (2, "symbol", "STRING"), (3, "price", "DOUBLE"),
        (4, "quantity", "DOUBLE"), (5, "trade_time", "TIMESTAMP"), (6, "is_buyer_maker", "BOOLEAN"),
    ]


def test_compact_keeps_rows(spark):
    wh = _loaded(spark)
    before = sorted(map(tuple, wh.read("trades").collect()), key=repr)
    jobs.compact(wh, "trades", [d for d in wh.dates("trades") if d is not None])
    assert sorted(map(tuple, wh.read("trades").collect()), key=repr) == before


def test_late_trade_restates_candle_but_keeps_open(spark):
    import json

    from barforge.streaming import restate

    wh = _loaded(spark)
    trade_store.build_trade_bars(wh)
    # A made-up late trade for 00:00:01, delivered after the minute was stored.
    value = {"trade_id": 12, "symbol": "BTCUSDT", "price": 97.0, "quantity": 2.0,
             "trade_time": 1704067201000, "is_buyer_maker": True}
    late = spark.createDataFrame(
        [(b"BTCUSDT", json.dumps(value).encode(), "spot-trades", 0, 1, t(5, 0), 0)], schemas.TRADE_RECORDS
    )
    restate.restate_batch(wh, late, None, 0)
    c = {(r["symbol"], r["candle_time"]): r for r in wh.read("candles_1m").collect()}[("BTCUSDT", t(0, 0))]
    assert (c["open_price"], c["high_price"], c["low_price"], c["close_price"]) == (100.0, 104.0, 97.0, 102.0)
    assert (c["total_volume"], c["trade_count"], c["vwap"], c["price_range"]) == (10.0, 5, 100.8, 7.0)


def test_hourly_view_follows_the_table(spark):
    wh = _loaded(spark)
    view = jobs.publish_hourly_view(wh, "candles_1h_test")
    before = view.agg({"trade_count": "sum"}).first()[0]
    extra = spark.createDataFrame(
        [(t(30, 0), "BTCUSDT", 1.0, 1.0, 1.0, 1.0, 1.0, 3, 1.0, 0.0, 0.0, False)], schemas.CANDLES
    )
    jobs.upsert_candles(wh, extra)
    after = spark.newSession().table(wh.name("candles_1h_test")).agg({"trade_count": "sum"}).first()[0]
    assert after == before + 3


def test_tables_are_recovered_from_their_folders(spark):
    wh = _loaded(spark)
    n_trades, n_candles = wh.read("trades").count(), wh.read("candles_1m").count()
    for table in ("trades", "candles_1m", "assets", "trade_bars"):
        spark.sql(f"DROP TABLE {wh.name(table)}")  # catalog entry only: the tables are external
    assert sorted(wh.ensure_tables()) == ["assets", "candles_1m", "trade_bars", "trades"]
    assert (wh.read("trades").count(), wh.read("candles_1m").count()) == (n_trades, n_candles)


def test_retention_and_restatement_share_a_warehouse(spark):
    import json

    from barforge.streaming import restate

    def record(trade_id, price, time, offset):
        """A made-up topic record."""
        value = {"trade_id": trade_id, "symbol": "BTCUSDT", "price": price, "quantity": 1.0,
                 "trade_time": int((time - dt.datetime(1970, 1, 1)).total_seconds() * 1000), "is_buyer_maker": True}
        return spark.createDataFrame([(b"BTCUSDT", json.dumps(value).encode(), "spot-trades", 0, offset, time, 0)], schemas.TRADE_RECORDS)

    day = dt.timedelta(days=1)
    wh = _loaded(spark)
    restate.restate_batch(wh, record(20, 105.0, t(0, 0) + 2 * day, 1), None, 0)
    jobs.refresh_cycle(wh, t(0, 30) + 8 * day)
    assert dt.date(2024, 1, 1) not in wh.dates("trades") + wh.dates("candles_1m") + wh.dates("trade_bars")
    jobs.append_new_trades(wh, record(21, 106.0, t(5, 0) + 2 * day, 2))
    restate.restate_batch(wh, record(22, 107.0, t(9, 0) + 2 * day, 3), None, 1)
    got = sorted(map(tuple, wh.read("candles_1m").collect()))
    assert got == sorted(map(tuple, bars.minute_candles(wh.read("trades")).collect()))
    assert [r[0] for r in got] == [t(m, 0) + 2 * day for m in (0, 5, 9)]
    # A cutoff within a minute leaves the bar of the trades after it.
    jobs.append_new_trades(wh, record(23, 90.0, t(5, 40) + 2 * day, 4))
    jobs.expire_trades(wh, t(5, 30) + 9 * day)
    left = {r["candle_time"]: r["open_price"] for r in wh.read("trade_bars").collect()}
    assert left == {t(5, 0) + 2 * day: 90.0, t(9, 0) + 2 * day: 107.0}


def test_daily_cycles_keep_bars(spark, tmp_path):
    import json

    from barforge.plans import operation

    def record(trade_id, price, time, arrived):
        """A made-up topic record."""
        value = {"trade_id": trade_id, "symbol": "BTCUSDT", "price": price, "quantity": 1.0,
                 "trade_time": int((time - dt.datetime(1970, 1, 1)).total_seconds() * 1000), "is_buyer_maker": True}
        return (b"BTCUSDT", json.dumps(value).encode(), "spot-trades", 0, trade_id, arrived, 0)

    day = dt.timedelta(days=1)
    wh = _loaded(spark)
    records = [
        record(20, 105.0, t(0, 0) + day, t(0, 1) + day),
        record(21, 90.0, t(0, 50), t(0, 1) + 2 * day),  # late, for a minute that has a bar
        record(22, 106.0, t(0, 0) + 2 * day, t(0, 2) + 2 * day),
        (b"BTCUSDT", b"made-up text, no trade", "spot-trades", 0, 23, t(0, 3) + 2 * day, 0),
    ]
    quarantine = str(tmp_path / "quarantine")
    operation.run_days(wh, spark.createDataFrame(records, schemas.TRADE_RECORDS), quarantine)
    trades = wh.read("trades")
    assert sorted(map(str, wh.read("trade_bars").collect())) == sorted(map(str, bars.minute_trade_bars(trades).collect()))
    built = [sorted(map(str, c.drop("open_price").collect())) for c in (wh.read("candles_1m"), bars.minute_candles(trades))]
    assert built[0] == built[1]
    bad = spark.read.option("recursiveFileLookup", True).parquet(quarantine).collect()
    assert [(bytes(r["key"]), bytes(r["value"]), r["offset"]) for r in bad] == [(b"BTCUSDT", b"made-up text, no trade", 23)]
