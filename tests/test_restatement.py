"""Restated candles and closed bars follow the hours in which trades arrived, however the stream is cut."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from barforge import schemas
from barforge.operators import bars
from barforge.sources.warehouse import Warehouse
from barforge.streaming import restate

START = dt.datetime(2024, 1, 1)


def made_up_topic():
    """Records of a few symbols over four days, some late, repeated or undecodable: (arrival, trade) in order."""
    rng, out = random.Random(7), []
    for i in range(260):
        arrival = START + dt.timedelta(hours=rng.choice([20, 21, 44, 45, 69]), seconds=rng.randrange(3600))
        time = arrival - dt.timedelta(seconds=rng.choice([1, 2, 90, 4000, 90_000]))
        time = time.replace(second=rng.randrange(3) * 20, minute=time.minute // 10 * 10, microsecond=0)
        out.append((arrival, {"trade_id": rng.randrange(200), "symbol": rng.choice("AAABC"), "price": rng.randrange(90, 110) + 0.5,
                              "quantity": rng.choice([0.25, 0.5, 1.0, 8.0]), "trade_time": int((time - dt.datetime(1970, 1, 1)).total_seconds()) * 1000, "is_buyer_maker": False}))
    return sorted(out, key=lambda x: x[0])


def records_of(spark, topic):
    rows = [(b"x", json.dumps(trade).encode() if i % 50 else b"{", "spot-trades", 0, i, arrival, 0) for i, (arrival, trade) in topic]
    return spark.createDataFrame(rows, schemas.TRADE_RECORDS)


def warehouse(spark):
    """Two symbols have trades already; one candle comes from another source, and one is out of date."""
    wh = Warehouse.scratch(spark)
    wh.ensure_tables()
    old = [(1000 + i, s, 100.0 + i, 1.0, START + dt.timedelta(minutes=10 * i), True) for i, s in enumerate("AADD")]
    wh.append("trades", spark.createDataFrame(old, schemas.TRADES))
    stale = [(START, "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1.0, 0.0, 0.0, True), (START, "D", 2.0, 2.0, 2.0, 2.0, 2.0, 2, 2.0, 0.0, 0.0, True)]
    wh.append("candles_1m", spark.createDataFrame(stale, schemas.CANDLES))
    return wh


def candles_of(wh):
    return {(r["symbol"], r["candle_time"]): r.asDict() for r in wh.read("candles_1m").collect()}


def test_hours_in_one_batch_equal_hourly_batches_and_a_plain_replay(spark):
    topic = list(enumerate(made_up_topic()))
    at_once, hourly = warehouse(spark), warehouse(spark)
    restate.restate_batch(at_once, records_of(spark, topic), None, 0)
    known = None
    for n, hour in enumerate(sorted({arrival.replace(minute=0, second=0, microsecond=0) for _, (arrival, _) in topic})):
        some = [x for x in topic if x[1][0].replace(minute=0, second=0, microsecond=0) == hour]
        known = restate.restate_batch(hourly, records_of(spark, some), None, n, known=known)
    found = candles_of(at_once)
    assert found == candles_of(hourly)

    trades = {r["trade_id"]: r.asDict() for r in warehouse(spark).read("trades").collect()}
    opens = {("A", START): 1.0, ("D", START): 2.0}
    by_hour = {}
    for i, (arrival, trade) in topic:
        if i % 50 and trade["trade_id"] not in trades:
            trades[trade["trade_id"]] = trade | {"trade_time": dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=trade["trade_time"]), "hour": arrival.replace(minute=0, second=0, microsecond=0)}
            by_hour.setdefault(trades[trade["trade_id"]]["hour"], set()).add(trade["symbol"])
    for hour in sorted(by_hour):
        there = sorted((t for t in trades.values() if t.get("hour", hour) <= hour), key=lambda t: (t["trade_time"], t["trade_id"]))
        for t in there:
            if t["symbol"] in by_hour[hour]:
                opens.setdefault((t["symbol"], t["trade_time"].replace(second=0)), t["price"])
    assert {key: c["open_price"] for key, c in found.items()} == opens

    whole = {(r["symbol"], r["candle_time"]): r for r in bars.minute_candles(at_once.read("trades")).where("symbol <> 'D'").collect()}
    assert len(whole) == len(found) - 1
    assert all(found[key][c] == r[c] for key, r in whole.items() for c in schemas.CANDLE_UPDATE_COLUMNS)


def test_a_redelivered_trade_changes_no_candle(spark):
    wh = warehouse(spark)
    before = candles_of(wh)
    again = wh.read("trades").where("symbol = 'D'").withColumn("trade_time", F.unix_millis("trade_time"))
    again = [(START, r.asDict()) for r in again.collect()]
    assert restate.restate_batch(wh, records_of(spark, list(enumerate(again, 1))), None, 0) is None
    assert candles_of(wh) == before
