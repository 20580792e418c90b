"""Laws the jobs keep: order and partitioning do not matter, sums are preserved, fresh
bars are consistent, reruns change nothing."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barforge import schemas
from barforge.operators import bars, rollups
from barforge.plans import jobs
from barforge.sources.tables import read_table
from barforge.sources.warehouse import Warehouse

BASE = dt.datetime(2025, 11, 3)
trade_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=50),
        st.sampled_from(["AUSDT", "BUSDT", None]),
        st.one_of(st.none(), st.integers(min_value=1, max_value=10_000).map(lambda c: c / 100)),
        st.integers(min_value=0, max_value=800).map(lambda q: q / 8),
        st.one_of(st.none(), st.integers(min_value=0, max_value=3 * 3600 * 1000).map(
            lambda ms: BASE + dt.timedelta(milliseconds=ms // 500 * 500))),
    ),
    min_size=1, max_size=60, unique_by=lambda r: r[0],
)


def _df(spark, rows):
    return spark.createDataFrame([(i, s, p, q, t, False) for i, s, p, q, t in rows], schemas.TRADES)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=6, deadline=None)
@given(trade_rows)
def test_bars_ignore_order_and_partitioning(spark, rows):
    a = bars.minute_candles(_df(spark, rows))
    b = bars.minute_candles(_df(spark, list(reversed(rows))).repartition(5))
    assert _sorted(a) == _sorted(b)
    fresh = bars.minute_trade_bars(_df(spark, rows)).collect()
    for r in fresh:
        if r["open_price"] is not None and r["close_price"] is not None:
            assert r["low_price"] <= r["open_price"] <= r["high_price"]
            assert r["low_price"] <= r["close_price"] <= r["high_price"]
    usable = [r for r in rows if r[1] is not None and r[4] is not None]
    assert sum(r["trade_count"] for r in fresh) == len(usable)
    assert math.isclose(sum(r["total_volume"] for r in fresh), sum(r[3] for r in usable), abs_tol=1e-9)


def test_rollups_preserve_volume_and_count(spark, sf001):
    candles = read_table(spark, sf001, "candles_1m")
    hourly = rollups.hourly_candles(candles)
    series = rollups.dashboard_series(hourly, read_table(spark, sf001, "assets"))
    total = candles.agg(F.sum("total_volume"), F.sum("trade_count")).first()
    h = hourly.agg(F.sum("total_volume"), F.sum("trade_count")).first()
    assert math.isclose(h[0], total[0], rel_tol=1e-12) and h[1] == total[1]
    for g in series.groupBy("grain").agg(F.sum("total_volume"), F.sum("trade_count")).collect():
        assert math.isclose(g[1], total[0], rel_tol=1e-12) and g[2] == total[1]


def test_append_and_expire_twice_change_nothing(spark, sf0001):
    wh = Warehouse.scratch(spark)
    wh.import_folder(sf0001, ("trades",))
    records = read_table(spark, sf0001, "trade_records")
    first = jobs.append_new_trades(wh, records).count()
    assert first > 0
    assert jobs.append_new_trades(wh, records).count() == 0
    as_of = dt.datetime(2025, 11, 16, 12)
    removed = jobs.expire_trades(wh, as_of)
    after = sorted(map(tuple, wh.read("trades").collect()), key=repr)
    assert removed > 0 and jobs.expire_trades(wh, as_of) == 0
    assert sorted(map(tuple, wh.read("trades").collect()), key=repr) == after


def test_backfill_twice_equals_once(spark, sf0001):
    from barforge.plans.queries import BACKFILL_END_MS, BACKFILL_START_MS

    wh = Warehouse.scratch(spark)
    wh.import_folder(sf0001, ("candles_1m",))
    pages = read_table(spark, sf0001, "kline_pages")
    jobs.backfill_candles(wh, pages, None, BACKFILL_START_MS, BACKFILL_END_MS)
    once = sorted(map(tuple, wh.read("candles_1m").collect()), key=repr)
    jobs.backfill_candles(wh, pages, None, BACKFILL_START_MS, BACKFILL_END_MS)
    assert sorted(map(tuple, wh.read("candles_1m").collect()), key=repr) == once
