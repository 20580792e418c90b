"""Candle history, outcomes of high-volume minutes and lost trades, against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict

import pytest

from barforge import schemas
from barforge.operators import monitoring, outcomes
from barforge.plans import queries
from tests.test_golden import t

MINUTE = dt.timedelta(minutes=1)


def candle(minute, symbol="BTCUSDT", close=1.0, volume=1.0, count=1, flag=False):
    return (t(minute, 0), symbol, 1.0, 2.0, 1.0, close, volume, count, 1.5, 1.0, 0.0, flag)


@pytest.mark.parametrize("horizons", [(5, 15, 60), (1, 3000)])
def test_outcomes_equal_a_plain_search(spark, horizons):
    minutes = [0, 1, 2, 6, 7, 8, 1430, 1436, 1439, 1440, 1441, 1499, 1500, 2881, 4400]
    rows = [candle(m, s, close=[3.0, 4.0, 2.0, None, 0.0, 5.0, -1.0][(m + k) % 7], flag=m % 3 == 0) for m in minutes for k, s in enumerate(("AUSDT", "BUSDT"))]
    moves = defaultdict(list)
    usable = [(r[1], r[0], r[5], r[11]) for r in rows if r[5] is not None and r[5] > 0]
    for symbol, at, close, flag in usable:
        for h in horizons:
            later = [(b, c) for s, b, c, _ in usable if s == symbol and at < b <= at + h * MINUTE]
            if later:
                moves[symbol, h, flag].append((max(later)[1] - close) / close * 100)
    want = {k: (len(v), sum(v) / len(v), sum(map(abs, v)) / len(v), sum(x > 0 for x in v) / len(v)) for k, v in moves.items()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in outcomes.high_volume_outcomes(spark.createDataFrame(rows, schemas.CANDLES), horizons).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_lost_ranges_of_small_rows(spark):
    ids = [(5, 0), (6, 1), (6, 0), (9, None), (999_999, 3), (1_000_002, 4), (3_500_000, 5)]
    rows = [("AUSDT", i, None if m is None else t(m, 0)) for i, m in ids] + [("BUSDT", 7, t(9, 0)), (None, 8, t(9, 0)), ("AUSDT", None, t(9, 0))]
    got = monitoring.lost_trade_ranges(spark.createDataFrame(rows, "symbol string, trade_id bigint, trade_time timestamp"))
    assert sorted(map(tuple, got.collect())) == [
        ("AUSDT", 7, 8, 2, t(0, 0), None),
        ("AUSDT", 10, 999_998, 999_989, None, t(3, 0)),
        ("AUSDT", 1_000_000, 1_000_001, 2, t(3, 0), t(4, 0)),
        ("AUSDT", 1_000_003, 3_499_999, 2_499_997, t(4, 0), t(5, 0)),
    ]
