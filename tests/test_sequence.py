"""The skew-splitting sequence helpers equal a plain window; the running max equals a
brute-force scan. Data is generated, with one hot key holding most rows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from barforge.operators.sequence import running_max_before, with_key_totals, with_previous


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows, seen = [], set()
    while len(rows) < n:
        key = "HOT" if rnd.random() < 0.6 else rnd.choice(["A", "B", "C", None])
        ts = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 9))
        if (key, ts) in seen:
            continue
        seen.add((key, ts))
        value = None if rnd.random() < 0.05 else rnd.uniform(-5, 100)
        rows.append((key, ts, value))
    return spark.createDataFrame(rows, "k string, ts timestamp, v double")


def test_with_previous_equals_plain_window(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select(
        "k", "ts", F.lag("v").over(w).alias("prev"),
        (F.row_number().over(w) > 1).alias("has_prev"),
        F.sum("v").over(Window.partitionBy("k")).alias("total"),
    )
    got = with_previous(df, ["k"], "ts", ["v"], totals={"total": F.col("v")}).select(
        "k", "ts", F.col("_prev.v").alias("prev"), F.col("_prev").isNotNull().alias("has_prev"), "total"
    )
    a = sorted(map(tuple, got.collect()), key=repr)
    b = sorted(map(tuple, want.collect()), key=repr)
    assert len(a) == len(b) == 3000
    for x, y in zip(a, b):
        assert x[:4] == y[:4]
        assert (x[4] is None and y[4] is None) or abs(x[4] - y[4]) < 1e-6


def test_with_key_totals(spark):
    df = _data(spark, n=500, seed=3)
    got = with_key_totals(df, ["k"], "ts", {"n": F.lit(1)}).groupBy("k").agg(F.max("n"), F.count(F.lit(1))).collect()
    assert all(r[1] == r[2] for r in got)


def test_running_max_before(spark):
    rnd = random.Random(5)
    rows = [(i // 7, i % 7, rnd.randrange(0, 1000)) for i in range(2000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "a long, b long, v long")
    got = {(r["a"], r["b"]): r["high"] for r in running_max_before(df, ["a", "b"], "v", "high", partitions=5).collect()}
    high = None
    for a, b, v in sorted(rows):
        assert got[(a, b)] == high
        high = v if high is None else max(high, v)
