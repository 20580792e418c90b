"""Per-key sequence operators that stay parallel when one key is hot.

A window partitioned by symbol alone puts all rows of a symbol in one task; with one
symbol holding a third of the rows that task becomes the job. These helpers split
each key's sequence into time buckets (UTC days by default): the window runs per
(key, bucket), and one small row per bucket carries what crosses bucket boundaries
(the bucket's last row, partial sums). Only that small bucket table is windowed per
key, and its size grows with the number of days, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_seq_bucket"


def _bucketed(df: DataFrame, order: str, unit: str | int) -> DataFrame:
    bucket = F.floor(F.col(order) / unit) if isinstance(unit, int) else F.date_trunc(unit, F.col(order))
    return df.withColumn(_BUCKET, bucket)


def _bucket_table(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    carried: Column | None,
    totals: Mapping[str, Column],
) -> DataFrame:
    aggs = []
    if carried is not None:
        aggs.append(F.max_by(carried, F.col(order)).alias("_tail"))
    aggs += [F.sum(expr).alias(f"_part_{name}") for name, expr in totals.items()]
    per_bucket = df.groupBy(*keys, _BUCKET).agg(*aggs)
    by_key = Window.partitionBy(*keys)
    cols = [F.col(k).alias(f"_b_{k}") for k in keys] + [F.col(_BUCKET).alias("_b_bucket")]
    if carried is not None:
        cols.append(F.lag("_tail").over(by_key.orderBy(_BUCKET)).alias("_prev_tail"))
    cols += [F.sum(f"_part_{name}").over(by_key).alias(name) for name in totals]
    return per_bucket.select(*cols)


def _join_buckets(df: DataFrame, buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [df[k].eqNullSafe(buckets[f"_b_{k}"]) for k in keys] + [df[_BUCKET].eqNullSafe(buckets["_b_bucket"])]
    joined = df.join(buckets, cond, "inner")
    return joined.drop(*[f"_b_{k}" for k in keys], "_b_bucket")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    unit: str | int = "day",
) -> DataFrame:
    """Add ``_prev``: a struct of ``values`` from the previous row of the same key by
    ``order`` (NULL for a key's first row; a struct of NULLs when the previous row's
    values are NULL). ``totals`` adds, per key, the sum of each expression over all of
    the key's rows. ``order`` must be unique within a key: a timestamp, or a number with
    the length of a bucket as ``unit``.
    """
    totals = dict(totals or {})
    carried = F.struct(*[F.col(v) for v in values])
    data = _bucketed(df, order, unit)
    buckets = _bucket_table(data, keys, order, carried, totals)
    joined = _join_buckets(data, buckets, keys)
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(order)
    prev = F.coalesce(F.lag(carried).over(in_bucket), F.col("_prev_tail"))
    return joined.withColumn("_prev", prev).drop(_BUCKET, "_prev_tail")


def with_key_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    totals: Mapping[str, Column],
    unit: str = "day",
) -> DataFrame:
    """Add, per key, the sum of each ``totals`` expression over all of the key's rows.

    Partial sums per (key, bucket) are combined per key and joined back on
    (key, bucket), so a hot key never meets a single task or a broadcast of
    unchecked size.
    """
    data = _bucketed(df, order, unit)
    buckets = _bucket_table(data, keys, order, None, dict(totals))
    return _join_buckets(data, buckets, keys).drop(_BUCKET)


def running_max_before(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows strictly before each row in the
    global ``order`` (NULL for the first row). ``order`` must be unique per row.

    A global running aggregate would run in one task. Instead the rows are range
    partitioned on ``order`` (balanced by sampling, so no bucket is hot), the running
    max is taken within each range, and the maximum of all earlier ranges (one small
    row per range) is joined back.
    """
    from barforge.session import materialize

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    per_range = ranged.groupBy("_range").agg(F.max(value).alias("_range_max"))
    # One row per range partition: a bounded table, windowed and broadcast whole.
    earlier = per_range.select(
        "_range",
        F.max("_range_max").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(within))
    joined = local.join(F.broadcast(earlier), "_range")
    return joined.withColumn(out, F.greatest("_local", "_before")).drop("_range", "_local", "_before")
