"""Market orders behind the trades: one order fills several resting ones, each a trade of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge import schemas
from barforge.operators.sequence import with_previous

#: Trade ids whose neighbours one task looks up together.
IDS_PER_BUCKET = 1_000_000


def taker_orders(trades: DataFrame) -> DataFrame:
    """One row per order: neighbours by trade id of one symbol with the same time and side. Missing ids don't end an order.

    Shows who pressed the price (``side``), how many trades it took (``fills``) and how far the price went from the first to the last
    (``slippage_pct``). Trades with a NULL in any column are ignored. A symbol's trades are spread over ranges of their ids.
    """
    same = ["trade_time", "is_buyer_maker"]
    placed = with_previous(trades.select(*schemas.TRADE_COLUMNS).dropna(), ["symbol"], "trade_id", same, unit=IDS_PER_BUCKET)
    begins = ~F.coalesce((F.col("_prev.trade_time") == F.col("trade_time")) & (F.col("_prev.is_buyer_maker") == F.col("is_buyer_maker")), F.lit(False))
    # All trades of an order share a millisecond, so that its number within that time and side tells it apart.
    number = F.count_if(begins).over(Window.partitionBy("symbol", *same).orderBy("trade_id"))
    orders = placed.withColumn("_order", number).groupBy("symbol", *same, "_order").agg(
        F.min("trade_id").alias("first_trade_id"), F.max("trade_id").alias("last_trade_id"), F.count("*").alias("fills"),
        F.sum("quantity").alias("quantity"), F.sum(F.col("price") * F.col("quantity")).alias("value"),
        F.min_by("price", "trade_id").alias("_first"), F.max_by("price", "trade_id").alias("_last"),
    )
    return orders.select(
        "symbol", "first_trade_id", "last_trade_id", F.col("trade_time").alias("order_time"),
        F.when(F.col("is_buyer_maker"), "sell").otherwise("buy").alias("side"), "fills", "quantity", "value",
        F.try_divide("value", "quantity").alias("avg_price"),
        (F.try_divide(F.col("_last") - F.col("_first"), F.col("_first")) * 100).alias("slippage_pct"),
    )
