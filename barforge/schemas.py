"""Fixed table schemas and the tracked symbol list."""

from __future__ import annotations

from pyspark.sql import types as T

TRADES = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("trade_time", T.TimestampType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
    ]
)
TRADE_COLUMNS = [f.name for f in TRADES.fields]
TRADE_KEY = ["trade_id"]

CANDLES = T.StructType(
    [
        T.StructField("candle_time", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("trade_count", T.IntegerType()),
        T.StructField("vwap", T.DoubleType()),
        T.StructField("price_range", T.DoubleType()),
        T.StructField("price_change_pct", T.DoubleType()),
        T.StructField("is_high_volume", T.BooleanType()),
    ]
)
CANDLE_COLUMNS = [f.name for f in CANDLES.fields]
CANDLE_KEY = ["candle_time", "symbol"]
# Measures an upsert replaces on an existing key; open_price is kept.
CANDLE_UPDATE_COLUMNS = [c for c in CANDLE_COLUMNS if c not in ("candle_time", "symbol", "open_price")]
BAR_COLUMNS = CANDLE_COLUMNS[:10]

ASSETS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("icon_url", T.StringType()),
    ]
)
ASSET_COLUMNS = [f.name for f in ASSETS.fields]
ASSET_KEY = ["symbol"]

WIRE_TRADES = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("trade_time", T.LongType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
    ]
)

TRADE_FRAMES = T.StructType(
    [
        T.StructField("frame_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("frame", T.StringType()),
    ]
)

TRADE_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

KLINE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The ten core tickers of the venue and their display names, in seeding order.
CORE_ASSETS = [
    ("ORBXUSDT", "Orbix"),
    ("VELQUSDT", "Velquin"),
    ("KRNAUSDT", "Kornata"),
    ("TOMZUSDT", "Tomzar"),
    ("PLYXUSDT", "Polyxen"),
    ("WEFAUSDT", "Wefana"),
    ("MIRQUSDT", "Mirqa"),
    ("DUNOUSDT", "Duno"),
    ("HALXUSDT", "Halix"),
    ("QOPAUSDT", "Qopal"),
]
CORE_SYMBOLS = [s for s, _ in CORE_ASSETS]

# One-minute bars built from stored trades, kept by the late-trade restatement job.
TRADE_BARS = T.StructType(CANDLES.fields[:10])

# Storage layout: each fact table is partitioned by the UTC date of its time column.
PARTITION_COLUMNS = {
    "trades": ("trade_date", "trade_time"),
    "candles_1m": ("candle_date", "candle_time"),
    "trade_bars": ("candle_date", "candle_time"),
}
TABLE_SCHEMAS = {"trades": TRADES, "candles_1m": CANDLES, "assets": ASSETS, "trade_bars": TRADE_BARS}
TABLE_KEYS = {"trades": TRADE_KEY, "candles_1m": CANDLE_KEY, "assets": ASSET_KEY, "trade_bars": CANDLE_KEY}
