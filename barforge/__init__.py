"""barforge: market trade data pipelines on Apache Spark.

Decodes exchange trade feeds and topic records, stores each trade once,
builds one-minute OHLCV candles with VWAP, price change and high-volume
flags, backfills candles from kline pages, keeps tables within a retention
window and rolls candles up by hour, day, month and year.

Every job is a DataFrame -> DataFrame function over Spark; table I/O sits
at the edges (``barforge.sources``), streaming jobs live in
``barforge.streaming`` and whole jobs over a warehouse in ``barforge.plans``.
"""

__version__ = "0.1.0"
