"""Reading the exported Parquet tables of a data folder.

A data folder holds one ``<table>.parquet`` per table (``trades``, ``trade_records``,
``trade_frames``, ``candles_1m``, ``kline_pages``, ``assets``). Reads project the
fixed schema so later column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barforge import schemas
from barforge.session import use_utc

_SCHEMAS = {
    "trades": schemas.TRADES,
    "candles_1m": schemas.CANDLES,
    "assets": schemas.ASSETS,
    "trade_frames": schemas.TRADE_FRAMES,
    "trade_records": schemas.TRADE_RECORDS,
    "kline_pages": schemas.KLINE_PAGES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One exported table with its fixed column order and types."""
    use_utc(spark)
    df = spark.read.parquet(table_path(folder, name))
    schema = _SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def schema_of(name: str):
    return _SCHEMAS[name]
