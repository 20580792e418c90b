"""Hourly rollup of minute candles and the dashboard's hour/day/month/year series.

The rollup follows the stored view's rules, not a conventional OHLC resample: open,
close, vwap and change are plain means of the minute values, range is the largest
minute range, high/low are max/min and volume/count are sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.operators.labels import label_symbols

MEASURES = [
    "open_price", "high_price", "low_price", "close_price", "total_volume", "trade_count",
    "vwap", "price_range", "price_change_pct", "is_high_volume",
]
GRAINS = ["hour", "day", "month", "year"]


# The rollup rule, one SQL expression per measure; shared by the DataFrame operators
# and the published hourly view.
ROLLUP_SQL = [
    ("open_price", "avg(open_price)"),
    ("high_price", "max(high_price)"),
    ("low_price", "min(low_price)"),
    ("close_price", "avg(close_price)"),
    ("total_volume", "sum(total_volume)"),
    ("trade_count", "CAST(sum(trade_count) AS BIGINT)"),
    ("vwap", "avg(vwap)"),
    ("price_range", "max(price_range)"),
    ("price_change_pct", "avg(price_change_pct)"),
    ("is_high_volume", "bool_or(is_high_volume)"),
]


def _rollup_aggs() -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in ROLLUP_SQL]


def hourly_view_sql(view: str, source_table: str) -> str:
    """SQL that (re)creates ``view`` as the hourly rollup of ``source_table``; the view
    is stored as text, so every read re-plans against the table as it is then."""
    measures = ",\n    ".join(f"{sql} AS {name}" for name, sql in ROLLUP_SQL)
    return f"""CREATE OR REPLACE VIEW {view} AS
SELECT
    date_trunc('hour', candle_time) AS candle_time,
    date_trunc('day', date_trunc('hour', candle_time)) AS day_start,
    date_trunc('month', date_trunc('hour', candle_time)) AS month_start,
    date_trunc('year', date_trunc('hour', candle_time)) AS year_start,
    symbol,
    {measures}
FROM {source_table}
GROUP BY 1, 2, 3, 4, 5
ORDER BY candle_time"""


def hourly_candles(candles: DataFrame) -> DataFrame:
    """One row per symbol and UTC hour holding a minute candle, with day, month and year
    starts as extra keys; ordered by hour."""
    return hourly_rollup(candles).orderBy("candle_time", "symbol")


def hourly_rollup(candles: DataFrame) -> DataFrame:
    """``hourly_candles`` without the final ordering, for further aggregation."""
    hour = F.date_trunc("hour", "candle_time")
    rolled = candles.groupBy(hour.alias("candle_time"), "symbol").agg(*_rollup_aggs())
    keyed = rolled.select(
        "candle_time",
        F.date_trunc("day", "candle_time").alias("day_start"),
        F.date_trunc("month", "candle_time").alias("month_start"),
        F.date_trunc("year", "candle_time").alias("year_start"),
        "symbol",
        *MEASURES,
    )
    return keyed


def dashboard_series(hourly: DataFrame, assets: DataFrame) -> DataFrame:
    """Hour, day, month and year series per symbol from the hourly rows, labelled.

    Each hourly row is expanded to its four (grain, period start) keys and all grains
    are aggregated in one pass, with one shuffle. Coarser grains combine hourly rows by
    the hourly rule (means of hourly means).
    """
    periods = F.array(
        *[
            F.struct(F.lit(g).alias("grain"), F.col(c).alias("period_start"))
            for g, c in zip(GRAINS, ["candle_time", "day_start", "month_start", "year_start"])
        ]
    )
    expanded = hourly.select(F.explode(periods).alias("_p"), "symbol", *MEASURES).select("_p.*", "symbol", *MEASURES)
    rolled = expanded.groupBy("grain", "period_start", "symbol").agg(*_rollup_aggs())
    labelled = label_symbols(rolled, assets)
    return labelled.select("grain", "period_start", "symbol", "name", "icon_url", *MEASURES)
