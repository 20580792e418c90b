"""Display labels from the symbol dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_symbols(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Add ``name`` and ``icon_url`` from the assets row with exactly the same symbol
    (case and spaces count); NULL when none matches. Every input row is kept.

    The planner broadcasts the dimension if its files are small enough, else it splits skewed symbols."""
    dim = assets.select(F.col("symbol").alias("_asset_symbol"), "name", "icon_url")
    j = df.join(dim, df["symbol"] == dim["_asset_symbol"], "left")
    return j.drop("_asset_symbol")
