"""Helper columns beside a caller's own."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``docs`` has no such column in any case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_key(text: Column) -> Column:
    """A 128-bit key of a text, null as empty. It stands for the row where ids may be null or repeated: copies of a text get the same treatment."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
