"""Typed access to members of JSON text, JVM-side through Spark's VARIANT type.

Feeds send numbers as JSON strings and keys that differ only by case (``t`` is the
trade id, ``T`` the trade time), so a struct schema cannot tell a quoted number
from a number or ``t`` from ``T``. Parsing to VARIANT keeps both the JSON type
and the case of every key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as a string: optional minus, digits, optionally a point and digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"

JSON_INTEGER = "BIGINT"
JSON_STRING = "STRING"
JSON_BOOLEAN = "BOOLEAN"
JSON_NULL = "VOID"


def parse(text: Column) -> Column:
    """JSON text -> VARIANT, NULL when the text is not JSON."""
    return F.try_parse_json(text)


def looks_like_object(text: Column) -> Column:
    """True when JSON text starts with an object (after optional white space)."""
    return text.rlike(r"^[ \t\r\n]*\{")


def looks_like_array(text: Column) -> Column:
    """True when JSON text starts with an array (after optional white space)."""
    return text.rlike(r"^[ \t\r\n]*\[")


def member(v: Column, path: str) -> Column:
    """The member at ``path`` as VARIANT; SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def is_number_kind(k: Column) -> Column:
    """True for any JSON number type."""
    return k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def get(v: Column, path: str, type_name: str) -> Column:
    """The member cast to a Spark type, NULL when absent, null or not castable."""
    return F.try_variant_get(v, path, type_name)


def keep_rows(df, struct_col: str, predicate, keep: list[str]):
    """Rows whose computed struct ``struct_col`` satisfies ``predicate``, with ``keep``
    columns and the struct's fields as columns.

    Spark pushes a filter below the projection that computed its input and inlines the
    expression there, which would parse the JSON text once per use. Selecting
    rows through ``inline(filter(array(struct)))`` evaluates the struct once per row.
    """
    picked = F.filter(F.array(F.struct(*[F.col(c) for c in keep], F.col(f"{struct_col}.*"))), predicate)
    return df.select(F.inline(picked))


def scalar(m: Column, type_name: str) -> Column:
    """Cast an extracted scalar member (VARIANT) to a Spark type; NULL when not castable."""
    return F.try_variant_get(m, "$", type_name)
