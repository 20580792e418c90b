"""Both rounding rules against exact Python computations, on awkward values."""

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.rounding import round_half_away, round_half_even

TIES = [0.03125, 1.00005, 2.675, -2.675, 0.125, -0.125, 1.5e-05, 123.45675, -0.00005, 0.0, -0.0, 1e-17]


def _half_away_15(x: float, places: int) -> float:
    d = decimal.Decimal(f"{x:.14e}")
    return float(d.quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP))


def _run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", T.DoubleType())]))
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_known_ties(spark):
    assert _run(spark, [0.03125], lambda c: round_half_even(c, 4)) == [0.0312]
    assert _run(spark, [0.03125], lambda c: round_half_away(c, 4)) == [0.0313]
    assert _run(spark, [0.1234], lambda c: round_half_away(c, 2)) == [0.12]
    assert _run(spark, [None], lambda c: round_half_away(c, 2)) == [None]
    assert _run(spark, [None], lambda c: round_half_even(c, 4)) == [None]


def test_ties_match_python(spark):
    got = _run(spark, TIES, lambda c: round_half_even(c, 4))
    assert got == [round(v, 4) for v in TIES]
    got = _run(spark, TIES, lambda c: round_half_away(c, 4))
    assert got == [_half_away_15(v, 4) for v in TIES]


values = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-10**8, max_value=10**8).map(lambda i: i / 10**5 + 5e-5),
    st.integers(min_value=-10**7, max_value=10**7).map(lambda i: (i + 0.5) / 10**4),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(values, min_size=1, max_size=200))
def test_random_values_match_python(spark, xs):
    assert _run(spark, xs, lambda c: round_half_even(c, 4)) == [round(v, 4) for v in xs]
    assert _run(spark, xs, lambda c: round_half_away(c, 4)) == [_half_away_15(v, 4) for v in xs]
