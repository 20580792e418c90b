"""Column expressions shared by the jobs: rounding, time keys and JSON decoding."""

from barforge.functions.rounding import round_half_away, round_half_even
from barforge.functions.timekeys import (
    from_epoch_ms,
    retention_cutoff,
)

__all__ = [
    "from_epoch_ms",
    "retention_cutoff",
    "round_half_away",
    "round_half_even",
]
