"""Scalar column helpers shared by the operators."""

from .numbers import ratio, round_half_away
from .timecols import ceil_time, elapsed_ms, epoch_ms, floor_time, period_ms, year_of

__all__ = [
    "ceil_time",
    "elapsed_ms",
    "epoch_ms",
    "floor_time",
    "period_ms",
    "ratio",
    "round_half_away",
    "year_of",
]
