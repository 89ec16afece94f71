"""Format flags: 1 when a value has the expected shape, else 0 (null gives 0)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import ColumnOrName, _col, blank_to_null
from ledgerloom.presets import GST_PATTERN, PAN_PATTERN


def pattern_flag(c: ColumnOrName, pattern: str) -> Column:
    return F.when(_col(c).rlike(pattern), F.lit(1)).otherwise(F.lit(0))


def pan_flag(c: ColumnOrName, pattern: str = PAN_PATTERN) -> Column:
    """is_valid_pan of a raw PAN: five letters, four digits, one letter, after trimming."""
    return pattern_flag(blank_to_null(c), pattern)


def gst_flag(c: ColumnOrName, pattern: str = GST_PATTERN) -> Column:
    """is_valid_gst of a raw GST number, shape only."""
    return pattern_flag(blank_to_null(c), pattern)


def length_flag(digits: ColumnOrName, n: int) -> Column:
    """1 when a digits-only value has exactly ``n`` digits."""
    return F.when(F.length(_col(digits)) == n, F.lit(1)).otherwise(F.lit(0))


def exception_reason(pan_ok: ColumnOrName, gst_ok: ColumnOrName, both: str, pan: str, gst: str) -> Column:
    p, g = _col(pan_ok), _col(gst_ok)
    return (
        F.when((p == 0) & (g == 0), F.lit(both))
        .when(p == 0, F.lit(pan))
        .when(g == 0, F.lit(gst))
    )
