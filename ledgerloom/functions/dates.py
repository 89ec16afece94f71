"""Date parsing rules. Shapes are tested on the raw, untrimmed text against the whole value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import ColumnOrName, _col
from ledgerloom.presets import MAX_SERIAL, SERIAL_EPOCH

SHAPE_SERIAL = r"^[0-9]+\z"
SHAPE_D_MON_Y = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\z"
SHAPE_ISO_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SHAPE_ISO_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
SHAPE_D_MON_Y_SPACED = r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}\z"
SHAPE_MONTH_D_Y = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"
SHAPE_SLASHED = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def serial_to_date(c: ColumnOrName) -> Column:
    """A spreadsheet day serial (days since 1899-12-30); null beyond 9999-12-31."""
    n = _col(c).try_cast("bigint")
    return F.when(n <= MAX_SERIAL, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), n.cast("int")))


def sale_date(c: ColumnOrName) -> Column:
    """Sales dates: a serial, or day-Mon-year with an English month abbreviation in any case."""
    raw = _col(c)
    return (
        F.when(F.trim(raw) == "", F.lit(None).cast("date"))
        .when(raw.rlike(SHAPE_SERIAL), serial_to_date(raw))
        .when(raw.rlike(SHAPE_D_MON_Y), F.try_to_date(raw, "d-MMM-yyyy"))
    )


def slashed_date(c: ColumnOrName) -> Column:
    """``a/b/yyyy``: day-first when a > 12, month-first when b > 12, otherwise day-first."""
    raw = _col(c)
    first = F.substring_index(raw, "/", 1).try_cast("int")
    second = F.substring_index(F.substring_index(raw, "/", 2), "/", -1).try_cast("int")
    return (
        F.when(first > 12, F.try_to_date(raw, "d/M/yyyy"))
        .when(second > 12, F.try_to_date(raw, "M/d/yyyy"))
        .otherwise(F.try_to_date(raw, "d/M/yyyy"))
    )


def mixed_date(c: ColumnOrName) -> Column:
    """Onboarding dates in six shapes; the first matching shape decides. No serials."""
    raw = _col(c)
    return (
        F.when(F.trim(raw) == "", F.lit(None).cast("date"))
        .when(raw.rlike(SHAPE_ISO_DASH), F.try_to_date(raw, "yyyy-MM-dd"))
        .when(raw.rlike(SHAPE_ISO_SLASH), F.try_to_date(raw, "yyyy/MM/dd"))
        .when(raw.rlike(SHAPE_D_MON_Y), F.try_to_date(raw, "d-MMM-yyyy"))
        .when(raw.rlike(SHAPE_D_MON_Y_SPACED), F.try_to_date(raw, "d MMM yyyy"))
        .when(
            raw.rlike(SHAPE_MONTH_D_Y),
            F.coalesce(F.try_to_date(raw, "MMMM d, yyyy"), F.try_to_date(raw, "MMM d, yyyy")),
        )
        .when(raw.rlike(SHAPE_SLASHED), slashed_date(raw))
    )


def utc_date(ts: str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def utc_day(ts: str) -> Column:
    return F.date_format(utc_date(ts), "yyyy-MM-dd")
