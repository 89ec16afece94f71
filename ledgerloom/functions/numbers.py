"""Numeric parsing rules for text exported from spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import ColumnOrName, _col

MONEY = "decimal(18,2)"
PERCENT = "decimal(5,2)"

_WRITTEN = r"(?i)^(?:₹|Rs\.|Rs|INR)? *(-?)([0-9](?:,?[0-9])*(?:\.[0-9]*)?)(?:E([+-]?)0*([0-9]+))?\z"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def stripped_amount(c: ColumnOrName, dtype: str = MONEY) -> Column:
    """Keep only ASCII digits and dots, then read a decimal (rounded half away from zero).

    Lossy on purpose, so totals match the exports' established cleaning: '-500' gives 500.00 and 'Rs. 1,200'
    gives 0.12 because the abbreviation's dot survives. Two dots, nothing left or
    an overflow of ``dtype`` give null.
    """
    kept = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.nullif(kept, F.lit("")).try_cast(dtype)


def stripped_integer(c: ColumnOrName) -> Column:
    """Delete every character but ASCII digits and read a bigint ('2.5' gives 25, '-3' gives 3)."""
    kept = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.nullif(kept, F.lit("")).try_cast("bigint")


def digits_text(c: ColumnOrName) -> Column:
    """The ASCII digits of a value as text, leading zeros kept; null when none."""
    return F.nullif(F.regexp_replace(_col(c), r"[^0-9]", ""), F.lit(""))


def plain_decimal(c: ColumnOrName, dtype: str = MONEY) -> Column:
    """Read the whole trimmed text as one plain signed decimal; anything else (commas, %, words) is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(dtype))


def plain_integer(c: ColumnOrName) -> Column:
    """A plain decimal with its fraction dropped toward zero ('1.0' gives 1)."""
    return plain_decimal(c, "decimal(38,2)").try_cast("bigint")


def written_amount(c: ColumnOrName, dtype: str = MONEY) -> Column:
    """The amount that a text states: '₹1,20,000.50', 'Rs. -500' or '1.2E+05'; any other text is null.

    A currency mark and spaces may come first, then a minus sign; single commas may
    stand between digits before the dot. Rounded half away from zero; null if it
    doesn't fit ``dtype``.
    """
    text = F.trim(_col(c))
    part = lambda k: F.regexp_extract(text, _WRITTEN, k)
    digits, exponent = F.replace(part(2), F.lit(","), F.lit("")), part(4)
    # Powers of four digits and more are settled here: reading them would build numbers of that many digits.
    far = F.length(exponent) > 3
    number = F.concat(part(1), digits, F.when(exponent != "", F.concat(F.lit("E"), part(3), exponent)).otherwise(""))
    small = (part(3) == "-") | ~digits.rlike("[1-9]")
    return F.when(text.rlike(_WRITTEN), F.when(~far, number.try_cast(dtype)).when(small, F.lit(0).cast(dtype)))
