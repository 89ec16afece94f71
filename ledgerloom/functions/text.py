"""Text cleaning rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Leading and trailing spaces removed; empty text becomes null. Tabs and words such as N/A stay."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def code_key(c: ColumnOrName) -> Column:
    """The comparison form of a code: trimmed, upper-cased, blank as null."""
    return F.upper(blank_to_null(c))


def map_codes(c: ColumnOrName, mapping: Mapping[str, str], fallback: Column | None = None) -> Column:
    """Map a code's upper-cased trimmed spelling through ``mapping``; unknown spellings give ``fallback``."""
    key = code_key(c)
    by_label: dict[str, list[str]] = {}
    for spelling, label in mapping.items():
        by_label.setdefault(label, []).append(spelling)
    out = None
    for label, spellings in by_label.items():
        cond = key == spellings[0] if len(spellings) == 1 else key.isin(spellings)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return fallback if fallback is not None else F.lit(None).cast("string")
    return out.otherwise(fallback) if fallback is not None else out


def first_letter_upper(c: ColumnOrName) -> Column:
    """Upper-case the first character and lower-case the rest (not title case: 'NEW DELHI' -> 'New delhi')."""
    t = _col(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(t.substr(F.lit(2), F.length(t))))


def repair_city(c: ColumnOrName, typos: Mapping[str, str]) -> Column:
    """Fix known misspellings, otherwise normalise case; null or blank gives empty text."""
    trimmed = F.trim(F.coalesce(_col(c), F.lit("")))
    return map_codes(c, typos, fallback=first_letter_upper(trimmed))


def trim_or_empty(c: ColumnOrName) -> Column:
    """Trimmed text where null counts as empty text (sheet labels)."""
    return F.trim(F.coalesce(_col(c), F.lit("")))


def is_blank(c: ColumnOrName) -> Column:
    """True for non-null text that is empty or only spaces."""
    x = _col(c)
    return x.isNotNull() & (F.trim(x) == "")
