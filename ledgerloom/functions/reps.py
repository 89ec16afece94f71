"""Sales-rep name resolution against the target roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import ColumnOrName, _col
from ledgerloom.presets import ROSTER


def resolve_rep(c: ColumnOrName, roster: Sequence[tuple[str, str]] = ROSTER) -> Column:
    """The first roster name whose surname the spelling ends with, ignoring case; else the spelling.

    There is no word boundary: 'R. Sharma' and 'Rajkumar' both resolve.
    """
    name = _col(c)
    key = F.upper(name)
    out = None
    for suffix, full in roster:
        cond = key.endswith(suffix.upper())
        out = F.when(cond, F.lit(full)) if out is None else out.when(cond, F.lit(full))
    return out.otherwise(name) if out is not None else name
