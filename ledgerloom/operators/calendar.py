"""The fiscal date dimension and its link to the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.fiscal import fiscal_attributes
from ledgerloom.presets import FISCAL_START_MONTH

CALENDAR_COLUMNS = ["Date", "MonthName", "MonthYear", "FiscalYear", "FiscalQuarter", "FiscalMonthNum"]


def date_spine(df: DataFrame, col: str) -> DataFrame:
    """One row per day from the earliest to the latest non-null ``col``; none when nothing is dated."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("Date"))


def with_fiscal_attributes(df: DataFrame, date_col: str, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    return df.withColumns(fiscal_attributes(date_col, start_month))


def fiscal_calendar(fact: DataFrame, date_col: str = "txn_date", start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Daily fiscal calendar spanning the dated rows of ``fact``, with no gaps."""
    return with_fiscal_attributes(date_spine(fact, date_col), "Date", start_month).select(*CALENDAR_COLUMNS)


def attach_calendar(fact: DataFrame, calendar: DataFrame, date_col: str = "txn_date") -> DataFrame:
    """Many-to-one link from each fact row to its calendar day; undated rows keep null attributes.

    The calendar is a function of the date, so when it is derived from the
    fact itself :func:`with_fiscal_attributes` gives the same rows without a join.
    """
    cal = calendar.withColumnRenamed("Date", "__day")
    return fact.join(cal, fact[date_col] == cal["__day"], "left").drop("__day")
