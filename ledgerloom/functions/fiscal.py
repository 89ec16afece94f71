"""Fiscal calendar attributes of a date, for a fiscal year starting in a given month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import ColumnOrName, _col
from ledgerloom.presets import FISCAL_START_MONTH


def _shifted(d: Column, start_month: int) -> Column:
    # Moving a date forward by (13 - start) months puts the fiscal year's first
    # month in January of the year the fiscal year ends in.
    return F.add_months(d, (13 - start_month) % 12)


def fiscal_year(c: ColumnOrName, start_month: int = FISCAL_START_MONTH) -> Column:
    """'FY' and the four-digit calendar year in which the fiscal year ends (2024-04-01 is FY2025)."""
    return F.concat(F.lit("FY"), F.year(_shifted(_col(c), start_month)).cast("string"))


def fiscal_quarter(c: ColumnOrName, start_month: int = FISCAL_START_MONTH) -> Column:
    return F.concat(F.lit("FQ"), F.quarter(_shifted(_col(c), start_month)).cast("string"))


def fiscal_month_num(c: ColumnOrName, start_month: int = FISCAL_START_MONTH) -> Column:
    return F.month(_shifted(_col(c), start_month)).cast("int")


def month_name(c: ColumnOrName) -> Column:
    return F.date_format(_col(c), "MMM")


def month_label(c: ColumnOrName) -> Column:
    """English three-letter month, hyphen, two-digit year: 'Apr-24'."""
    return F.date_format(_col(c), "MMM-yy")


def fiscal_attributes(c: ColumnOrName, start_month: int = FISCAL_START_MONTH) -> dict[str, Column]:
    """The calendar dimension's attribute columns for a date column."""
    return {
        "MonthName": month_name(c),
        "MonthYear": month_label(c),
        "FiscalYear": fiscal_year(c, start_month),
        "FiscalQuarter": fiscal_quarter(c, start_month),
        "FiscalMonthNum": fiscal_month_num(c, start_month),
    }
