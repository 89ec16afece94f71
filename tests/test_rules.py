"""Value vectors for each cleaning and validation rule."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom import presets as P
from ledgerloom.functions.dates import mixed_date, sale_date
from ledgerloom.functions.fiscal import fiscal_attributes
from ledgerloom.functions.numbers import digits_text, plain_decimal, plain_integer, stripped_amount, stripped_integer
from ledgerloom.functions.reps import resolve_rep
from ledgerloom.functions.text import blank_to_null, code_key, map_codes, repair_city
from ledgerloom.functions.validity import gst_flag, length_flag, pan_flag


def apply(spark, rule, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(rule(F.col("x"))).collect()]


def test_blank_to_null(spark):
    assert apply(spark, blank_to_null, [" T1 ", "  ", "N/A", "\tx", None]) == ["T1", None, "N/A", "\tx", None]


def test_code_key(spark):
    assert apply(spark, code_key, [" upi ", ""]) == ["UPI", None]


def test_region(spark):
    got = apply(spark, lambda c: map_codes(c, P.REGION_CODES), [" n ", "WEST", "central", "C", "Nort", None])
    assert got == ["North", "West", "Central", None, None, None]


def test_branch(spark):
    got = apply(spark, lambda c: repair_city(c, P.BRANCH_TYPOS), ["bangalroe", " MUMBAI", "NEW DELHI", " ", None])
    assert got == ["Bangalore", "Mumbai", "New delhi", "", ""]


def test_category_status_kyc(spark):
    assert apply(spark, lambda c: map_codes(c, P.CATEGORY_CODES), ["Lonas", "mutual funds", "Loan"]) == [
        "Loans", "Mutual Funds", None,
    ]
    assert apply(spark, lambda c: map_codes(c, P.STATUS_CODES), ["in process", "Done"]) == ["In Process", None]
    assert apply(spark, lambda c: map_codes(c, P.KYC_CODES), ["done", "In Process"]) == ["Completed", None]


def test_quantity(spark):
    got = apply(spark, stripped_integer, ["5 units", "-3", "2.5", "five", "99999999999999999999", None])
    assert got == [5, 3, 25, None, None, None]


def test_amounts(spark):
    values = ["₹1,20,000.50", "-500", "Rs. 1,200", "12.5%", "1.005", "1.2E+07", "1.2.3", "N/A", "nil", ""]
    got = apply(spark, lambda c: stripped_amount(c, "decimal(18,2)"), values)
    want = ["120000.50", "500.00", "0.12", "12.50", "1.01", "1.21", None, None, None, None]
    assert got == [Decimal(w) if w else None for w in want]


def test_digits(spark):
    assert apply(spark, digits_text, ["011 001", "n/a", "+91 98765 43210"]) == ["011001", None, "919876543210"]


def test_sale_dates(spark):
    values = ["45525", "21-Aug-2024", "5-AUG-2024", "2024-08-21", " 45525", "45525.5", "20240821", "31-Feb-2024", "TBD", ""]
    got = apply(spark, sale_date, values)
    assert got == [date(2024, 8, 21), date(2024, 8, 21), date(2024, 8, 5)] + [None] * 7


def test_mixed_dates(spark):
    values = [
        "2023-08-05", "2023/08/05", "5-Aug-2023", "05 Aug 2023", "August 5, 2023", "Aug 5, 2023", "2023-8-5",
        "45525", "25/04/2023", "4/25/2023", "03/04/2023", "13/13/2023", "31/02/2023", " 2023-08-05", "unknown",
    ]
    d = date(2023, 8, 5)
    want = [d, d, d, d, d, d, None, None, date(2023, 4, 25), date(2023, 4, 25), date(2023, 4, 3), None, None, None, None]
    assert apply(spark, mixed_date, values) == want


def test_plain_decimals(spark):
    got = apply(spark, lambda c: plain_decimal(c, "decimal(18,2)"), ["450000", "-5", "4,50,000", " 520000 ", "515000.50", "TBD", "1.2E+05", ""])
    want = ["450000.00", "-5.00", None, "520000.00", "515000.50", None, None, None]
    assert got == [Decimal(w) if w else None for w in want]
    assert apply(spark, plain_integer, ["1.0", "2", "x"]) == [1, 2, None]


def test_rep_resolution(spark):
    got = apply(spark, resolve_rep, ["R. Sharma", "RAHUL SHARMA", "Rajkumar", "Sharma R", None])
    assert got == ["Rahul Sharma", "Rahul Sharma", "Amit Kumar", "Sharma R", None]


def test_tax_flags(spark):
    assert apply(spark, pan_flag, ["ABCDE1234F", "abcde1234f", "ABCD1234F", None, "ABCDE1234F\n", " ABCDE1234F "]) == [1, 1, 0, 0, 0, 1]
    assert apply(spark, gst_flag, ["27ABCDE1234F1Z5", "99ABCDE1234F0Z0", "27ABCDE1234F1X5", None]) == [1, 1, 0, 0]


def test_phone_and_pin_flags(spark):
    assert apply(spark, lambda c: length_flag(digits_text(c), 10), ["98765-43210", "+91 98765 43210", ""]) == [1, 0, 0]
    assert apply(spark, lambda c: length_flag(digits_text(c), 6), ["400 001", "40001"]) == [1, 0]


@pytest.mark.parametrize(
    "day,expected",
    [
        (date(2024, 3, 31), ("Mar", "Mar-24", "FY2024", "FQ4", 12)),
        (date(2024, 4, 1), ("Apr", "Apr-24", "FY2025", "FQ1", 1)),
        (date(2024, 12, 31), ("Dec", "Dec-24", "FY2025", "FQ3", 9)),
        (date(2025, 1, 1), ("Jan", "Jan-25", "FY2025", "FQ4", 10)),
    ],
)
def test_fiscal_attributes(spark, day, expected):
    df = spark.createDataFrame([(day,)], "d date")
    attrs = fiscal_attributes("d")
    row = df.select(*[c.alias(n) for n, c in attrs.items()]).first()
    assert tuple(row) == expected
