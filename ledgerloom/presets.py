"""Default rule values: code spellings, branch typo fixes, the rep roster,
identifier patterns and the target months the reports depend on.

Operators take these as arguments; this module only holds the defaults.
"""

from __future__ import annotations

# Region codes after trimming and upper-casing, and the label each maps to.
# A bare "C" is deliberately absent: it maps to nothing.
REGION_CODES = {
    "N": "North", "NORTH": "North",
    "S": "South", "SOUTH": "South",
    "E": "East", "EAST": "East",
    "W": "West", "WEST": "West",
    "CENTRAL": "Central",
}

# Known branch typos (upper-cased) and their repaired city names.
BRANCH_TYPOS = {
    "AHEMDABAD": "Ahmedabad",
    "BANGALROE": "Bangalore",
    "HYDERBAD": "Hyderabad",
    "JAIPPUR": "Jaipur",
    "NAGPPUR": "Nagpur",
    "PATANA": "Patna",
}

# Product category spellings (upper-cased) and their standard names.
CATEGORY_CODES = {
    "LONAS": "Loans", "LOANS": "Loans",
    "MUTUAL FUNDS": "Mutual Funds",
    "FIXED DEPOSITS": "Fixed Deposits",
    "CREDIT CARDS": "Credit Cards",
    "INSURANCE": "Insurance",
}

# Sale status spellings (upper-cased) and their standard names.
STATUS_CODES = {
    "COMPLETED": "Completed",
    "PENDING": "Pending",
    "CANCELLED": "Cancelled",
    "FAILED": "Failed",
    "IN PROCESS": "In Process",
    "REFUNDED": "Refunded",
}

# KYC status spellings (upper-cased) and their standard names.
KYC_CODES = {
    "COMPLETED": "Completed",
    "DONE": "Completed",
    "PENDING": "Pending",
    "EXPIRED": "Expired",
}

# The ten targeted sales reps, in match order: (upper-case surname suffix, roster name).
ROSTER = [
    ("SHARMA", "Rahul Sharma"),
    ("PATEL", "Priya Patel"),
    ("KUMAR", "Amit Kumar"),
    ("GUPTA", "Sneha Gupta"),
    ("SINGH", "Vikram Singh"),
    ("REDDY", "Neha Reddy"),
    ("IYER", "Rajesh Iyer"),
    ("JOSHI", "Meena Joshi"),
    ("VERMA", "Deepak Verma"),
    ("DESAI", "Anita Desai"),
]

# Indian tax identifiers, shape only (no checksum), ASCII letters in either case.
# PAN: five letters, four digits, one letter.
PAN_PATTERN = r"^[A-Za-z]{5}[0-9]{4}[A-Za-z]\z"
# GSTIN: two digits, a PAN, one letter or digit, the letter Z, one letter or digit.
GST_PATTERN = r"^[0-9]{2}[A-Za-z]{5}[0-9]{4}[A-Za-z][0-9A-Za-z][Zz][0-9A-Za-z]\z"

PHONE_DIGITS = 10
PIN_DIGITS = 6

# Spreadsheet day serials count days from this date; 2958465 is 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
MAX_SERIAL = 2958465

# Monthly target columns of the target sheet and the period label each stands for.
TARGET_MONTHS = [
    ("Apr_24", "Apr-24"), ("May_24", "May-24"), ("Jun_24", "Jun-24"),
    ("Jul_24", "Jul-24"), ("Aug_24", "Aug-24"), ("Sep_24", "Sep-24"),
    ("Oct_24", "Oct-24"), ("Nov_24", "Nov-24"), ("Dec_24", "Dec-24"),
    ("Jan_25", "Jan-25"), ("Feb_25", "Feb-25"), ("Mar_25", "Mar-25"),
]

# The fiscal year starts in April and is named for the calendar year it ends in.
FISCAL_START_MONTH = 4

SALES_SOURCE = "Sales Transaction"
CUSTOMER_SOURCE = "Customer Record"
REASON_BOTH = "Invalid PAN and GST"
REASON_PAN = "Invalid PAN"
REASON_GST = "Invalid GST"

VALID = "VALID"
REJECT = "REJECT"
