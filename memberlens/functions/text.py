"""Column expressions for text cleanup and recoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a database extract uses for a missing value.
MISSING_TEXT = ("", "NULL")

# Subscription status recoding used by the subscriber report.
SUBSCRIPTION_STATUS_LABELS = {
    "wc-active": "Active",
    "wc-cancelled": "Cancelled",
    "wc-pending-cancel": "Pending Cancel",
    "wc-on-hold": "On Hold",
}

# Billing period recoding used by the subscriber report.
BILLING_PERIOD_LABELS = {"month": "Monthly", "year": "Yearly"}

# Points status recoding used by the points ledger.
POINTS_STATUS_LABELS = {"added": "Added", "deducted": "Unlocked"}


def normalize_email(col: Column) -> Column:
    """Lower-case an email without trimming it."""
    return F.lower(col)


def is_missing(col: Column) -> Column:
    """True for null, '' and the text NULL."""
    return col.isNull() | col.isin(*MISSING_TEXT)


def fill_missing(col: Column, default) -> Column:
    """Replace null, '' and the text NULL by ``default``."""
    return F.when(is_missing(col), F.lit(default)).otherwise(col)


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by a space, trimmed; 'N/A' when blank."""
    joined = F.trim(F.concat(F.coalesce(first, F.lit("")), F.lit(" "),
                             F.coalesce(last, F.lit(""))))
    return fill_missing(joined, "N/A")


def map_labels(col: Column, mapping: Mapping[str, str]) -> Column:
    """Recode known values through ``mapping``; unknown values pass through."""
    expr = None
    for raw, label in mapping.items():
        expr = (F.when(col == raw, F.lit(label)) if expr is None
                else expr.when(col == raw, F.lit(label)))
    return col if expr is None else expr.otherwise(col)


def digits_to_long(col: Column) -> Column:
    """Text made only of decimal digits as a bigint; anything else is null.

    Signs, spaces and overflow give null rather than an error, so malformed ids
    never join.
    """
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast("bigint"))


def login_identity(result: Column, account_email: Column, typed: Column) -> Column:
    """The account's email on a successful login, else the typed text."""
    return F.when(result == 1, F.coalesce(account_email, F.lit(""))).otherwise(typed)


def login_outcome(result: Column) -> Column:
    """'Success' for result 1; anything else, null included, is 'Failed'."""
    return F.when(result == 1, F.lit("Success")).otherwise(F.lit("Failed"))
