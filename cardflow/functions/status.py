"""Approval status from the numeric status code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes at or above this value are approvals.
APPROVAL_THRESHOLD = 5

# Optional sign and ASCII digits only: no white space, decimal point or words.
_NUMERIC_CODE = r"^[+-]?[0-9]+\z"


def status_number(code: Column) -> Column:
    """The code as a 32-bit integer, or null when it is not strictly numeric."""
    return F.when(code.rlike(_NUMERIC_CODE), code.try_cast("int"))


def classify_status(code: Column) -> Column:
    """'APPROVED' for codes >= 5, 'REJECTED' below, null for null or non-numeric codes."""
    n = status_number(code)
    return F.when(n < APPROVAL_THRESHOLD, F.lit("REJECTED")).when(
        n >= APPROVAL_THRESHOLD, F.lit("APPROVED")
    )
