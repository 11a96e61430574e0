"""Reporting instants as literals.

An ``as_of`` is passed explicitly, never read from the clock inside a query, so one run sees one
instant and Catalyst can fold the window bounds into constants pushed into the scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_datetime(value: datetime | str) -> datetime:
    """Accept ``datetime`` or ``'YYYY-MM-DD HH:MM:SS[.ffffff]'``; time zones are not allowed."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError("as_of must be a wall-clock time without zone")
        return value
    return datetime.fromisoformat(str(value).strip().replace("T", " "))


def ntz_text(value: datetime | str) -> str:
    """``YYYY-MM-DD HH:MM:SS`` with ``.ffffff`` only when the microseconds are not zero."""
    t = to_datetime(value)
    text = t.strftime("%Y-%m-%d %H:%M:%S")
    return f"{text}.{t.microsecond:06d}" if t.microsecond else text


def ntz(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session and Python time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{ntz_text(value)}'")
