"""Calendar helpers: YYYYMMDD integers, tenure and campaign weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date_literal(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def parse_yyyymmdd(value: Column) -> Column:
    """Date of a YYYYMMDD integer when it is a real calendar date, else NULL.

    Only eight-digit values are considered, so ``201702`` or ``0`` never parse as a
    short year; 31 February and month 13 fail strict parsing and give NULL.
    """
    eight_digits = value.between(10000101, 99991231)
    return F.when(eight_digits, F.try_to_date(value.cast("string"), "yyyyMMdd"))


def campaign_week(ts: Column, origin: str | dt.date) -> Column:
    """``floor(d / 7) + 1`` where d is the calendar days from ``origin`` to the date of ``ts``.

    Time of day is ignored and floor rounds toward minus infinity, so the seven days
    before the origin are week 0. A NULL ``ts`` gives NULL.
    """
    d = F.datediff(F.to_date(ts), as_date_literal(origin))
    return (F.floor(d / F.lit(7)) + F.lit(1)).cast("int")
