"""Date and payment Column builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_lit(value: dt.date | str) -> Column:
    """A DATE literal, independent of the session time zone."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def midnight(value: dt.date | str) -> Column:
    """Midnight starting the given date, as a zone-less timestamp."""
    return date_lit(value).cast("timestamp_ntz")


def days_since(ts: Column, as_of: dt.date | str) -> Column:
    """Whole days from ``ts`` to midnight starting ``as_of``, floored.

    Yesterday 10:00 gives 0 and today 10:00 gives -1, unlike ``datediff``, which compares
    calendar dates. NULL stays NULL.
    """
    day = ts.cast("date")
    return F.datediff(date_lit(as_of), day) - (ts > day.cast("timestamp_ntz")).cast("int")


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "month")


def default_recurring_month(month: Column, amount: Column) -> Column:
    """A missing recurring month of a one-unit payment counts as month 1."""
    return F.when(month.isNull() & (amount == 1), F.lit(1)).otherwise(month)


def payment_delay(paid: Column, due: Column, status: Column, as_of: dt.date | str) -> Column:
    """Days between payment and due date; NULL when not yet due on ``as_of`` or cancelled.

    The status comparison ignores case; a NULL status is not cancelled. An overdue, unpaid
    payment has no payment date and so gives NULL as well.
    """
    cancelled = F.coalesce(F.lower(status) == F.lit("cancelled"), F.lit(False))
    return (
        F.when(due >= date_lit(as_of), F.lit(None).cast("int"))
        .when(cancelled, F.lit(None).cast("int"))
        .otherwise(F.datediff(paid, due))
    )
