"""Calendar keys: Monday weeks, month starts and closure dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.trunc(date, "week")


def month_start(date: Column) -> Column:
    """First day of the month of ``date``."""
    return F.trunc(date, "month")


def closure_date(ticket_date: Column, resolution_days: Column) -> Column:
    """Open date plus resolution days; negative days move it earlier."""
    return F.date_add(ticket_date, resolution_days)


def weeks_between(first_week: Column, last_week: Column) -> Column:
    """Every Monday from ``first_week`` to ``last_week`` inclusive; NULL when inverted."""
    return F.when(
        first_week <= last_week,
        F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS")),
    )
