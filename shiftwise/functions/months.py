"""Month arithmetic on plan settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(year: str, month: str) -> Column:
    """First day of the month, or null when the month is not 1 to 12."""
    return F.expr(f"CASE WHEN {month} BETWEEN 1 AND 12 THEN make_date({year}, {month}, 1) END")


def days_in_month(start: str) -> Column:
    """Number of days (28 to 31) of the month starting at ``start``."""
    return F.expr(f"dayofmonth(last_day({start}))")


def month_dates_sql(start: str) -> str:
    return f"sequence({start}, last_day({start}), interval 1 day)"


def month_dates(start: str) -> Column:
    """Array of every date of the month starting at ``start``."""
    return F.expr(month_dates_sql(start))
