"""Column expressions shared by the operators. All are built-in Spark SQL expressions,
each built from one SQL string so that constructing a plan stays cheap."""

from shiftwise.functions.codes import (
    DAY_NAMES, HOLIDAY_CODE, MAINTENANCE_CODE, WEEKDAY_CODES, WEEKDAY_NAMES,
    day_name, day_name_sql, day_tokens, day_tokens_sql, sql_array, strip_blanks, weekday_code, weekday_code_sql,
)
from shiftwise.functions.leave import leave_array, leave_array_sql, leave_is_malformed
from shiftwise.functions.months import days_in_month, month_dates, month_dates_sql, month_start

__all__ = [
    "DAY_NAMES", "HOLIDAY_CODE", "MAINTENANCE_CODE", "WEEKDAY_CODES", "WEEKDAY_NAMES",
    "day_name", "day_name_sql", "day_tokens", "day_tokens_sql", "sql_array", "strip_blanks", "weekday_code",
    "weekday_code_sql", "leave_array", "leave_array_sql", "leave_is_malformed",
    "days_in_month", "month_dates", "month_dates_sql", "month_start",
]
