"""Day codes and day names used by shift templates and calendars.

Helpers take column names (or SQL expressions) and return one Spark SQL
expression each, so building a plan costs one call into the JVM per helper.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday codes, Monday (index 0) to Sunday (index 6).
WEEKDAY_CODES = ["LU", "MA", "MI", "JU", "VI", "SA", "DO"]
# Code of a public-holiday template and of a maintenance day.
HOLIDAY_CODE = "FE"
MAINTENANCE_CODE = "MN"

# Spanish weekday names, Monday to Sunday, as printed on calendars.
WEEKDAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
# Name of every known day code; any other code has no name.
DAY_NAMES = {
    "LU": "Lunes", "MA": "Martes", "MI": "Miércoles", "JU": "Jueves", "VI": "Viernes",
    "SA": "Sábado", "DO": "Domingo", "FE": "Festivo", "MN": "Mantenimiento",
}


def sql_array(values: list[str]) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


def strip_blanks_sql(expr: str) -> str:
    """Remove leading and trailing white space (tabs included, unlike ``trim``)."""
    return f"regexp_replace({expr}, r'^\\s+|\\s+$', '')"


def day_tokens_sql(expr: str) -> str:
    """Split a day list on commas, trim blanks and drop empty pieces."""
    return f"filter(transform(split({expr}, ','), x -> {strip_blanks_sql('x')}), x -> x != '')"


def weekday_code_sql(expr: str) -> str:
    """Weekday code of a date (``weekday`` is 0 for Monday)."""
    return f"element_at({sql_array(WEEKDAY_CODES)}, weekday({expr}) + 1)"


def day_name_sql(expr: str) -> str:
    """Name of a day code, or null for an unknown code."""
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in DAY_NAMES.items())
    return f"CASE {expr} {cases} END"


def strip_blanks(col: str) -> Column:
    return F.expr(strip_blanks_sql(col))


def day_tokens(col: str) -> Column:
    """``"LU,MA"``, ``"LU, MA"`` and ``"LU, MA "`` all give ``["LU", "MA"]``."""
    return F.expr(day_tokens_sql(col))


def weekday_code(col: str) -> Column:
    return F.expr(weekday_code_sql(col))


def day_name(col: str) -> Column:
    return F.expr(day_name_sql(col))
