"""Parsing of the roster's leave text columns (``[2, 3]``, ``4,5``, ``''`` ...)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftwise.functions.codes import strip_blanks_sql

_INT = r"[+-]?[0-9]+"
# A bracketed list: items separated by commas, blanks allowed, one trailing comma allowed.
BRACKETED = rf"^\[\s*(?:{_INT}\s*(?:,\s*{_INT}\s*)*(?:,\s*)?)?\]$"
# A bare list such as ``4,5`` or ``5`` (optionally with one trailing comma).
BARE = rf"^{_INT}\s*(?:,\s*{_INT}\s*)*(?:,\s*)?$"


def _items_sql(expr: str) -> str:
    return (f"transform(filter(transform(split({expr}, ','), p -> {strip_blanks_sql('p')}), p -> p != ''), "
            f"p -> try_cast(p AS int))")


def leave_array_sql(col: str, bare: bool = True) -> str:
    t = strip_blanks_sql(col)
    inner = f"regexp_replace(regexp_replace({t}, r'^\\[', ''), r'\\]$', '')"
    bare_branch = _items_sql(t) if bare else "cast(array() AS array<int>)"
    return (f"CASE WHEN {t} IS NULL OR {t} = '' THEN cast(array() AS array<int>) "
            f"WHEN {t} rlike r'{BRACKETED}' THEN {_items_sql(inner)} "
            f"WHEN {t} rlike r'{BARE}' THEN {bare_branch} "
            f"ELSE cast(NULL AS array<int>) END")


def leave_array(col: str, bare: bool = True) -> Column:
    """Day array of a leave text column, in listed order with repeats kept.

    Null, empty or blank text and ``[]`` give an empty array. A bracketed list
    gives its integers; one too large for an int is null. With ``bare`` an unbracketed list such as ``4,5`` is read
    too; without it, such text gives an empty array. Anything else is malformed
    and gives null.
    """
    return F.expr(leave_array_sql(col, bare))


def leave_is_malformed(col: str) -> Column:
    """True when the leave text is not empty, a bracketed list or a bare list."""
    t = strip_blanks_sql(col)
    return F.expr(f"NOT ({t} IS NULL OR {t} = '' OR {t} rlike r'{BRACKETED}' OR {t} rlike r'{BARE}')")
