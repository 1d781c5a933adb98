"""Typed table readers, settings flattening, and CSV / JSON readers and writers."""

from shiftwise.sources.tables import (
    Inputs, SCHEMAS, distinct_plans, holidays, published_roster, read_table,
)

__all__ = ["Inputs", "SCHEMAS", "distinct_plans", "holidays", "published_roster", "read_table"]
