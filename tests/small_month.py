"""One small month with made-up names, whose results are easy to work out by hand.

Plan 1 is February 2025 (Mondays 3, 10, 17, 24) with one store, open 8 to 20, whose shift
from 8 to 14 recurs on Mondays and Tuesdays. Tuesday the 4th is a holiday, on which the
store has no special hours. Plan 2 has no weekly hours and untidy leave texts.
"""

from __future__ import annotations

import datetime as dt

from shiftwise.sources.tables import SCHEMAS

SENT, FEBRUARY = dt.datetime(2025, 1, 20), dt.date(2025, 2, 1)
HOURS = (8.0, 20.0, 12.0, 8.0, 14.0, 6.0)
PLAN = (1, 2025, 2, "XA", 46, [("S", False, [5])], SENT)
TABLES = {
    "plan_settings": [PLAN, PLAN, (2, 2025, 3, "XB", None, None, SENT)],
    "holiday_calendar": [("XA", dt.date(2025, 2, 4), "made-up day")],
    "staff_roster": [(1, 0, "A", "S", None, None, None), (1, 1, "C", None, "[]", "", None),
                     (2, 0, "D", None, "[3, 3, 40]", "[3]", None), (2, 1, "E", None, "[3, x", None, None)],
    "shift_patterns": [(1, i, "S", days, 8.0, 20.0, 8.0, 14.0, 1, None) for i, days in enumerate(["LU, MA", "MN"])],
    "roster_assignments": [(i, 1, worker, "S", code, *HOURS, day, SENT)
                           for i, worker, code, day in [(1, "A", "LU", 3), (2, "A", "MA", 4), (3, "C", "LU", 10), (1, "A", "LU", 3)]],
}


def write_tables(spark, tables: dict[str, list], folder: str) -> str:
    """Store rows as the input tables; tables that are not named are empty."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
