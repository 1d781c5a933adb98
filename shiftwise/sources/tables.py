"""Typed readers for the five input tables, and the cleaned views every operator uses.

The inputs are read with explicit schemas (no inference) so that column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.functions import days_in_month, month_start

STORE_POLICY = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("holidays_available", T.BooleanType()),
    T.StructField("maintenance_days", T.ArrayType(T.IntegerType())),
])

PLAN_SETTINGS = T.StructType([
    T.StructField("plan_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("weekly_hours", T.IntegerType()),
    T.StructField("stores_data", T.ArrayType(STORE_POLICY)),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])

STAFF_ROSTER = T.StructType([
    T.StructField("plan_id", T.LongType()),
    T.StructField("worker_seq", T.IntegerType()),
    T.StructField("worker", T.StringType()),
    T.StructField("home_store", T.StringType()),
    T.StructField("vacation_days", T.StringType()),
    T.StructField("sick_days", T.StringType()),
    T.StructField("requested_rest_days", T.StringType()),
])

SHIFT_PATTERNS = T.StructType([
    T.StructField("plan_id", T.LongType()),
    T.StructField("template_seq", T.IntegerType()),
    T.StructField("store", T.StringType()),
    T.StructField("days", T.StringType()),
    T.StructField("store_open", T.DoubleType()),
    T.StructField("store_close", T.DoubleType()),
    T.StructField("shift_start", T.DoubleType()),
    T.StructField("shift_end", T.DoubleType()),
    T.StructField("headcount", T.IntegerType()),
    T.StructField("possible_overtime", T.DoubleType()),
])

ROSTER_ASSIGNMENTS = T.StructType([
    T.StructField("assignment_id", T.LongType()),
    T.StructField("plan_id", T.LongType()),
    T.StructField("worker", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("day_code", T.StringType()),
    T.StructField("store_open", T.DoubleType()),
    T.StructField("store_close", T.DoubleType()),
    T.StructField("open_hours", T.DoubleType()),
    T.StructField("shift_start", T.DoubleType()),
    T.StructField("shift_end", T.DoubleType()),
    T.StructField("shift_hours", T.DoubleType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "plan_settings": PLAN_SETTINGS,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "staff_roster": STAFF_ROSTER,
    "shift_patterns": SHIFT_PATTERNS,
    "roster_assignments": ROSTER_ASSIGNMENTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, ``<data_dir>/<name>.parquet``, with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The five input tables of a planning run, as read (duplicates included)."""

    plan_settings: DataFrame
    holiday_calendar: DataFrame
    staff_roster: DataFrame
    shift_patterns: DataFrame
    roster_assignments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        return cls(**{name: read_table(spark, data_dir, name) for name in SCHEMAS})

    def plans(self) -> DataFrame:
        return distinct_plans(self.plan_settings)


def distinct_plans(plan_settings: DataFrame) -> DataFrame:
    """One row per plan with its month.

    Re-sent settings documents are identical copies, so one row per ``plan_id``
    is kept (a one-key aggregate, cheaper than comparing whole rows). Adds
    ``month_start`` (null for a month outside 1 to 12) and ``days_in_month``.
    """
    plans = plan_settings.dropDuplicates(["plan_id"])
    start = month_start("year", "month")
    return (plans.withColumn("month_start", start)
            .withColumn("days_in_month", days_in_month("month_start")))


def published_roster(roster_assignments: DataFrame) -> DataFrame:
    """The published roster: re-sent copies (same ``assignment_id``) count once."""
    return roster_assignments.dropDuplicates(["assignment_id"])


def published_by(roster_assignments: DataFrame, *keys: str) -> DataFrame:
    """As :func:`published_roster`, dealt by ``keys``, in which copies of a row agree.

    One shuffle then serves to drop copies and to group or join the rest by these keys.
    """
    return roster_assignments.repartition(*keys).dropDuplicates([*keys, "assignment_id"])


def holidays(holiday_calendar: DataFrame) -> DataFrame:
    """Distinct (country, date) holidays."""
    return (holiday_calendar.select("country", F.col("holiday_date").alias("date"))
            .dropDuplicates(["country", "date"]))


# Largest table, in rows, that joins send whole to every task. 200,000 holiday
# rows (country, date) are a few megabytes.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, source: DataFrame | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when ``source`` (default ``df``) has at most ``max_rows`` rows.

    ``source`` is a table ``df`` is derived from with no more rows than it, so
    the check reads at most ``max_rows + 1`` of its rows. Beyond the bound the
    join is left to adaptive execution (a shuffle join, skew-split if needed).
    """
    probe = df if source is None else source
    return F.broadcast(df) if probe.limit(max_rows + 1).count() <= max_rows else df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` marked so that a join never sends it whole to every task.

    Spark expects a table that comes from exploded rows to be as small as its files, and
    would gather it in the driver's memory. This is for tables that grow with the plans.
    """
    return df.hint("merge")


# DuckDB statement of the cleaned plans, used by the reference SQL of the queries.
PLANS_SQL_CTE = """
plans AS (
  SELECT DISTINCT ON (plan_id) plan_id, year, month, country, weekly_hours, stores_data,
         make_date(year, month, 1) AS month_start,
         CAST(day(last_day(make_date(year, month, 1))) AS INT) AS days_in_month
  FROM plan_settings
  ORDER BY plan_id
),
roster AS (
  SELECT DISTINCT ON (assignment_id) * FROM roster_assignments ORDER BY assignment_id
)"""
