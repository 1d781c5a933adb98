"""Demand operators: template metrics, dated slots and required staff-hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions import day_tokens
from shiftwise.operators.calendars import STORE_CODES_SQL_CTE, store_day_codes
from shiftwise.sources.tables import PLANS_SQL_CTE, shuffled

SLOT_KEY = ["plan_id", "template_seq", "code_seq", "day"]


def shift_metrics(shift_patterns: DataFrame) -> DataFrame:
    """Per template: day count, open hours, shift hours and weekly person-hours.

    ``n_days`` counts the day tokens (``FE``, ``MN`` and unknown codes count one
    each). An overnight shift gets negative hours.
    """
    n_days = F.size(day_tokens("days"))
    return (shift_patterns
            .withColumn("n_days", n_days.cast("int"))
            .withColumn("open_hours", F.col("store_close") - F.col("store_open"))
            .withColumn("shift_hours", F.col("shift_end") - F.col("shift_start"))
            .withColumn("weekly_person_hours", F.col("shift_hours") * F.col("n_days") * F.col("headcount")))


def explode_day_codes(shift_patterns: DataFrame) -> DataFrame:
    """One row per template and day token, ``code_seq`` being its 0-based position.

    Template columns are carried along. Repeated tokens give separate rows.
    """
    cols = [c for c in shift_patterns.columns if c != "days"]
    return (shift_patterns.select(*cols, F.posexplode(day_tokens("days")).alias("code_seq", "day_code"))
            .withColumn("code_seq", F.col("code_seq").cast("int")))


def expand_slots(plans: DataFrame, shift_patterns: DataFrame, holiday_calendar: DataFrame) -> DataFrame:
    """The month's dated slots: one per template token and date carrying that code.

    An equi-join of template tokens with each store's effective day codes on
    (plan, store, code). Tokens matching no date (``MN``, unknown codes, ``FE``
    at stores closed on holidays) vanish; identical templates stay separate.
    """
    tokens = explode_day_codes(shift_patterns)
    codes = store_day_codes(plans, shift_patterns, holiday_calendar)
    slots = tokens.join(shuffled(codes), ["plan_id", "store", "day_code"])
    return slots.select(
        "plan_id", "template_seq", "code_seq", "day", "store", "day_code", "date",
        "store_open", "store_close", (F.col("store_close") - F.col("store_open")).alias("open_hours"),
        "shift_start", "shift_end", (F.col("shift_end") - F.col("shift_start")).alias("shift_hours"),
        "headcount")


def required_hours(slots: DataFrame) -> DataFrame:
    """Staff-hours each store needs in the month, plus a plan total (store null).

    One aggregation with grouping sets (plan, store) and (plan); partial
    aggregation runs before the shuffle.
    """
    hours = (F.col("shift_hours") * F.col("headcount")).alias("h")
    agg = (slots.select("plan_id", "store", hours)
           .rollup("plan_id", "store")
           .agg(F.sum("h").alias("required_hours"), F.grouping_id().alias("_g")))
    return (agg.where(F.col("plan_id").isNotNull() & (F.col("_g") < 3))
            .select("plan_id", "store", F.col("required_hours").cast("double").alias("required_hours")))


def plan_required_hours(slots: DataFrame) -> DataFrame:
    """Plan total of required staff-hours and seats."""
    return (slots.groupBy("plan_id")
            .agg(F.sum(F.col("shift_hours") * F.col("headcount")).alias("required_hours"),
                 F.sum("headcount").cast("long").alias("n_seats"),
                 F.count("*").alias("n_slots")))


# DuckDB statements of template tokens and dated slots (reference SQL).
TOKENS_SQL_CTE = """
tokens AS (
  SELECT plan_id, template_seq, store, store_open, store_close, shift_start, shift_end, headcount,
         UNNEST(toks) AS day_code, CAST(UNNEST(range(len(toks))) AS INT) AS code_seq
  FROM (SELECT *, list_filter(list_transform(string_split(days, ','), lambda x: trim(x)), lambda x: x <> '') AS toks
        FROM shift_patterns)
)"""
SLOTS_SQL_CTE = TOKENS_SQL_CTE + """,
slots AS (
  SELECT t.plan_id, t.template_seq, t.code_seq, c.day, t.store, t.day_code, c.date, t.store_open, t.store_close,
         t.store_close - t.store_open AS open_hours, t.shift_start, t.shift_end,
         t.shift_end - t.shift_start AS shift_hours, t.headcount
  FROM tokens t JOIN store_codes c
    ON c.plan_id = t.plan_id AND c.store = t.store AND c.day_code = t.day_code
)"""

EXPLODE_DAY_CODES_SQL = "WITH " + TOKENS_SQL_CTE + """
SELECT plan_id, template_seq, code_seq, day_code, store FROM tokens"""

EXPAND_SLOTS_SQL = "WITH " + PLANS_SQL_CTE + "," + STORE_CODES_SQL_CTE + "," + SLOTS_SQL_CTE + """
SELECT * FROM slots"""

REQUIRED_HOURS_SQL = "WITH " + PLANS_SQL_CTE + "," + STORE_CODES_SQL_CTE + "," + SLOTS_SQL_CTE + """
SELECT plan_id, store, CAST(sum(shift_hours * headcount) AS DOUBLE) AS required_hours
FROM slots GROUP BY GROUPING SETS ((plan_id, store), (plan_id))"""

SHIFT_METRICS_SQL = """
SELECT plan_id, template_seq, store, days,
       CAST(len(list_filter(list_transform(string_split(days, ','), lambda x: trim(x)), lambda x: x <> '')) AS INT) AS n_days,
       store_close - store_open AS open_hours, shift_end - shift_start AS shift_hours, headcount,
       (shift_end - shift_start)
         * len(list_filter(list_transform(string_split(days, ','), lambda x: trim(x)), lambda x: x <> '')) * headcount
         AS weekly_person_hours
FROM shift_patterns"""
