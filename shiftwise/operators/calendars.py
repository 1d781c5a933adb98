"""Calendar operators: holidays of a plan's month, store policies, effective day codes
and month grids.

A store and date has at most one effective day code, so dated slots are a plain
equi-join of template tokens with :func:`store_day_codes`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.functions import (
    HOLIDAY_CODE, WEEKDAY_CODES, WEEKDAY_NAMES, day_tokens, month_dates, month_dates_sql, sql_array,
    weekday_code, weekday_code_sql,
)
from shiftwise.sources.settings import store_policies
from shiftwise.sources.tables import PLANS_SQL_CTE, broadcast_if_small, holidays, shuffled


def _month_key(date_col):
    return F.trunc(date_col, "month")


def month_holidays(plans: DataFrame, holiday_calendar: DataFrame) -> DataFrame:
    """Public holidays in each plan's month for the plan's country.

    One row per plan and distinct holiday date. The holiday table is bounded (a
    few countries over a fixed span of years) and is broadcast when within the
    size bound, so this join then adds no shuffle of the plans.
    """
    hol = broadcast_if_small(holidays(holiday_calendar).withColumn("month_start", _month_key(F.col("date"))),
                             source=holiday_calendar)
    return (plans.select("plan_id", "country", "month_start")
            .join(hol, ["country", "month_start"])
            .select("plan_id", "date", F.dayofmonth("date").alias("day")))


def store_policy(shift_patterns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each template's store policy, with defaults for unconfigured stores.

    ``has_policy`` says whether the plan's settings list the store. A store with
    no policy may open on holidays (``holidays_available`` true) and has no
    maintenance days.
    """
    pol = store_policies(plans).withColumn("has_policy", F.lit(True))
    return (shift_patterns.select("plan_id", "template_seq", "store")
            .join(pol, ["plan_id", "store"], "left")
            .select("plan_id", "template_seq", "store",
                    F.coalesce("has_policy", F.lit(False)).alias("has_policy"),
                    F.coalesce("holidays_available", F.lit(True)).alias("holidays_available"),
                    F.coalesce("maintenance_days", F.array().cast("array<int>")).alias("maintenance_days")))


def plan_stores(plans: DataFrame, shift_patterns: DataFrame) -> DataFrame:
    """The stores of each plan: names in its templates or its settings, with policy.

    Unconfigured stores get the default policy (holidays available, no
    maintenance). Plans absent from ``plans`` have no stores.
    """
    pol = store_policies(plans)
    named = (shift_patterns.select("plan_id", "store")
             .unionByName(pol.select("plan_id", "store"))
             .distinct())
    stores = (named.join(shuffled(pol), ["plan_id", "store"], "left")
              .join(shuffled(plans.select("plan_id", "country", "month_start")), "plan_id"))
    return stores.select(
        "plan_id", "store", "country", "month_start",
        F.coalesce("holidays_available", F.lit(True)).alias("holidays_available"),
        F.coalesce("maintenance_days", F.array().cast("array<int>")).alias("maintenance_days"))


def store_day_codes(plans: DataFrame, shift_patterns: DataFrame, holiday_calendar: DataFrame) -> DataFrame:
    """The effective day code per plan, store and date.

    ``FE`` when the store opens on holidays and the date is a holiday; none on a
    maintenance day; otherwise the weekday code. Dates with no code are dropped.
    """
    return effective_codes(plan_stores(plans, shift_patterns), holiday_calendar).drop("month_start")


def effective_codes(stores: DataFrame, holiday_calendar: DataFrame) -> DataFrame:
    """As :func:`store_day_codes`, for rows of :func:`plan_stores`, of which a store may have one a month."""
    code = day_code(F.col("holidays_available"), F.col("is_maintenance"))
    return (dated_stores(stores, holiday_calendar)
            .select("plan_id", "store", "month_start", "date", "day", code.alias("day_code"))
            .where(F.col("day_code").isNotNull()))


def dated_stores(stores: DataFrame, holiday_calendar: DataFrame) -> DataFrame:
    """Each row of :func:`plan_stores` on every date of its month, with ``is_holiday`` and ``is_maintenance``."""
    dated = stores.select("month_start", "plan_id", "store", "country", "holidays_available", "maintenance_days",
                          F.explode(month_dates("month_start")).alias("date"))
    hol = broadcast_if_small(holidays(holiday_calendar).withColumn("is_holiday", F.lit(True)), source=holiday_calendar)
    return (dated.join(hol, ["country", "date"], "left")
            .withColumn("is_holiday", F.coalesce("is_holiday", F.lit(False)))
            .withColumn("day", F.dayofmonth("date").cast("int"))
            .withColumn("is_maintenance", F.array_contains("maintenance_days", F.col("day"))))


def day_code(opens_on_holidays: Column, is_maintenance: Column) -> Column:
    """The code that a row of :func:`dated_stores` gets under a policy; null when the store stays closed."""
    return (F.when(opens_on_holidays & F.col("is_holiday"), F.lit(HOLIDAY_CODE))
            .when(is_maintenance, F.lit(None).cast("string"))
            .otherwise(weekday_code("date")))


def _template_tokens(plans: DataFrame, shift_patterns: DataFrame) -> DataFrame:
    return (shift_patterns.select("plan_id", "template_seq", day_tokens("days").alias("tokens"))
            .join(plans.select("plan_id", "month_start"), "plan_id"))


def count_weekdays(plans: DataFrame, shift_patterns: DataFrame) -> DataFrame:
    """Per template, the number of the month's dates on its weekday codes.

    A repeated code counts once. Any code other than the seven weekdays (``FE``,
    ``MN`` or unknown) makes the count null.
    """
    t = _template_tokens(plans, shift_patterns)
    n = F.expr(f"CASE WHEN forall(tokens, x -> array_contains({sql_array(WEEKDAY_CODES)}, x)) "
               f"THEN size(filter({month_dates_sql('month_start')}, "
               f"d -> array_contains(tokens, {weekday_code_sql('d')}))) END")
    return t.select("plan_id", "template_seq", n.cast("int").alias("n_dates"))


def _plan_codes(plans: DataFrame, shift_patterns: DataFrame) -> DataFrame:
    """Distinct (plan, token) pairs used by each plan's templates."""
    codes = (shift_patterns.select("plan_id", F.explode(day_tokens("days")).alias("day_code"))
             .distinct())
    return codes.join(plans.select("plan_id", "month_start"), "plan_id")


# Days of the month whose weekday code is the row's day_code, ascending.
_ON_WEEKDAY_SQL = (f"transform(filter({month_dates_sql('month_start')}, d -> {weekday_code_sql('d')} = day_code), "
                   f"d -> dayofmonth(d))")


def weekday_dates(plans: DataFrame, shift_patterns: DataFrame) -> DataFrame:
    """Per plan and code used by its templates, the ascending days on that weekday.

    ``FE``, ``MN`` and unknown codes give an empty list.
    """
    codes = _plan_codes(plans, shift_patterns)
    return codes.select("plan_id", "day_code", F.expr(_ON_WEEKDAY_SQL).alias("days"))


def working_dates(plans: DataFrame, shift_patterns: DataFrame, holiday_calendar: DataFrame) -> DataFrame:
    """Per plan and code used by its templates, the days on which that code works.

    A weekday code gives that weekday's days without the country's public
    holidays; ``FE`` gives the holidays themselves; other codes give an empty list.
    """
    hol = (month_holidays(plans, holiday_calendar).groupBy("plan_id")
           .agg(F.sort_array(F.collect_set("day")).alias("holiday_days")))
    codes = (_plan_codes(plans, shift_patterns).join(hol, "plan_id", "left")
             .withColumn("holiday_days", F.coalesce("holiday_days", F.array().cast("array<int>"))))
    days = F.expr(f"CASE WHEN day_code = '{HOLIDAY_CODE}' THEN holiday_days "
                  f"ELSE array_except({_ON_WEEKDAY_SQL}, holiday_days) END")
    return codes.select("plan_id", "day_code", days.alias("days"))


def month_grid(plans: DataFrame) -> DataFrame:
    """Calendar grid of each plan's month, weeks starting on Monday.

    ``week_row`` is ``(weekday of the 1st + day - 1) div 7``, so the first row is 0.
    """
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    dates = plans.select("plan_id", "month_start", F.explode(month_dates("month_start")).alias("date"))
    wd = F.weekday("date")
    return dates.select(
        "plan_id", "date", F.dayofmonth("date").cast("int").alias("day"), wd.cast("int").alias("weekday"),
        F.element_at(names, wd + 1).alias("weekday_name"),
        ((F.weekday("month_start") + F.dayofmonth("date") - 1) / 7).cast("int").alias("week_row"))


# DuckDB statements of store policies and effective day codes (reference SQL).
STORE_CODES_SQL_CTE = """
policies AS (
  SELECT plan_id, e.store AS store, e.holidays_available AS holidays_available, e.maintenance_days AS maintenance_days
  FROM (SELECT plan_id, UNNEST(stores_data) AS e, UNNEST(range(coalesce(len(stores_data), 0))) AS pos FROM plans)
  WHERE e.store IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY plan_id, e.store ORDER BY pos) = 1
),
plan_stores AS (
  SELECT DISTINCT plan_id, store FROM shift_patterns WHERE plan_id IN (SELECT plan_id FROM plans)
  UNION SELECT plan_id, store FROM policies
),
dates AS (
  SELECT plan_id, country, CAST(UNNEST(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)) AS DATE) AS date
  FROM plans
),
hol AS (SELECT DISTINCT country, holiday_date AS date FROM holiday_calendar),
store_codes AS (
  SELECT s.plan_id, s.store, d.date, CAST(day(d.date) AS INT) AS day,
         CASE WHEN coalesce(p.holidays_available, true) AND h.date IS NOT NULL THEN 'FE'
              WHEN list_contains(coalesce(p.maintenance_days, []::INT[]), day(d.date)) THEN NULL
              ELSE ['LU','MA','MI','JU','VI','SA','DO'][isodow(d.date)] END AS day_code
  FROM plan_stores s JOIN dates d USING (plan_id)
  LEFT JOIN policies p USING (plan_id, store)
  LEFT JOIN hol h ON h.country = d.country AND h.date = d.date
)"""

MONTH_HOLIDAYS_SQL = "WITH " + """
plans AS (SELECT DISTINCT plan_id, country, make_date(year, month, 1) AS month_start FROM plan_settings)
SELECT DISTINCT p.plan_id, h.holiday_date AS date, CAST(day(h.holiday_date) AS INT) AS day
FROM plans p JOIN holiday_calendar h ON h.country = p.country
 AND date_trunc('month', h.holiday_date) = p.month_start"""

STORE_DAY_CODES_SQL = ("WITH " + PLANS_SQL_CTE + ","
                       + STORE_CODES_SQL_CTE + """
SELECT plan_id, store, date, day, day_code FROM store_codes WHERE day_code IS NOT NULL""")

STORE_POLICY_SQL = ("WITH " + PLANS_SQL_CTE + ","
                    + STORE_CODES_SQL_CTE + """
SELECT t.plan_id, t.template_seq, t.store, p.store IS NOT NULL AS has_policy,
       coalesce(p.holidays_available, true) AS holidays_available,
       coalesce(p.maintenance_days, []::INT[]) AS maintenance_days
FROM shift_patterns t LEFT JOIN policies p ON p.plan_id = t.plan_id AND p.store = t.store""")

MONTH_GRID_SQL = "WITH " + PLANS_SQL_CTE + """
SELECT plan_id, date, CAST(day(date) AS INT) AS day, CAST(isodow(date) - 1 AS INT) AS weekday,
       ['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'][isodow(date)] AS weekday_name,
       CAST((isodow(month_start) - 1 + day(date) - 1) // 7 AS INT) AS week_row
FROM (SELECT plan_id, month_start,
             CAST(UNNEST(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)) AS DATE) AS date
      FROM plans)"""

WEEKDAY_DATES_SQL = "WITH " + PLANS_SQL_CTE + """,
codes AS (
  SELECT DISTINCT plan_id, trim(UNNEST(string_split(days, ','))) AS day_code FROM shift_patterns
)
SELECT c.plan_id, c.day_code,
       coalesce((SELECT list(CAST(day(d) AS INT) ORDER BY d)
                 FROM (SELECT UNNEST(generate_series(p.month_start, last_day(p.month_start), INTERVAL 1 DAY)) AS d)
                 WHERE ['LU','MA','MI','JU','VI','SA','DO'][isodow(d)] = c.day_code), []::INT[]) AS days
FROM codes c JOIN plans p USING (plan_id)
WHERE c.day_code <> ''"""
