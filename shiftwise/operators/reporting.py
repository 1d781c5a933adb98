"""Reports over a published roster: per worker, per store, and capacity balance.

Every report takes the published roster (re-sent copies removed) and groups it
once per grain. Roster names are matched within their plan to the roster row
of the same name with the lowest ``worker_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions import hours_label
from shiftwise.sources.tables import shuffled


def _empty_ints():
    return F.array().cast("array<int>")


def first_seen(values: str, order: str = "assignment_id"):
    """Distinct values of a group in order of first appearance by ``order``."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(values).alias("v"))))
    return F.array_distinct(F.transform(pairs, lambda x: x["v"]))


def matched_workers(capacity: DataFrame) -> DataFrame:
    """One capacity row per (plan, worker name): the one with the lowest ``worker_seq``.

    Joins shuffle these rows, as there are as many as staff.
    """
    cols = [c for c in capacity.columns if c not in ("plan_id", "worker")]
    first = F.min_by(F.struct(*cols), F.col("worker_seq"))
    return shuffled(capacity.groupBy("plan_id", "worker").agg(first.alias("w"))
                    .select("plan_id", "worker", "w.*"))


def _worker_rollup(roster: DataFrame) -> DataFrame:
    """Per (plan, worker): worked hours, stores in first-seen order, sorted distinct days."""
    return (roster.groupBy("plan_id", "worker")
            .agg(F.sum("shift_hours").alias("worked_hours"),
                 first_seen("store").alias("stores"),
                 F.sort_array(F.collect_set("day")).alias("worked_days")))


def worker_productivity(roster: DataFrame, capacity: DataFrame) -> DataFrame:
    """Hours per rostered worker and ``worked / available * 100`` (null without capacity)."""
    worked = roster.groupBy("plan_id", "worker").agg(F.sum("shift_hours").alias("worked_hours"))
    cap = matched_workers(capacity).select("plan_id", "worker", "available_hours")
    return (worked.join(cap, ["plan_id", "worker"], "left")
            .select("plan_id", "worker", "worked_hours", "available_hours",
                    (F.try_divide(F.col("worked_hours"), F.col("available_hours").cast("double"))
                     * F.lit(100.0)).alias("productivity_pct")))


def worker_activity(roster: DataFrame) -> DataFrame:
    """Per rostered worker: stores in first-seen order and sorted distinct days worked."""
    act = _worker_rollup(roster)
    return act.select("plan_id", "worker", F.size("stores").cast("int").alias("n_stores"), "stores",
                      "worked_days", F.size("worked_days").cast("int").alias("n_worked"))


def _time_off(df: DataFrame) -> DataFrame:
    """Rest, vacation and sick columns from worked days, matched leave and month length."""
    vac = F.sort_array(F.coalesce("vacation_days", _empty_ints()))
    sick = F.sort_array(F.coalesce("sick_days", _empty_ints()))
    df = df.withColumn("vacation_days", vac).withColumn("sick_days", sick)
    n_worked = F.size("worked_days")
    month_days = F.sequence(F.lit(1), F.col("days_in_month"))
    rest_days = F.when(F.col("days_in_month").isNotNull(),
                       F.array_except(month_days, F.concat("worked_days", "vacation_days", "sick_days")))
    n_rest = F.col("days_in_month") - n_worked - F.size("vacation_days") - F.size("sick_days")
    return (df.withColumn("n_rest", n_rest.cast("int"))
            .withColumn("rest_days", rest_days)
            .withColumn("n_vacation", F.size("vacation_days").cast("int"))
            .withColumn("n_sick", F.size("sick_days").cast("int")))


def worker_time_off(roster: DataFrame, capacity: DataFrame, plans: DataFrame) -> DataFrame:
    """Per rostered worker: rest, vacation and sick days as counts and sorted lists.

    ``n_rest`` is month length minus worked, vacation and sick counts, so it can
    be negative or disagree with ``rest_days`` when leave repeats or overlaps.
    """
    days = roster.groupBy("plan_id", "worker").agg(F.collect_set("day").alias("worked_days"))
    cap = matched_workers(capacity).select("plan_id", "worker", "vacation_days", "sick_days")
    df = (days.join(cap, ["plan_id", "worker"], "left")
          .join(plans.select("plan_id", "days_in_month"), "plan_id", "left"))
    return _time_off(df).select("plan_id", "worker", "n_rest", "rest_days", "n_vacation", "vacation_days",
                                "n_sick", "sick_days")


WORKER_REPORT_COLUMNS = [
    "plan_id", "worker", "worked_hours", "available_hours", "productivity_pct", "n_stores", "stores",
    "worked_days", "n_worked", "n_rest", "rest_days", "n_vacation", "vacation_days", "n_sick", "sick_days",
]


def worker_report(roster: DataFrame, capacity: DataFrame, plans: DataFrame) -> DataFrame:
    """The monthly report per rostered worker, built from one grouping of the roster.

    Workers with no shift are left out (see :func:`shiftwise.operators.audit.idle_workers`).
    """
    act = _worker_rollup(roster)
    cap = matched_workers(capacity).select("plan_id", "worker", "available_hours", "vacation_days", "sick_days")
    df = (act.join(cap, ["plan_id", "worker"], "left")
          .join(plans.select("plan_id", "days_in_month"), "plan_id", "left"))
    df = _time_off(df)
    df = (df.withColumn("productivity_pct", F.try_divide(F.col("worked_hours"), F.col("available_hours").cast("double"))
                        * F.lit(100.0))
          .withColumn("n_stores", F.size("stores").cast("int"))
          .withColumn("n_worked", F.size("worked_days").cast("int")))
    return df.select(*WORKER_REPORT_COLUMNS)


def _store_workers(roster: DataFrame) -> DataFrame:
    """Per (plan, store, worker): first appearance, hours and distinct days there."""
    return (roster.groupBy("plan_id", "store", "worker")
            .agg(F.min("assignment_id").alias("first_id"),
                 F.sum("shift_hours").alias("hours"),
                 F.count("*").alias("n_shifts"),
                 F.collect_set("day").alias("days")))


def _staff_lists(per_worker: DataFrame, capacity: DataFrame) -> DataFrame:
    cap = matched_workers(capacity).select("plan_id", "worker", "available_hours")
    w = per_worker.join(cap, ["plan_id", "worker"], "left")
    hours = F.coalesce(F.col("available_hours"), F.lit(0)).cast("long")
    label = F.format_string("%s: %.2f horas", F.col("worker"), hours.cast("double"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("first_id"), F.col("worker"), label.alias("label"))))
    return (w.groupBy("plan_id", "store")
            .agg(ordered.alias("staff"),
                 F.sum(hours).cast("long").alias("available_hours"),
                 F.sum("hours").alias("worked_hours"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("days")))).cast("int").alias("n_worked"))
            .withColumn("workers", F.transform("staff", lambda s: s["worker"]))
            .withColumn("worker_labels", F.transform("staff", lambda s: s["label"]))
            .withColumn("n_workers", F.size("workers").cast("int")))


def store_staff_capacity(roster: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per store: rostered workers in first-seen order, hour labels and summed capacity.

    A floater counts with their whole monthly capacity at every store visited, so
    ``available_hours`` is not additive across stores.
    """
    lists = _staff_lists(_store_workers(roster), capacity)
    return lists.select("plan_id", "store", "workers", "worker_labels", "available_hours")


def store_report(roster: DataFrame, capacity: DataFrame) -> DataFrame:
    """The monthly report per staffed store: hours, staff, their capacity and days staffed."""
    lists = _staff_lists(_store_workers(roster), capacity)
    return lists.select("plan_id", "store", "worked_hours", "n_workers", "workers", "worker_labels",
                        "available_hours", "n_worked")


def store_worker_hours(roster: DataFrame) -> DataFrame:
    """Hours and shifts per plan, store and worker."""
    return (roster.groupBy("plan_id", "store", "worker")
            .agg(F.sum("shift_hours").alias("hours"), F.count("*").alias("n_shifts")))


def capacity_balance(required: DataFrame, staff: DataFrame) -> DataFrame:
    """Required hours against the capacity of each store's rostered staff.

    ``required`` is :func:`shiftwise.operators.demand.required_hours`; ``staff`` is
    :func:`store_staff_capacity`. Store rows have ``balance = staff - required``;
    the plan row (store null) sums them and has ``balance = |staff - required|``.
    """
    stores = (required.where(F.col("store").isNotNull())
              .join(staff.select("plan_id", "store", "available_hours"), ["plan_id", "store"], "left")
              .select("plan_id", "store", "required_hours",
                      F.coalesce(F.col("available_hours"), F.lit(0)).cast("double").alias("staff_hours")))
    stores = stores.withColumn("balance", F.col("staff_hours") - F.col("required_hours"))
    totals = (stores.groupBy("plan_id")
              .agg(F.sum("required_hours").alias("required_hours"), F.sum("staff_hours").alias("staff_hours"))
              .select("plan_id", F.lit(None).cast("string").alias("store"), "required_hours", "staff_hours",
                      F.abs(F.col("staff_hours") - F.col("required_hours")).alias("balance")))
    return stores.unionByName(totals)


def staffing_by_hour(roster: DataFrame) -> DataFrame:
    """Staffed person-hours per store, day and clock hour 0 to 23.

    Each row adds the overlap of ``[shift_start, shift_end]`` with ``[h, h + 1]``;
    overnight rows add nothing. Rows are shuffled before they are split into hours, so
    that the sums need no shuffle of every hour.
    """
    lo = F.greatest(F.floor("shift_start"), F.lit(0)).cast("int")
    hi = F.least(F.ceil("shift_end") - 1, F.lit(23)).cast("int")
    rows = (roster.where(F.col("shift_end") > F.col("shift_start"))
            .select("plan_id", "store", "day", "shift_start", "shift_end").repartition("plan_id", "store", "day")
            .select("plan_id", "store", "day", "shift_start", "shift_end", lo.alias("lo"), hi.alias("hi"))
            .where(F.col("lo") <= F.col("hi"))
            .select("plan_id", "store", "day", "shift_start", "shift_end",
                    F.explode(F.sequence("lo", "hi")).alias("hour")))
    share = (F.least(F.col("shift_end"), F.col("hour") + 1.0)
             - F.greatest(F.col("shift_start"), F.col("hour").cast("double")))
    return (rows.select("plan_id", "store", "day", "hour", share.alias("share"))
            .where(F.col("share") > 0)
            .groupBy("plan_id", "store", "day", "hour").agg(F.sum("share").alias("staffed"))
            .where(F.col("staffed") > 0))


def worker_work_streaks(roster: DataFrame) -> DataFrame:
    """Longest run of consecutive worked days per worker, its first day and the number of runs."""
    days = roster.groupBy("plan_id", "worker").agg(F.sort_array(F.collect_set("day")).alias("d"))
    init = F.struct(F.lit(0).alias("best"), F.lit(None).cast("int").alias("best_start"),
                    F.lit(0).alias("cur"), F.lit(None).cast("int").alias("cur_start"),
                    F.lit(None).cast("int").alias("prev"), F.lit(0).alias("runs"))

    def step(acc, x):
        cont = acc["prev"].isNotNull() & (x == acc["prev"] + 1)
        cur = F.when(cont, acc["cur"] + 1).otherwise(F.lit(1))
        cur_start = F.when(cont, acc["cur_start"]).otherwise(x)
        better = cur > acc["best"]
        return F.struct(F.when(better, cur).otherwise(acc["best"]).alias("best"),
                        F.when(better, cur_start).otherwise(acc["best_start"]).alias("best_start"),
                        cur.alias("cur"), cur_start.alias("cur_start"), x.alias("prev"),
                        (acc["runs"] + F.when(cont, 0).otherwise(1)).alias("runs"))

    s = F.aggregate("d", init, step)
    return days.select("plan_id", "worker", s["best"].cast("int").alias("longest_streak"),
                       s["best_start"].alias("streak_start"), s["runs"].cast("int").alias("n_streaks"))


def roster_first_shift_label(roster: DataFrame) -> DataFrame:
    """Per (plan, worker, day): store and shift label of the first row by ``assignment_id``."""
    first = F.min_by(F.struct("store", hours_label("shift_start", "shift_end").alias("shift_label")),
                     F.col("assignment_id"))
    return (roster.groupBy("plan_id", "worker", "day").agg(first.alias("f"))
            .select("plan_id", "worker", "day", "f.store", "f.shift_label"))



# DuckDB statements of the roster reports (reference SQL). ``matched`` is the
# lowest-worker_seq capacity row of each roster name; ``activity`` groups the
# published roster per worker.
REPORTS_SQL_CTE = """
matched AS (
  SELECT * FROM capacity QUALIFY row_number() OVER (PARTITION BY plan_id, worker ORDER BY worker_seq) = 1
),
per_worker AS (
  SELECT plan_id, worker, sum(shift_hours) AS worked_hours,
         list(store ORDER BY assignment_id) AS store_seq,
         list_sort(list_distinct(list(day))) AS worked_days
  FROM roster GROUP BY plan_id, worker
),
activity AS (
  SELECT plan_id, worker, worked_hours, worked_days,
         list_filter(store_seq, lambda s, i: list_position(store_seq, s) = i) AS stores
  FROM per_worker
),
time_off AS (
  SELECT a.plan_id, a.worker, a.worked_days,
         list_sort(coalesce(m.vacation_days, []::INT[])) AS vacation_days,
         list_sort(coalesce(m.sick_days, []::INT[])) AS sick_days, p.days_in_month, m.available_hours
  FROM activity a LEFT JOIN matched m USING (plan_id, worker) LEFT JOIN plans p USING (plan_id)
),
staff AS (
  SELECT r.plan_id, r.store, r.worker, min(r.assignment_id) AS first_id,
         coalesce(any_value(m.available_hours), 0) AS hours, sum(r.shift_hours) AS worked,
         list(DISTINCT r.day) AS days
  FROM roster r LEFT JOIN matched m USING (plan_id, worker) GROUP BY r.plan_id, r.store, r.worker
),
store_staff AS (
  SELECT plan_id, store, list(worker ORDER BY first_id) AS workers,
         list(worker || ': ' || printf('%.2f', CAST(hours AS DOUBLE)) || ' horas' ORDER BY first_id) AS worker_labels,
         CAST(sum(hours) AS BIGINT) AS available_hours, sum(worked) AS worked_hours,
         CAST(count(*) AS INT) AS n_workers, CAST(len(list_distinct(flatten(list(days)))) AS INT) AS n_worked
  FROM staff GROUP BY plan_id, store
)"""


def _report_sql(select: str, slots: bool = False) -> str:
    from shiftwise.operators.calendars import STORE_CODES_SQL_CTE
    from shiftwise.operators.capacity import CAPACITY_SQL_CTE
    from shiftwise.operators.demand import SLOTS_SQL_CTE
    from shiftwise.sources.tables import PLANS_SQL_CTE
    parts = [PLANS_SQL_CTE, CAPACITY_SQL_CTE, REPORTS_SQL_CTE]
    if slots:
        parts += [STORE_CODES_SQL_CTE, SLOTS_SQL_CTE]
    return "WITH " + ",".join(parts) + "\n" + select


WORKER_REPORT_SQL = _report_sql("""
SELECT a.plan_id, a.worker, a.worked_hours, t.available_hours,
       CASE WHEN t.available_hours <> 0 THEN a.worked_hours / t.available_hours * 100 END AS productivity_pct,
       CAST(len(a.stores) AS INT) AS n_stores, a.stores, a.worked_days, CAST(len(a.worked_days) AS INT) AS n_worked,
       CAST(t.days_in_month - len(a.worked_days) - len(t.vacation_days) - len(t.sick_days) AS INT) AS n_rest,
       CASE WHEN t.days_in_month IS NOT NULL THEN
         list_filter(range(1, t.days_in_month + 1),
                     lambda d: NOT list_contains(list_concat(a.worked_days, t.vacation_days, t.sick_days), d))
       END AS rest_days,
       CAST(len(t.vacation_days) AS INT) AS n_vacation, t.vacation_days,
       CAST(len(t.sick_days) AS INT) AS n_sick, t.sick_days
FROM activity a JOIN time_off t USING (plan_id, worker)""")

WORKER_PRODUCTIVITY_SQL = _report_sql("""
SELECT a.plan_id, a.worker, a.worked_hours, m.available_hours,
       CASE WHEN m.available_hours <> 0 THEN a.worked_hours / m.available_hours * 100 END AS productivity_pct
FROM activity a LEFT JOIN matched m USING (plan_id, worker)""")

WORKER_ACTIVITY_SQL = _report_sql("""
SELECT plan_id, worker, CAST(len(stores) AS INT) AS n_stores, stores, worked_days,
       CAST(len(worked_days) AS INT) AS n_worked
FROM activity""")

WORKER_TIME_OFF_SQL = _report_sql("""
SELECT plan_id, worker,
       CAST(days_in_month - len(worked_days) - len(vacation_days) - len(sick_days) AS INT) AS n_rest,
       CASE WHEN days_in_month IS NOT NULL THEN
         list_filter(range(1, days_in_month + 1),
                     lambda d: NOT list_contains(list_concat(worked_days, vacation_days, sick_days), d))
       END AS rest_days,
       CAST(len(vacation_days) AS INT) AS n_vacation, vacation_days, CAST(len(sick_days) AS INT) AS n_sick, sick_days
FROM time_off""")

STORE_WORKER_HOURS_SQL = _report_sql("""
SELECT plan_id, store, worker, sum(shift_hours) AS hours, count(*) AS n_shifts FROM roster
GROUP BY plan_id, store, worker""")

STORE_STAFF_CAPACITY_SQL = _report_sql("""
SELECT plan_id, store, workers, worker_labels, available_hours FROM store_staff""")

STORE_REPORT_SQL = _report_sql("""
SELECT plan_id, store, worked_hours, n_workers, workers, worker_labels, available_hours, n_worked FROM store_staff""")

CAPACITY_BALANCE_SQL = _report_sql("""
, per_store AS (
  SELECT s.plan_id, s.store, CAST(sum(s.shift_hours * s.headcount) AS DOUBLE) AS required_hours,
         CAST(coalesce(any_value(st.available_hours), 0) AS DOUBLE) AS staff_hours
  FROM slots s LEFT JOIN store_staff st USING (plan_id, store) GROUP BY s.plan_id, s.store
)
SELECT plan_id, store, required_hours, staff_hours, staff_hours - required_hours AS balance FROM per_store
UNION ALL
SELECT plan_id, NULL, sum(required_hours), sum(staff_hours), abs(sum(staff_hours) - sum(required_hours))
FROM per_store GROUP BY plan_id""", slots=True)

STAFFING_BY_HOUR_SQL = _report_sql("""
, shares AS (
  SELECT plan_id, store, day, h AS hour,
         least(shift_end, h + 1) - greatest(shift_start, h) AS share
  FROM roster, range(0, 24) t(h)
  WHERE shift_end > shift_start
)
SELECT plan_id, store, day, CAST(hour AS INT) AS hour, sum(share) AS staffed FROM shares WHERE share > 0
GROUP BY plan_id, store, day, hour""")
