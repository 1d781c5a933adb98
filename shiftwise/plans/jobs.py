"""Jobs that chain the operators and store their results.

Each job takes its input folder and an output folder, writes its tables there and
returns a summary DataFrame read back from what it stored. The ``(spark,
data_dir)`` forms give each run a new folder under the cluster's shared folder
(``spark.checkpoint.dir``).

Resumable jobs (assignment, the monthly run) work in batches of plans and
record each finished batch in a commit table after its data is written; a rerun
with the same output folder skips committed plans and ignores files of a batch
that was interrupted.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.operators import assignment as asg
from shiftwise.operators import audit, calendars, capacity, demand, fullest, lean, repair, reporting, views, workforce
from shiftwise.plans.stores import commit, committed, new_unit_id, read_or_empty, stored_once, table_exists
from shiftwise.session import run_dir
from shiftwise.sources import Inputs, published_roster
from shiftwise.sources.csv_files import read_table, write_table
from shiftwise.sources.json_files import json_export as roster_json, ordered_records
from shiftwise.sources.settings import store_policies
from shiftwise.sources.tables import ROSTER_ASSIGNMENTS, distinct_plans, published_by, shuffled

BATCHES, LEAST_BATCH = 8, 250
"""A run has so many batches, and fewer when they would hold fewer plans than this. A stop loses one batch."""
FILES_PER_BATCH = 16


def _month(col: str = "month_start"):
    return F.date_format(F.col(col), "yyyy-MM")


# --- demand and capacity stages ------------------------------------------------

def run_demand_stage(spark: SparkSession, inputs: Inputs, out_dir: str) -> DataFrame:
    """Store template metrics and dated slots (partitioned by month); summarise per store.

    Slots are written with dynamic partition overwrite, so a rerun replaces only
    the months it recomputes.
    """
    plans = inputs.plans()
    demand.shift_metrics(inputs.shift_patterns).write.mode("overwrite").parquet(f"{out_dir}/shift_metrics")
    slots = demand.expand_slots(plans, inputs.shift_patterns, inputs.holiday_calendar)
    (slots.withColumn("month", _month("date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month")
     .parquet(f"{out_dir}/slots"))
    stored = spark.read.parquet(f"{out_dir}/slots")
    per_store = stored.groupBy("plan_id", "store").agg(
        F.count("*").alias("n_slots"), F.sum("headcount").cast("long").alias("n_seats"),
        F.sum(F.col("shift_hours") * F.col("headcount")).alias("required_hours"))
    templates = inputs.shift_patterns.groupBy("plan_id", "store").agg(F.count("*").alias("n_templates"))
    return (templates.join(shuffled(per_store), ["plan_id", "store"], "left")
            .select("plan_id", "store", "n_templates",
                    F.coalesce("n_slots", F.lit(0)).cast("long").alias("n_slots"),
                    F.coalesce("n_seats", F.lit(0)).cast("long").alias("n_seats"),
                    F.coalesce("required_hours", F.lit(0.0)).cast("double").alias("required_hours")))


def demand_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the month's demand for every plan; one summary row per plan and store."""
    return run_demand_stage(spark, Inputs.read(spark, data_dir), run_dir(spark, "demand-stage"))


def run_capacity_stage(spark: SparkSession, inputs: Inputs, out_dir: str) -> DataFrame:
    """Store worker capacity and quarantine roster rows whose leave text is unreadable."""
    plans = inputs.plans()
    capacity.worker_capacity(inputs.staff_roster, plans).write.mode("overwrite").parquet(f"{out_dir}/worker_capacity")
    capacity.malformed_leave(inputs.staff_roster).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    stored = spark.read.parquet(f"{out_dir}/worker_capacity")
    bad = (spark.read.parquet(f"{out_dir}/quarantine").groupBy("plan_id")
           .agg(F.count("*").alias("n_malformed")))
    per_plan = stored.groupBy("plan_id").agg(
        F.count("*").alias("n_workers"),
        F.count(F.col("home_store")).alias("n_managers"),
        F.count(F.when(F.col("available_hours").isNull(), 1)).alias("n_null_capacity"),
        F.sum("available_hours").cast("long").alias("capacity_hours"))
    return (per_plan.join(bad, "plan_id", "left")
            .select("plan_id", "n_workers", "n_managers",
                    F.coalesce("n_malformed", F.lit(0)).cast("long").alias("n_malformed"),
                    "n_null_capacity", "capacity_hours"))


def capacity_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store worker capacity; one summary row per plan of the roster."""
    return run_capacity_stage(spark, Inputs.read(spark, data_dir), run_dir(spark, "capacity-stage"))


# --- settings ingest -------------------------------------------------------------

def run_settings_ingest(spark: SparkSession, plan_settings: DataFrame, out_dir: str) -> DataFrame:
    """Deduplicate settings documents, store accepted plans and their store policies,
    and quarantine the rest with a reason. Rerunning on the same input writes the
    same tables."""
    per_plan = plan_settings.groupBy("plan_id").agg(
        F.count("*").alias("n_copies"),
        F.first("year").alias("year"), F.first("month").alias("month"), F.first("country").alias("country"),
        F.first("weekly_hours").alias("weekly_hours"), F.first("stores_data").alias("stores_data"),
        F.max("submitted_at").alias("submitted_at"))
    reason = (F.when(F.col("weekly_hours").isNull(), F.lit("missing weekly_hours"))
              .when(~F.coalesce(F.col("month").between(1, 12), F.lit(False)), F.lit("bad month")))
    checked = (per_plan.withColumn("n_stores", F.coalesce(F.size("stores_data"), F.lit(0)).cast("int"))
               .withColumn("reason", reason)
               .withColumn("accepted", F.col("reason").isNull()))
    accepted = checked.where("accepted").drop("accepted", "reason", "n_copies", "n_stores")
    accepted.write.mode("overwrite").parquet(f"{out_dir}/plans")
    store_policies(distinct_plans(spark.read.parquet(f"{out_dir}/plans"))).write.mode("overwrite").parquet(
        f"{out_dir}/store_policies")
    checked.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return checked.select("plan_id", "n_copies", "n_stores", "accepted", "reason")


def plan_settings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate incoming plan settings."""
    return run_settings_ingest(spark, Inputs.read(spark, data_dir).plan_settings, run_dir(spark, "settings-ingest"))


# --- roster merge ---------------------------------------------------------------

ROSTER_TABLE_COLUMNS = ["assignment_id", "plan_id", "worker", "store", "day_code", "store_open", "store_close",
                        "open_hours", "shift_start", "shift_end", "shift_hours", "day", "submitted_at"]


def with_month(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Roster rows with the ``month`` of their plan, by which they are stored; null without settings."""
    return rows.join(plans.select("plan_id", _month().alias("month")), "plan_id", "left")


def stored_months(rows: DataFrame, plans: DataFrame) -> Column:
    """Condition on stored rows: those that ``rows`` may repeat, by month.

    Rows that were stored before their plan had settings have no month and always count.
    """
    touched = rows.select("plan_id").distinct().join(plans, "plan_id")
    months = [r.month for r in touched.select(_month().alias("month")).distinct().collect()]
    return F.col("month").isin(months) | F.col("month").isNull()


def unseen_rows(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """One copy of each roster row whose ``assignment_id`` isn't stored yet.

    Ids are compared first, so rows that were sent again are neither sorted nor shuffled
    when few or none are new. Each worker's rows are stored together, so that reports have
    little to shuffle.
    """
    rows = rows.select(*ROSTER_TABLE_COLUMNS)
    if stored is not None:
        spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "unseen-rows")
        (rows.select("assignment_id").distinct().join(stored.select("assignment_id"), "assignment_id", "left_anti")
         .write.parquet(folder))
        unseen = spark.read.parquet(folder).withColumnRenamed("assignment_id", "unseen")
        rows = rows.join(unseen, F.col("assignment_id").eqNullSafe(F.col("unseen")), "left_semi")
    return published_by(rows, "plan_id", "worker")


def merge_roster_rows(spark: SparkSession, rows: DataFrame, plans: DataFrame, table_path: str) -> None:
    """Upsert published roster rows into a table keyed by ``assignment_id``.

    Re-sent rows are identical copies, so an upsert keeps the first copy: rows
    whose id is already stored are skipped, the rest are appended to the month
    partitions of their plan. Applying the same rows again adds nothing.
    """
    stored = None
    if table_exists(spark, table_path):
        stored = spark.read.parquet(table_path).where(stored_months(rows, plans))
    with_month(unseen_rows(rows, stored), plans).write.mode("append").partitionBy("month").parquet(table_path)


def read_roster_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*ROSTER_TABLE_COLUMNS)


# --- audits and reports ------------------------------------------------------------

def run_roster_audit(spark: SparkSession, inputs: Inputs, out_dir: str) -> DataFrame:
    """Store rule breaches, idle staff and open slots; count breaches per plan and rule."""
    plans = inputs.plans()
    roster = published_by(inputs.roster_assignments, "plan_id", "worker")
    slots = demand.expand_slots(plans, inputs.shift_patterns, inputs.holiday_calendar)
    cap = capacity.worker_capacity(inputs.staff_roster, plans)
    audit.roster_violations(roster, slots, cap).write.mode("overwrite").parquet(f"{out_dir}/roster_violations")
    audit.idle_workers(inputs.staff_roster, inputs.roster_assignments).write.mode("overwrite").parquet(
        f"{out_dir}/idle_workers")
    audit.unassigned_slots(slots, inputs.roster_assignments).write.mode("overwrite").parquet(
        f"{out_dir}/unassigned_slots")
    return (spark.read.parquet(f"{out_dir}/roster_violations")
            .groupBy("plan_id", "rule").agg(F.count("*").alias("n_breaches")))


def roster_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every published roster and store the findings."""
    return run_roster_audit(spark, Inputs.read(spark, data_dir), run_dir(spark, "roster-audit"))


def run_reports(spark: SparkSession, inputs: Inputs, out_dir: str) -> DataFrame:
    """Store worker and store reports (CSV, lists as text), idle staff and open slots."""
    plans = inputs.plans()
    roster = published_by(inputs.roster_assignments, "plan_id", "worker")
    slots = demand.expand_slots(plans, inputs.shift_patterns, inputs.holiday_calendar)
    cap = capacity.worker_capacity(inputs.staff_roster, plans)
    write_table(reporting.worker_report(roster, cap, plans), f"{out_dir}/worker_report")
    write_table(reporting.store_report(roster, cap), f"{out_dir}/store_report")
    audit.idle_workers(inputs.staff_roster, inputs.roster_assignments).write.mode("overwrite").parquet(
        f"{out_dir}/idle_workers")
    audit.unassigned_slots(slots, inputs.roster_assignments).write.mode("overwrite").parquet(
        f"{out_dir}/unassigned_slots")

    def count(path, name, fmt="parquet"):
        df = (spark.read.options(header="true").csv(path) if fmt == "csv" else spark.read.parquet(path))
        return shuffled(df.groupBy(F.col("plan_id").cast("long").alias("plan_id")).agg(F.count("*").alias(name)))

    worked = roster.groupBy("plan_id").agg(F.sum("shift_hours").alias("worked_hours"))
    out = (worked.join(count(f"{out_dir}/worker_report", "n_workers_reported", "csv"), "plan_id", "left")
           .join(count(f"{out_dir}/store_report", "n_stores_reported", "csv"), "plan_id", "left")
           .join(count(f"{out_dir}/idle_workers", "n_idle"), "plan_id", "left")
           .join(count(f"{out_dir}/unassigned_slots", "n_unassigned"), "plan_id", "left"))
    return out.select("plan_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                   ("n_workers_reported", "n_stores_reported")],
                      "worked_hours", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                        ("n_idle", "n_unassigned")])


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce and store the worker and store reports and global checks."""
    return run_reports(spark, Inputs.read(spark, data_dir), run_dir(spark, "reports"))


DOCUMENT_KEY = "plan_id long, kind string, entity string"


def run_calendar_export(spark: SparkSession, inputs: Inputs, out_dir: str) -> DataFrame:
    """Write one JSON document per reported worker and per staffed store.

    Beside them go one month grid per plan and the legends, with a row for each worker,
    store and shift label, so a plan with many names is never gathered in one row. Files are
    compressed (gzip), as documents take many times the space of the roster.
    """
    plans = inputs.plans()
    sent = inputs.roster_assignments
    by_worker, by_store = published_by(sent, "plan_id", "worker"), published_by(sent, "plan_id", "store")
    cap = capacity.worker_capacity(inputs.staff_roster, plans)
    report = reporting.worker_report(by_worker, cap, plans)
    wcal = views.worker_calendar(sent, cap, plans)
    worker_days = (wcal.groupBy("plan_id", "worker")
                   .agg(ordered_records(["day", "status", "store", "shift_label"], "day").alias("days")))
    worker_docs = (report.join(worker_days, ["plan_id", "worker"], "left")
                   .select("plan_id", F.lit("worker").alias("kind"), F.col("worker").alias("entity"),
                           F.struct(*[F.col(c) for c in report.columns if c != "plan_id"]).alias("summary"),
                           "days"))
    scal = views.store_calendar(published_by(sent, "plan_id", "store", "day"), plans, inputs.holiday_calendar)
    store_days = (scal.groupBy("plan_id", "store")
                  .agg(ordered_records(["day", "marker", "staff"], "day").alias("days")))
    hours = (views.store_opening_hours(inputs.shift_patterns, sent).groupBy("plan_id", "store")
             .agg(F.array_sort(F.collect_list(F.struct("day_name", "day_code", "hours"))).alias("opening_hours")))
    staff = (reporting.store_worker_hours(by_store).groupBy("plan_id", "store")
             .agg(F.array_sort(F.collect_list(F.struct("worker", "hours", "n_shifts"))).alias("staff_hours")))
    store_docs = (store_days.join(hours, ["plan_id", "store"], "left").join(staff, ["plan_id", "store"], "left")
                  .select("plan_id", F.lit("store").alias("kind"), F.col("store").alias("entity"),
                          "days", "opening_hours", "staff_hours"))
    grid = (calendars.month_grid(plans).groupBy("plan_id")
            .agg(ordered_records(["date", "day", "weekday", "weekday_name", "week_row"], "day").alias("month_grid")))
    worker_docs.write.mode("overwrite").json(f"{out_dir}/worker_calendars", compression="gzip")
    store_docs.write.mode("overwrite").json(f"{out_dir}/store_calendars", compression="gzip")
    grid.write.mode("overwrite").json(f"{out_dir}/month_grids", compression="gzip")
    views.roster_dimensions(sent).write.mode("overwrite").json(f"{out_dir}/legends", compression="gzip")
    shifts_w = by_worker.groupBy("plan_id", F.col("worker").alias("entity")).agg(F.count("*").alias("n_shifts"))
    shifts_s = by_store.groupBy("plan_id", F.col("store").alias("entity")).agg(F.count("*").alias("n_shifts"))
    dim = plans.select("plan_id", F.col("days_in_month").cast("int").alias("n_days"))
    written_w = (spark.read.schema(DOCUMENT_KEY).json(f"{out_dir}/worker_calendars")
                 .join(shifts_w, ["plan_id", "entity"], "left"))
    written_s = (spark.read.schema(DOCUMENT_KEY).json(f"{out_dir}/store_calendars")
                 .join(shifts_s, ["plan_id", "entity"], "left"))
    return (written_w.unionByName(written_s).join(dim, "plan_id", "left")
            .select(F.col("plan_id").cast("long"), "kind", "entity", "n_days",
                    F.coalesce("n_shifts", F.lit(0)).cast("long").alias("n_shifts")))


def calendar_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-worker and per-store month calendars as JSON documents."""
    return run_calendar_export(spark, Inputs.read(spark, data_dir), run_dir(spark, "calendars"))


# --- CSV and JSON round trips ------------------------------------------------------

CAPACITY_SCHEMA = T.StructType([
    T.StructField("plan_id", T.LongType()), T.StructField("worker_seq", T.IntegerType()),
    T.StructField("worker", T.StringType()), T.StructField("home_store", T.StringType()),
    T.StructField("requested_rest_days", T.ArrayType(T.IntegerType())),
    T.StructField("n_requested_rest", T.IntegerType()),
    T.StructField("sick_days", T.ArrayType(T.IntegerType())), T.StructField("n_sick", T.IntegerType()),
    T.StructField("vacation_days", T.ArrayType(T.IntegerType())), T.StructField("n_vacation", T.IntegerType()),
    T.StructField("available_hours", T.LongType()), T.StructField("overtime_hours", T.IntegerType()),
])


def csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the worker capacity stage table as CSV (lists as text) and read it back."""
    inputs = Inputs.read(spark, data_dir)
    path = f"{run_dir(spark, 'csv-tables')}/worker_capacity"
    write_table(capacity.worker_capacity(inputs.staff_roster, inputs.plans()), path)
    return read_table(spark, path, CAPACITY_SCHEMA)


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each worker's published shifts as one JSON array of records."""
    rows = Inputs.read(spark, data_dir).roster_assignments
    return roster_json(published_by(rows, "plan_id", "worker"), "worker")


# --- assignment -----------------------------------------------------------------------

STATUS_SCHEMA = T.StructType([
    T.StructField("unit", T.StringType()), T.StructField("plan_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("n_seat_rows", T.LongType()),
    T.StructField("problem", T.StringType()),
])


def published_layout(assigned: DataFrame, slots: DataFrame, cap: DataFrame) -> DataFrame:
    """Seat rows of an assignment in the published roster layout."""
    pairs = asg.seat_rows_to_pairs(assigned)
    rows = asg.assignment_details(pairs, slots, cap)
    return rows.select(F.col("assignment_seq").alias("assignment_id"), "plan_id", "worker", "store", "day_code",
                       "store_open", "store_close", "open_hours", "shift_start", "shift_end", "shift_hours", "day",
                       F.lit(None).cast("timestamp_ntz").alias("submitted_at"))


def _batched_inputs(todo: DataFrame, n_batches: int, folder: str,
                    tables: list[DataFrame]) -> Callable[[int], list[DataFrame]]:
    """Store the rows of the plans in ``todo`` by batch, so that each batch reads its own rows alone."""
    if n_batches == 1:
        return lambda _: [table.join(todo, "plan_id", "left_semi") for table in tables]
    spark = todo.sparkSession
    for i, table in enumerate(tables):
        # A plan may hold a large share of a batch, so rows are dealt by all of their columns.
        (table.join(todo, "plan_id", "left_semi")
         .withColumn("batch", F.pmod(F.xxhash64("plan_id"), F.lit(n_batches)))
         .repartition("batch", F.pmod(F.xxhash64(*table.columns), F.lit(FILES_PER_BATCH)))
         .write.partitionBy("batch").parquet(f"{folder}/{i}"))
    schemas = [T.StructType([*table.schema, T.StructField("batch", T.LongType())]) for table in tables]
    return lambda b: [spark.read.schema(schema).parquet(f"{folder}/{i}").where(F.col("batch") == b).drop("batch")
                      for i, schema in enumerate(schemas)]


def run_assignment(spark: SparkSession, plans: DataFrame, slots: DataFrame, cap: DataFrame,
                   shift_patterns: DataFrame, staff_roster: DataFrame, out_dir: str,
                   plans_per_batch: int | None = None) -> DataFrame:
    """Assign shifts for every plan, in committed batches; resumable.

    Writes ``assignments`` (published layout, one folder per batch), ``status``
    and ``commits``. Plans committed by an earlier run with the same ``out_dir``
    are skipped. A plan whose search fails or runs out of budget is UNKNOWN and does not stop
    the others; ``status`` keeps the message of the error. Returns one row per plan.
    """
    commits_path, status_path = f"{out_dir}/commits", f"{out_dir}/status"
    done = committed(spark, commits_path).select("plan_id")
    todo = plans.select("plan_id").join(done, "plan_id", "left_anti")
    n_todo = todo.count()
    n_batches = math.ceil(n_todo / (plans_per_batch or max(LEAST_BATCH, math.ceil(n_todo / BATCHES))))
    unit_inputs = _batched_inputs(todo, n_batches, run_dir(spark, "assignment-inputs"),
                                  [plans, slots, cap, shift_patterns, staff_roster]) if n_todo else None
    for b in range(n_batches):
        unit = new_unit_id()
        bp, bs, bc, bt, br = unit_inputs(b)
        unit_dir = f"{out_dir}/runs/{unit}"
        asg.plan_status(bp, bs, bc, bt, br).write.mode("errorifexists").parquet(f"{unit_dir}/known")
        known = spark.read.parquet(f"{unit_dir}/known")
        searched = asg.search_seats(known, bs, bc)
        asg.combine_status(known, searched).write.mode("errorifexists").parquet(f"{unit_dir}/seats")
        stored = spark.read.parquet(f"{unit_dir}/seats")
        (published_layout(stored, bs, bc)
         .write.mode("errorifexists").parquet(f"{out_dir}/assignments/unit={unit}"))
        problems = searched.where("problem IS NOT NULL").groupBy("plan_id").agg(F.min("problem").alias("problem"))
        (asg.statuses(stored).join(problems, "plan_id", "left")
         .select(F.lit(unit).alias("unit"), "plan_id", "status", "n_seat_rows", "problem")
         .write.mode("append").parquet(status_path))
        commit(spark, commits_path, unit, stored.select("plan_id").distinct())
    status = read_or_empty(spark, status_path, STATUS_SCHEMA)
    good = committed(spark, commits_path)
    return (status.join(shuffled(good), ["unit", "plan_id"], "left_semi")
            .select("plan_id", "status", "n_seat_rows"))


def read_assignments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed assignments of :func:`run_assignment`, in the published layout."""
    good = committed(spark, f"{out_dir}/commits")
    if good.isEmpty():
        return spark.createDataFrame([], ROSTER_ASSIGNMENTS)
    rows = spark.read.parquet(f"{out_dir}/assignments")
    return rows.join(good, ["unit", "plan_id"], "left_semi").drop("unit")


def assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run shift assignment for all plans and store assignments and statuses."""
    inputs = Inputs.read(spark, data_dir)
    plans = inputs.plans()
    slots = demand.expand_slots(plans, inputs.shift_patterns, inputs.holiday_calendar)
    cap = capacity.worker_capacity(inputs.staff_roster, plans)
    return run_assignment(spark, plans, slots, cap, inputs.shift_patterns, inputs.staff_roster,
                          run_dir(spark, "assignment"))


def workforce_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the minimum workforce for every plan; store the selection and summary."""
    inputs = Inputs.read(spark, data_dir)
    out_dir = run_dir(spark, "workforce")
    plans = inputs.plans()
    slots = demand.expand_slots(plans, inputs.shift_patterns, inputs.holiday_calendar)
    cand = workforce.workforce_candidates(slots, capacity.worker_capacity(inputs.staff_roster, plans))
    workforce.minimum_workforce(cand).write.mode("overwrite").parquet(f"{out_dir}/selection")
    selected = spark.read.parquet(f"{out_dir}/selection")
    workforce.workforce_summary(cand, selected).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def run_roster_repair(spark: SparkSession, inputs: Inputs, out_dir: str) -> DataFrame:
    """Correct every published roster; store it, the dropped rows and the seats still open."""
    plans = inputs.plans()
    demand.expand_slots(plans, inputs.shift_patterns, inputs.holiday_calendar).write.parquet(f"{out_dir}/slots")
    slots = spark.read.parquet(f"{out_dir}/slots")
    tables = repair.repaired_roster(
        published_roster(inputs.roster_assignments), plans, slots, capacity.worker_capacity(inputs.staff_roster, plans),
        inputs.shift_patterns, inputs.staff_roster)
    for name, table in zip(("corrected_roster", "dropped_rows", "open_seats"), tables, strict=True):
        table.write.parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/corrected_roster")


def roster_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the sound rows of every published roster, drop the others and fill open seats with free staff."""
    return run_roster_repair(spark, Inputs.read(spark, data_dir), run_dir(spark, "roster-repair-job"))


def run_lean_roster(spark: SparkSession, inputs: Inputs, out_dir: str) -> DataFrame:
    """Roster every plan with as few floaters as possible beyond its minimum workforce.

    Stores the final workforce, the roster in the published layout and one status row per plan.
    """
    plans = inputs.plans()
    cap = capacity.worker_capacity(inputs.staff_roster, plans)
    demand.expand_slots(plans, inputs.shift_patterns, inputs.holiday_calendar).write.parquet(f"{out_dir}/slots")
    slots = spark.read.parquet(f"{out_dir}/slots")
    candidates = workforce.workforce_candidates(slots, cap)
    calls = lean.call_order(candidates, workforce.minimum_workforce(candidates))
    status, seats, staff = lean.lean_roster(plans, slots, cap, inputs.shift_patterns, inputs.staff_roster, calls)
    for name, table in (("status", status), ("seats", seats), ("workforce", staff)):
        table.write.parquet(f"{out_dir}/{name}")
    status, seats = (spark.read.parquet(f"{out_dir}/{name}") for name in ("status", "seats"))
    published_layout(seats, slots, cap).write.parquet(f"{out_dir}/roster")
    return (status.join(seats, "plan_id", "left")
            .select("plan_id", "status", "n_added", "template_seq", "code_seq", "day", "worker_seq"))


def lean_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster every plan with its minimum workforce, calling in further floaters only where needed."""
    return run_lean_roster(spark, Inputs.read(spark, data_dir), run_dir(spark, "lean-roster-job"))


def run_fullest_roster(spark: SparkSession, inputs: Inputs, out_dir: str) -> DataFrame:
    """Fill as many seats of every plan as its staff can, with as little overtime as possible.

    Stores the roster in the published layout, the overtime granted to each worker and the
    seats still open. ``problems`` names plans whose search failed; their seats stay open.
    """
    plans = inputs.plans()
    for name, table in (("slots", demand.expand_slots(plans, inputs.shift_patterns, inputs.holiday_calendar)),
                        ("capacity", capacity.worker_capacity(inputs.staff_roster, plans))):
        table.write.parquet(f"{out_dir}/{name}")
    slots, cap = (spark.read.parquet(f"{out_dir}/{name}") for name in ("slots", "capacity"))
    asg.plan_status(plans, slots, cap, inputs.shift_patterns, inputs.staff_roster).write.parquet(f"{out_dir}/status")
    seats = fullest.fullest_roster(spark.read.parquet(f"{out_dir}/status"), slots, cap)
    fullest.filled_seats(seats, cap).write.parquet(f"{out_dir}/seats")
    filled = spark.read.parquet(f"{out_dir}/seats")
    slot = ["plan_id", "template_seq", "code_seq", "day", "store"]
    for name, table in (
            ("roster", published_layout(filled, slots, cap)),
            ("overtime", filled.where("overtime > 0").select("plan_id", "worker_seq", "overtime").distinct()),
            ("open_seats", seats.where("worker_seq IS NULL").groupBy(*slot).agg(F.count("*").alias("n_open"))),
            ("problems", seats.where("problem IS NOT NULL").groupBy("plan_id").agg(F.min("problem").alias("problem")))):
        table.write.parquet(f"{out_dir}/{name}")
    return filled


def fullest_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster every month as fully as its staff allow, using overtime only where contracted hours fall short."""
    return run_fullest_roster(spark, Inputs.read(spark, data_dir), run_dir(spark, "fullest-roster-job"))


# --- the monthly run ------------------------------------------------------------------------

def run_month(spark: SparkSession, data_dir: str, out_dir: str,
              plans_per_batch: int | None = None) -> DataFrame:
    """The whole monthly run for every plan: inputs to slots, capacity, assignment
    and reports, with one status row per plan.

    Stage tables are written once and read back, so later steps start from stored
    data rather than recomputing the lineage. Assignment is resumable (see
    :func:`run_assignment`). Reports cover the roster this run produced.
    """
    return run_month_inputs(spark, Inputs.read(spark, data_dir), out_dir, plans_per_batch)


def run_month_inputs(spark: SparkSession, inputs: Inputs, out_dir: str,
                     plans_per_batch: int | None = None) -> DataFrame:
    """As :func:`run_month`, from input tables that are already at hand."""
    plans = inputs.plans()

    def stage(name: str, table: DataFrame) -> DataFrame:
        return spark.read.parquet(stored_once(spark, f"{out_dir}/stage/{name}", table.write.parquet))

    slots = stage("slots", demand.expand_slots(plans, inputs.shift_patterns, inputs.holiday_calendar))
    cap = stage("worker_capacity", capacity.worker_capacity(inputs.staff_roster, plans))
    status = run_assignment(spark, plans, slots, cap, inputs.shift_patterns, inputs.staff_roster,
                            f"{out_dir}/assignment", plans_per_batch)
    own = read_assignments(spark, f"{out_dir}/assignment")
    for name, report in (("worker_report", reporting.worker_report(own, cap, plans)),
                         ("store_report", reporting.store_report(own, cap))):
        stored_once(spark, f"{out_dir}/reports/{name}", partial(write_table, report))
    per_plan = demand.plan_required_hours(slots)
    workers = cap.groupBy("plan_id").agg(F.count("*").alias("n_workers"))
    return (plans.select("plan_id").join(status, "plan_id", "left")
            .join(per_plan, "plan_id", "left").join(workers, "plan_id", "left")
            .select("plan_id", "status",
                    F.coalesce("n_slots", F.lit(0)).cast("long").alias("n_slots"),
                    F.coalesce("n_seats", F.lit(0)).cast("long").alias("n_seats"),
                    F.coalesce("required_hours", F.lit(0.0)).cast("double").alias("required_hours"),
                    F.coalesce("n_workers", F.lit(0)).cast("long").alias("n_workers"),
                    F.coalesce("n_seat_rows", F.lit(0)).cast("long").alias("n_assigned")))


def monthly_plan_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly run of every plan under ``data_dir``, into a new output folder."""
    return run_month(spark, data_dir, run_dir(spark, "monthly-run"))

