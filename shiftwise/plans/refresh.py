"""Incremental refresh of stored worker and store reports.

Each run receives roster rows, keeps those whose ``assignment_id`` it has not
stored yet, and recomputes the reports only for the plans those rows belong to.
State lives under one folder:

* ``rows/run=<id>/month=<month>`` -- the rows each run stored, by the month of their plan;
* ``worker_report/run=<id>``, ``store_report/run=<id>`` -- the refreshed plans' reports;
* ``commits`` -- (run, plan) pairs, written last.

Run ids sort in run order. The current report of a plan is the one from the
latest committed run that refreshed it. A run that stops before its commit
leaves files that no reader trusts, and its rows are taken again next time.
A run reads only the months that get rows, so it stays as cheap when years pile up.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.operators import reporting
from shiftwise.plans.jobs import stored_months, unseen_rows, with_month
from shiftwise.plans.stores import commit, committed, table_exists
from shiftwise.sources.tables import SCHEMAS


def _run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _all_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows of all runs; the schema is given, as a run without new rows leaves no file to take it from."""
    schema = T.StructType([*SCHEMAS["roster_assignments"], T.StructField("run", T.StringType()),
                           T.StructField("month", T.StringType())])
    return spark.read.schema(schema).parquet(f"{state_dir}/rows")


def stored_rows(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Roster rows stored by committed runs, or None before the first run."""
    if not table_exists(spark, f"{state_dir}/rows"):
        return None
    commits = committed(spark, f"{state_dir}/commits").withColumnRenamed("unit", "run")
    return _all_rows(spark, state_dir).join(commits, ["run", "plan_id"], "left_semi")


def refresh_reports(spark: SparkSession, new_rows: DataFrame, capacity: DataFrame, plans: DataFrame,
                    state_dir: str) -> int:
    """Store unseen roster rows and rewrite the reports of the plans they touch.

    Returns the number of plans refreshed (0 when every row was seen before).
    """
    seen = stored_rows(spark, state_dir)
    if seen is not None:
        seen = seen.where(stored_months(new_rows, plans))
    incoming = with_month(unseen_rows(new_rows, seen), plans)
    run = _run_id()
    (incoming.withColumn("run", F.lit(run)).write.partitionBy("run", "month").mode("append")
     .parquet(f"{state_dir}/rows"))
    fresh = _all_rows(spark, state_dir).where(F.col("run") == run).drop("run", "month")
    touched = fresh.select("plan_id").distinct()
    n_touched = touched.count()
    if n_touched == 0:
        return 0
    rows = fresh if seen is None else fresh.unionByName(seen.drop("run", "month").join(touched, "plan_id", "left_semi"))
    cap = capacity.join(touched, "plan_id", "left_semi")
    (reporting.worker_report(rows, cap, plans).withColumn("run", F.lit(run))
     .write.partitionBy("run").mode("append").parquet(f"{state_dir}/worker_report"))
    (reporting.store_report(rows, cap).withColumn("run", F.lit(run))
     .write.partitionBy("run").mode("append").parquet(f"{state_dir}/store_report"))
    commit(spark, f"{state_dir}/commits", run, touched)
    return n_touched


def current_report(spark: SparkSession, state_dir: str, kind: str = "worker_report") -> DataFrame:
    """The stored report: for each plan, the rows of the latest committed run that refreshed it."""
    commits = committed(spark, f"{state_dir}/commits")
    latest = commits.groupBy("plan_id").agg(F.max("unit").alias("run"))
    return spark.read.parquet(f"{state_dir}/{kind}").join(latest, ["run", "plan_id"], "left_semi").drop("run")
