"""Flattening of nested plan settings into plan rows and store-policy rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.sources.tables import distinct_plans


def plan_config(plan_settings: DataFrame) -> DataFrame:
    """One row per plan and ``stores_data`` element, in list order.

    ``store_pos`` numbers the elements from 0. A plan whose ``stores_data`` is
    null or empty keeps one row with null store columns. Maintenance days stay
    exactly as listed (repeats and days past the month's end included).
    """
    plans = distinct_plans(plan_settings)
    return (plans.select(
                "plan_id", "month_start", "country", "weekly_hours", "days_in_month",
                F.posexplode_outer("stores_data").alias("store_pos", "policy"))
            .select(
                "plan_id", F.col("store_pos").cast("int").alias("store_pos"), "month_start", "country",
                "weekly_hours", F.col("days_in_month").cast("int").alias("days_in_month"),
                F.col("policy.store").alias("store"),
                F.col("policy.holidays_available").alias("holidays_available"),
                F.col("policy.maintenance_days").alias("maintenance_days")))


def store_policies(plans: DataFrame) -> DataFrame:
    """The policy of each configured (plan, store): the first element with that name.

    ``plans`` is the output of :func:`distinct_plans`.
    """
    elements = (plans.select("plan_id", F.posexplode("stores_data").alias("store_pos", "policy"))
                .where(F.col("policy.store").isNotNull()))
    first = F.min_by(F.struct(F.col("policy.holidays_available").alias("holidays_available"),
                              F.col("policy.maintenance_days").alias("maintenance_days")),
                     F.col("store_pos"))
    return (elements.groupBy("plan_id", F.col("policy.store").alias("store"))
            .agg(first.alias("p"))
            .select("plan_id", "store", "p.holidays_available", "p.maintenance_days"))
