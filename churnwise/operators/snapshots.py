"""Reductions to one row per key: latest CRM snapshot, per-load CRM rows, latest usage landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import latest_per_key


def company_latest_snapshot(crm: DataFrame) -> DataFrame:
    """Each company's latest CRM row: the greatest (load_date, last_contact_at, name,
    country, industry_tag), NULL lowest.  Ids compare exactly; NULL ids are dropped.

    The company dimension: one row per company, built with a partial
    aggregation, so it is cheap even when one company dominates the input.
    """
    best = latest_per_key(crm.where(F.col("company_id").isNotNull()), ["company_id"],
                          ["load_date", "last_contact_at", "name", "country", "industry_tag"])
    return best.select("company_id", F.col("name").alias("company_name"), "country",
                       "industry_tag", "last_contact_at", "load_date")


def crm_snapshot_dedup(crm: DataFrame) -> DataFrame:
    """One row per (company_id, load_date): the greatest (last_contact_at, name, country,
    industry_tag), NULL lowest.  Rows with a NULL id are left out."""
    best = latest_per_key(crm.where(F.col("company_id").isNotNull()), ["company_id", "load_date"],
                          ["last_contact_at", "name", "country", "industry_tag"])
    return best.select("company_id", "name", "country", "industry_tag", "last_contact_at", "load_date")


def usage_latest_per_day(usage: DataFrame) -> DataFrame:
    """One usage row per (company_id, date): the latest landing ``ds`` wins, ties to the
    greater active_users, then events (NULL lowest).  Rows with a NULL id or date are dropped."""
    keyed = usage.where(F.col("company_id").isNotNull() & F.col("date").isNotNull())
    best = latest_per_key(keyed, ["company_id", "date"], ["ds", "active_users", "events"])
    return best.select("company_id", "date", "active_users", "events", "ds")


def usage_late_corrections(usage: DataFrame) -> DataFrame:
    """Company-days whose counts a later landing changed.

    Each landing ``ds`` of a company-day is first reduced to its own winning
    row (greater active_users, then events, NULL lowest); then every landing
    after the first whose counts differ from the landing before it gives one
    row: company_id, date, prev_ds, ds, prev_active_users, active_users,
    prev_events, events.  Rows with a NULL id or date are left out.  The
    window holds one row per landing of one company-day.
    """
    keyed = usage.where(F.col("company_id").isNotNull() & F.col("date").isNotNull())
    landings = latest_per_key(keyed, ["company_id", "date", "ds"], ["active_users", "events"])
    order = Window.partitionBy("company_id", "date").orderBy("ds")
    paired = landings.select("company_id", "date", F.lag("ds").over(order).alias("prev_ds"), "ds",
                             F.lag("active_users").over(order).alias("prev_active_users"), "active_users",
                             F.lag("events").over(order).alias("prev_events"), "events")
    same = (F.col("active_users").eqNullSafe(F.col("prev_active_users"))
            & F.col("events").eqNullSafe(F.col("prev_events")))
    return paired.where(F.col("prev_ds").isNotNull() & ~same)


def company_history(crm: DataFrame) -> DataFrame:
    """One row per period in which a company's name, country and industry stayed the same.

    Periods follow the CRM loads in order; a load without the company ends none.
    ``valid_to`` is the start of the next period, NULL for the last one, and ``loads``
    the number of loads in the period.
    """
    in_order = Window.partitionBy("company_id").orderBy("load_date")
    attributes = ["name", "country", "industry_tag"]
    loads = crm_snapshot_dedup(crm).select(
        "company_id", *attributes, "load_date", F.row_number().over(in_order).alias("_load"),
        F.count("*").over(Window.partitionBy("company_id")).alias("_loads"),
        F.lag(F.struct(*attributes)).over(in_order).alias("_before"))
    same = F.col("_before").isNotNull()
    for name in attributes:
        same &= F.col(name).eqNullSafe(F.col(f"_before.{name}"))
    return loads.where(~same).select(
        "company_id", F.col("name").alias("company_name"), "country", "industry_tag",
        F.col("load_date").alias("valid_from"), F.lead("load_date").over(in_order).alias("valid_to"),
        (F.coalesce(F.lead("_load").over(in_order), F.col("_loads") + 1) - F.col("_load")).alias("loads"))
