"""Jobs that write tables: usage landing, staging appends, the event fact layouts,
keyed inserts and upserts of the activity table, and the event rollup refresh
and backfill.

Each job writes into a fresh folder under the shared checkpoint folder
(``spark.checkpoint.dir``) and returns what it reads back, so a run can be
inspected like any other query.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date, as_utc_instant
from churnwise.operators import activity as A
from churnwise.operators import payloads, projections, rollups, snapshots
from churnwise.plans.activity import LOADED_AT
from churnwise.schemas import (ACTIVITY_KEY, ACTIVITY_SCHEMA, FACT_COLUMNS, ROLLUP_SCHEMA, USAGE_COLUMNS,
                               USAGE_SCHEMA)
from churnwise.session import scratch_path
from churnwise.sinks import catalog, files, keyed
from churnwise.sources import files as landed_files
from churnwise.sources import tables

log = logging.getLogger(__name__)


def land_usage_json(spark: SparkSession, root: str, reland_day=dt.date(2025, 3, 20)) -> DataFrame:
    """Land the records of the raw API responses per request day, then land
    ``reland_day`` again with no records; return the landed dataset."""
    records = payloads.usage_records(tables.usage_responses(spark, root)).drop("shard", "page")
    days = [r[0] for r in records.select("ds").distinct().collect()]
    target = scratch_path(spark, "landing")
    files.land_usage_json(records, target, days)
    files.land_usage_json(records.limit(0), target, [reland_day])
    return landed_files.read_usage_landing(spark, target).select("ds", "company_id", "date", "active_users",
                                                                 "events")


def append_usage_staging(spark: SparkSession, root: str, split=dt.date(2025, 1, 31)) -> DataFrame:
    """Append usage in two batches split at ``split``, then the first batch again, as a
    rerun would; return the staging table (repeats kept)."""
    usage = tables.usage_daily(spark, root).select(*USAGE_COLUMNS)
    first = usage.where(F.col("ds") <= F.lit(as_date(split)))
    second = usage.where(F.col("ds") > F.lit(as_date(split)))
    target = scratch_path(spark, "staging")
    for batch in (first, second, first):
        files.append_staging(batch, target, "ds")
    return spark.read.schema(USAGE_SCHEMA).parquet(target).select(*USAGE_COLUMNS)


def events_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the event facts with one folder per date and read them back."""
    facts = tables.fact_events(spark, root)
    target = scratch_path(spark, "events-by-date")
    files.write_partitioned(facts, target, "date")
    return spark.read.schema(facts.schema).parquet(target).select(*FACT_COLUMNS)


def events_clustered_write(spark: SparkSession, root: str, buckets: int = 256) -> DataFrame:
    """Write the event facts bucketed by company_id, sorted by company_id and date, and
    read the table back."""
    facts = tables.fact_events(spark, root)
    target = scratch_path(spark, "events-bucketed")
    name = "events_bucketed_" + target.rsplit("-", 1)[-1]
    files.write_clustered(facts, name, target, buckets)
    return spark.table(name).select(*FACT_COLUMNS)


def events_two_way_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the event facts for lookups by company and by date, and read the table back."""
    facts = tables.fact_events(spark, root)
    target = scratch_path(spark, "events-two-way")
    files.write_two_way(facts, target)
    return spark.read.schema(facts.schema).parquet(target).select(*FACT_COLUMNS)


def insert_activity(spark: SparkSession, root: str, loaded_at=LOADED_AT) -> DataFrame:
    """Try to insert the calendar activity table into an empty keyed target; a batch
    with NULL or repeated keys is refused whole.  Return the target afterwards."""
    batch = A.activity_calendar(tables.usage_daily(spark, root), tables.crm_daily(spark, root),
                                "latest", loaded_at)
    target = scratch_path(spark, "activity")
    try:
        keyed.insert_rows(batch, target, ACTIVITY_KEY, "activity_date", ACTIVITY_SCHEMA)
    except keyed.KeyViolationError as refused:
        log.warning("insert refused: %s", refused)
    return keyed.read_keyed(spark, target, ACTIVITY_SCHEMA)


def staged_usage(usage: DataFrame, through=None) -> DataFrame:
    """Usage staging reduced to one row per company-day, optionally only landings up to ``through``."""
    if through is not None:
        usage = usage.where(F.col("ds") <= F.lit(as_date(through)))
    return snapshots.usage_latest_per_day(usage)


def upsert_activity(spark: SparkSession, root: str, before=dt.date(2025, 2, 28),
                    batch_from=dt.date(2025, 2, 20),
                    earlier_loaded_at=dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc),
                    loaded_at=LOADED_AT) -> DataFrame:
    """Build the target from the landings up to ``before``, merge a recomputed batch of
    the dates from ``batch_from`` twice, and return the target."""
    usage, crm = tables.usage_daily(spark, root), tables.crm_daily(spark, root)
    target = scratch_path(spark, "activity")
    initial = A.activity_calendar(staged_usage(usage, before), crm, "latest", earlier_loaded_at)
    keyed.upsert_rows(initial, target, ACTIVITY_KEY, "activity_date", ACTIVITY_SCHEMA)
    batch = (A.activity_calendar(staged_usage(usage), crm, "latest", loaded_at)
             .where(F.col("activity_date") >= F.lit(as_date(batch_from))))
    for _ in range(2):
        keyed.upsert_rows(batch, target, ACTIVITY_KEY, "activity_date", ACTIVITY_SCHEMA)
    return keyed.read_keyed(spark, target, ACTIVITY_SCHEMA)


def refresh_events_daily(facts: DataFrame, target: str, start, end) -> None:
    """Recompute the de-duplicated company-day rollup for dates ``start`` to ``end`` and
    replace those dates in the rollup table; other dates are not touched."""
    start, end = as_date(start), as_date(end)
    totals = rollups.distinct_event_totals(projections.filter_run_date(facts, start, end))
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    keyed.replace_dates(totals, target, "date", days, ROLLUP_SCHEMA)


def events_daily_refresh(spark: SparkSession, root: str, start=dt.date(2025, 2, 20),
                         end=dt.date(2025, 3, 31),
                         cutoff=dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Build the rollup from rows ingested before ``cutoff``, refresh ``start`` to ``end``
    twice, and return the rollup table."""
    facts = tables.fact_events(spark, root)
    target = scratch_path(spark, "events-daily")
    before = facts.where(F.col("ingested_at") < F.lit(as_utc_instant(cutoff)))
    backfill_events_daily(before, target)
    for _ in range(2):
        refresh_events_daily(facts, target, start, end)
    return keyed.read_keyed(spark, target, ROLLUP_SCHEMA)


def backfill_events_daily(facts: DataFrame, target: str) -> None:
    """Rebuild the whole rollup table by date from the full event history; every
    earlier date is replaced."""
    totals = rollups.distinct_event_totals(facts).select(*ROLLUP_SCHEMA.fieldNames())
    (totals.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("date").parquet(target))


def events_daily_backfill(spark: SparkSession, root: str,
                          cutoff=dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Start from a partial rollup (rows ingested before ``cutoff``), rebuild it from the
    whole history, and return the rollup table."""
    facts = tables.fact_events(spark, root)
    target = scratch_path(spark, "events-daily")
    backfill_events_daily(facts.where(F.col("ingested_at") < F.lit(as_utc_instant(cutoff))), target)
    backfill_events_daily(facts, target)
    return keyed.read_keyed(spark, target, ROLLUP_SCHEMA)


def rebuild_activity_months(usage: DataFrame, crm: DataFrame, target: str, first=None, last=None,
                            loaded_at=None) -> None:
    """Rebuild the activity table one month at a time, from the month of ``first`` to that of ``last``.

    ``usage`` holds one row per company-day; without ``first`` and ``last`` its earliest and
    latest date count.  Each month reads its own usage and that of the six days before it,
    and replaces all that the table held for the month.  Other months stay as they are, so
    a stopped rebuild can go on from any month.
    """
    if first is None or last is None:
        earliest, latest = usage.agg(F.min("date"), F.max("date")).first()
        first, last = first or earliest, last or latest
        if first is None or last is None:
            return
    month, last = as_date(first).replace(day=1), as_date(last)
    while month <= last:
        following = (month + dt.timedelta(days=31)).replace(day=1)
        days = [month + dt.timedelta(days=i) for i in range((following - month).days)]
        keyed.replace_dates(A.activity_for_dates(usage, crm, days[0], days[-1], loaded_at), target,
                            "activity_date", days, ACTIVITY_SCHEMA)
        month = following


def activity_table_backfill_by_month(spark: SparkSession, root: str, first_month=None, last_month=None,
                                     loaded_at=LOADED_AT) -> DataFrame:
    """Stage stored usage and the records of the raw API responses by date, rebuild the
    activity table month by month, and return it."""
    records = payloads.usage_records(tables.usage_responses(spark, root)).select(*USAGE_COLUMNS)
    usage = tables.usage_daily(spark, root).select(*USAGE_COLUMNS).unionByName(records)
    staging, target = scratch_path(spark, "usage-by-date"), scratch_path(spark, "activity")
    files.write_partitioned(snapshots.usage_latest_per_day(usage), staging, "date")
    rebuild_activity_months(spark.read.schema(USAGE_SCHEMA).parquet(staging), tables.crm_daily(spark, root), target,
                            first_month, last_month, loaded_at)
    return keyed.read_keyed(spark, target, ACTIVITY_SCHEMA)


def catalog_tables(spark: SparkSession, root: str, loaded_at=LOADED_AT) -> DataFrame:
    """Create a new catalog database with the staging and activity tables, fill them, and
    return a profile of every column as read back by table name."""
    crm, usage = tables.crm_daily(spark, root), tables.usage_daily(spark, root)
    location = scratch_path(spark, "catalog")
    database = "churnwise_" + location.rsplit("-", 1)[-1]
    catalog.create_tables(spark, database, location)
    activity = A.activity_calendar(staged_usage(usage), crm, "latest", loaded_at)
    catalog.append_to_table(crm, database, catalog.CRM_TABLE)
    catalog.append_to_table(usage.drop("ds"), database, catalog.USAGE_TABLE)
    catalog.append_to_table(activity, database, catalog.ACTIVITY_TABLE)
    return catalog.profile_tables(spark, database, list(catalog.TABLES))
