"""The daily activity job end to end, its ingestion branch and the day-by-day backfill.

A run for request days ``start`` to ``end``:

1. loads the CRM snapshot files into CRM staging (one partition per load day);
2. refuses the run, before writing anything, when a counted API body is not
   JSON or holds a ``usage`` that is null or not an array;
3. lands the normalized records of each request day under that day, replacing
   an earlier landing, and checks that every requested day landed records;
4. quarantines rows without a company or date, stored ones too, and stages the
   stored usage plus everything landed, one row per company-day (the latest
   landing wins);
5. upserts the calendar activity rows of the run's dates into the target:
   the requested days and the six days after each landed record's date.

Every step writes with replace-by-partition semantics, so rerunning the same
days leaves every table as it was.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date
from churnwise.operators import activity as A
from churnwise.operators import payloads, quality, snapshots
from churnwise.schemas import ACTIVITY_KEY, ACTIVITY_SCHEMA, CRM_COLUMNS, USAGE_COLUMNS
from churnwise.sinks import files, keyed
from churnwise.sources import files as landed_files
from churnwise.sources import usage_api

log = logging.getLogger(__name__)

# CRM snapshots are loaded once a week.
CRM_LOAD_EVERY_DAYS = 7


class RunFailed(RuntimeError):
    """A daily run stopped; ``day`` is the first request day that failed, if known."""

    def __init__(self, message: str, day: dt.date | None = None):
        super().__init__(message)
        self.day = day


@dataclasses.dataclass(frozen=True)
class RunFolders:
    """Where a daily run reads and writes.  All are folder paths any executor can reach."""

    crm_files: str
    crm_staging: str
    landing: str
    quarantine: str
    target: str


def day_list(start, end) -> list[dt.date]:
    start, end = as_date(start), as_date(end)
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)] if start <= end else []


def load_crm(spark: SparkSession, folders: RunFolders, start=None, end=None,
             every_days: int = CRM_LOAD_EVERY_DAYS) -> DataFrame:
    """Copy the CRM files dated ``start`` to ``end`` into CRM staging, replacing those load days.

    When both ends are given, every expected load day (each ``every_days``
    from ``start``) without rows is reported as a warning.  Returns CRM staging.
    """
    rows = landed_files.read_crm_csv(spark, folders.crm_files, start, end).select(*CRM_COLUMNS)
    files.overwrite_partitions(rows, folders.crm_staging, "load_date")
    staging = spark.read.parquet(folders.crm_staging).select(*CRM_COLUMNS)
    if start is not None and end is not None:
        report = quality.check_non_empty(spark, staging, "load_date", start, end, every_days)
        empty = [r["load_date"] for r in report.where(~F.col("passed")).collect()]
        if empty:
            log.warning("CRM load days without rows: %s", ", ".join(d.isoformat() for d in empty))
    return staging


def check_bodies(bodies: DataFrame, days: list[dt.date]) -> DataFrame:
    """The bodies of request ``days``; raise :class:`RunFailed` naming the first unreadable one
    (not JSON, or a ``usage`` that is null or not an array).  Only that one row reaches the driver."""
    in_range = bodies.where(F.col("ds").isin(days))
    bad = (payloads.bad_bodies(in_range).select("shard", "ds", "page")
           .orderBy("ds", "shard", "page").limit(1).collect())
    if bad:
        first = bad[0]
        raise RunFailed(f"unreadable usage body: shard {first['shard']} day {first['ds']} page {first['page']}",
                        first["ds"])
    return in_range


def ingest_usage(spark: SparkSession, bodies: DataFrame, landing: str, start, end) -> DataFrame:
    """Land the records of the API bodies of request days ``start`` to ``end``.

    ``bodies`` holds one counted body per (shard, ds, page).  Raises
    :class:`RunFailed` before landing anything when a body is unreadable, and
    after landing when a requested day landed no record.  Returns the landed
    rows of the requested days.
    """
    days = day_list(start, end)
    in_range = check_bodies(bodies, days)
    records = payloads.records_from_bodies(in_range).drop("shard", "page")
    files.land_usage_json(records, landing, days)
    landed = landed_files.read_usage_landing(spark, landing).where(F.col("ds").isin(days))
    empty = quality.check_non_empty(spark, landed, "ds", days[0], days[-1]).where(~F.col("passed"))
    missing = [r["ds"] for r in empty.collect()]
    if missing:
        raise RunFailed(f"no usage records landed for {missing}", missing[0])
    return landed


def fetch_and_ingest(spark: SparkSession, transport, shards: list[str], start, end, token: str | None,
                     raw_root: str, landing: str) -> DataFrame:
    """The ingestion branch: fetch request days ``start`` to ``end`` from every shard, keep
    the raw pages under ``raw_root`` (one folder per request day, replaced on a
    rerun), then land their records as :func:`ingest_usage` does.

    The raw pages are written once and read back, so the API is called once
    per page however many times the landing steps read them.
    """
    days = day_list(start, end)
    pages = usage_api.fetch_usage(spark, transport, shards, start, end, token)
    files.overwrite_partitions(pages, raw_root, "ds", "parquet", days)
    raw = spark.read.schema(usage_api.PAGE_SCHEMA).parquet(raw_root).where(F.col("ds").isin(days))
    return ingest_usage(spark, raw, landing, start, end)


def staged_usage(spark: SparkSession, stored_usage: DataFrame, landing: str) -> DataFrame:
    """Stored usage plus every landed day, as one row per company-day (latest landing wins)."""
    landed = landed_files.read_usage_landing(spark, landing)
    return stored_usage.select(*USAGE_COLUMNS).unionByName(landed.select(*USAGE_COLUMNS))


def run_daily(spark: SparkSession, folders: RunFolders, bodies: DataFrame, stored_usage: DataFrame,
              start, end=None, loaded_at=None, crm_start=None, crm_end=None, crm: DataFrame | None = None) -> list[dt.date]:
    """Run the daily job for request days ``start`` to ``end`` (default ``start``).

    CRM files dated ``crm_start`` to ``crm_end`` are loaded first, unless ``crm`` gives
    the CRM staging rows of an earlier load.  Returns the activity dates it rewrote.
    Raises :class:`RunFailed` when the run stops; nothing is written when a body is unreadable.
    """
    start = as_date(start)
    end = as_date(end) if end is not None else start
    days = day_list(start, end)
    check_bodies(bodies, days)
    if crm is None:
        crm = load_crm(spark, folders, crm_start, crm_end)
    landed = ingest_usage(spark, bodies, folders.landing, start, end)

    usage = staged_usage(spark, stored_usage, folders.landing)
    rejected = quality.quarantine_usage(usage)
    files.overwrite_partitions(rejected, folders.quarantine, "ds", "parquet", days)
    staging = snapshots.usage_latest_per_day(usage)

    record_days = [r[0] for r in landed.where(F.col("date").isNotNull()).select("date").distinct().collect()]
    touched = sorted(set(days) | {d + dt.timedelta(days=k) for d in record_days for k in range(7)})
    lookback = touched[0] - dt.timedelta(days=6)
    scoped = staging.where(F.col("date").between(F.lit(lookback), F.lit(touched[-1])))
    rows = (A.activity_calendar(scoped, crm, "latest", loaded_at)
            .where(F.col("activity_date").isin(touched)))
    keyed.upsert_rows(rows, folders.target, ACTIVITY_KEY, "activity_date", ACTIVITY_SCHEMA)
    return touched


def backfill(spark: SparkSession, folders: RunFolders, bodies: DataFrame, stored_usage: DataFrame,
             start, end, loaded_at=None) -> dt.date | None:
    """Run the daily job for each request day from ``start`` to ``end`` in order.

    Stops at the first failing day and returns it (``None`` when every day
    succeeded); the writes of the earlier days stay.  The CRM files are loaded once,
    by the first day.
    """
    crm = None
    for day in day_list(start, end):
        try:
            run_daily(spark, folders, bodies, stored_usage, day, day, loaded_at, crm=crm)
            if crm is None:
                crm = spark.read.parquet(folders.crm_staging).select(*CRM_COLUMNS)
        except RunFailed as failed:
            log.warning("backfill stopped at %s: %s", day, failed)
            return day
    return None
