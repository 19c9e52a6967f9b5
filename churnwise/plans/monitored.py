"""Daily runs that hold back a request day whose load fails a check.

A day's load is what the usage source delivered for it.  Whether a day fails depends
on the loads alone, so all days of a range are judged together, and only the loads of
days without a failed check enter staging and the activity table.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date
from churnwise.operators import activity as A
from churnwise.operators import payloads, quality, snapshots
from churnwise.plans.activity import LOADED_AT
from churnwise.plans.quality import HISTORY_END, HISTORY_START
from churnwise.schemas import USAGE_COLUMNS, USAGE_SCHEMA
from churnwise.session import remove_scratch, scratch_path
from churnwise.sinks.files import overwrite_partitions
from churnwise.sinks.keyed import table_exists
from churnwise.sources import tables

log = logging.getLogger(__name__)

RUN_COLUMNS = ["ds", "records", "prev_records", "status", "failed_check", "target_rows"]


@dataclasses.dataclass(frozen=True)
class MonitoredFolders:
    """Where monitored runs write; paths that any executor can reach."""

    staging: str
    quarantine: str
    activity: str
    alerts: str
    runs: str


def judge_days(spark: SparkSession, loads: DataFrame, bodies: DataFrame, start, end, pct: int = 10) -> DataFrame:
    """Per request day: records, prev_records and the first check that its load fails, if any.

    The checks are unreadable_body, no_records and volume_drop, a fall by more than
    ``pct`` percent from the load of the calendar day before, however that day ended.
    """
    unreadable = payloads.bad_bodies(bodies).select("ds", F.lit(True).alias("_unreadable")).distinct()
    failed = (F.when(F.col("_unreadable"), "unreadable_body").when(F.col("rows") == 0, "no_records")
              .when(F.col("flagged"), "volume_drop"))
    return (quality.check_volume_drop(spark, loads, "ds", start, end, pct).join(unreadable, "ds", "left")
            .select("ds", F.col("rows").alias("records"), F.col("prev_rows").alias("prev_records"),
                    failed.alias("failed_check")))


def _rows_after_each_day(history: DataFrame, staging: DataFrame, days: DataFrame, start: dt.date) -> DataFrame:
    """Distinct company-days staged by the end of each day, from the day that first brought each."""
    before = history.select("company_id", "date", F.date_sub(F.lit(start), 1).alias("ds"))
    first = (quality.passing_usage(before.unionByName(staging.select("company_id", "date", "ds")))
             .groupBy("company_id", "date").agg(F.min("ds").alias("ds")))
    new = first.groupBy("ds").agg(F.count("*").alias("_new"))
    # One row per request day, so a single running total over all of them stays small.
    total = F.sum(F.coalesce("_new", F.lit(0))).over(Window.orderBy("ds"))
    return days.join(new, "ds", "full").withColumn("target_rows", total).where(F.col("records").isNotNull())


def _stored_days(spark: SparkSession, folder: str, days: list[dt.date]) -> list[dt.date]:
    """Which of the run's days have rows in a table from an earlier run."""
    if not table_exists(spark, folder):
        return []
    return [r.ds for r in spark.read.schema("ds date").parquet(folder).where(F.col("ds").isin(days)).distinct().collect()]


def run_monitored(spark: SparkSession, usage: DataFrame, bodies: DataFrame, crm: DataFrame,
                  folders: MonitoredFolders, start, end, loaded_at=None, pct: int = 10) -> DataFrame:
    """Run request days ``start`` to ``end`` and return their log, one row per day.

    ``usage`` holds stored usage, of which rows of earlier request days count as staged
    already, and ``bodies`` one counted API body per shard, day and page.  A day that
    fails a check is held back: it gets an alert and leaves no row in staging.  Accepted
    rows without a company or date go to quarantine.  The activity table is rebuilt from
    all staged usage.  Rerunning the same days leaves every table as it was; rerunning a
    corrected day also takes back its alert and what it had in quarantine.
    """
    start, end = as_date(start), as_date(end)
    landed = scratch_path(spark, "monitored-records")
    payloads.records_from_bodies(bodies).select(*USAGE_COLUMNS).write.parquet(landed)
    usage = usage.select(*USAGE_COLUMNS)
    loads = usage.unionByName(spark.read.schema(USAGE_SCHEMA).parquet(landed))

    judged = judge_days(spark, loads, bodies, start, end, pct)
    outcomes = judged.collect()  # one row per request day
    held_back = [r.ds for r in outcomes if r.failed_check]
    for r in sorted(outcomes):
        if r.failed_check:
            log.warning("usage of %s held back: %s", r.ds, r.failed_check)
    days = spark.createDataFrame(outcomes, judged.schema)
    all_days = [r.ds for r in outcomes]

    accepted = loads.where(F.col("ds").between(F.lit(start), F.lit(end)) & ~F.col("ds").isin(held_back))
    overwrite_partitions(quality.passing_usage(accepted), folders.staging, "ds", "parquet",
                         _stored_days(spark, folders.staging, all_days))
    overwrite_partitions(quality.quarantine_usage(accepted), folders.quarantine, "ds", "parquet",
                         _stored_days(spark, folders.quarantine, all_days))
    remove_scratch(spark, landed)

    history = usage.where(F.col("ds") < F.lit(start))
    staging = spark.read.schema(USAGE_SCHEMA).parquet(folders.staging).select(*USAGE_COLUMNS)
    staged = snapshots.usage_latest_per_day(history.unionByName(staging))
    (A.activity_calendar(staged, crm, "latest", loaded_at).hint("rebalance", "activity_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("activity_date")
     .parquet(folders.activity))

    ended = _rows_after_each_day(history, staging.where(F.col("ds").isin(all_days)), days, start).withColumn(
        "status", F.when(F.col("failed_check").isNull(), "success").otherwise("failed")).select(*RUN_COLUMNS)
    overwrite_partitions(ended, folders.runs, "ds")
    runs = spark.read.schema(ended.schema).parquet(folders.runs).select(*RUN_COLUMNS).where(
        F.col("ds").between(F.lit(start), F.lit(end)))
    overwrite_partitions(runs.where("status = 'failed'").select("ds", "failed_check", "records", "prev_records"),
                         folders.alerts, "ds", "parquet", _stored_days(spark, folders.alerts, all_days))
    return runs


def monitored_daily_runs(spark: SparkSession, root: str, start=HISTORY_START, end=HISTORY_END,
                         loaded_at=LOADED_AT) -> DataFrame:
    """Run every request day of the stored history with checks and return how each ended."""
    folders = MonitoredFolders(*(scratch_path(spark, f"monitored-{f.name}")
                                 for f in dataclasses.fields(MonitoredFolders)))
    bodies = payloads.counted_responses(tables.usage_responses(spark, root))
    return run_monitored(spark, tables.usage_daily(spark, root), bodies, tables.crm_daily(spark, root), folders,
                         start, end, loaded_at)
