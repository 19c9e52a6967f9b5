"""Data-quality jobs over the stored tables: load checks, key checks, volume drops,
missing days, source reconciliation, event spikes, payload schema findings,
quarantine and the per-day alert summary."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date
from churnwise.operators import matching, payloads, quality, rollups
from churnwise.operators.snapshots import company_latest_snapshot
from churnwise.schemas import USAGE_COLUMNS
from churnwise.session import scratch_path
from churnwise.sinks.files import overwrite_partitions
from churnwise.sources import tables

log = logging.getLogger(__name__)

HISTORY_START = dt.date(2024, 10, 1)
STAGED_END = dt.date(2025, 3, 17)
HISTORY_END = dt.date(2025, 3, 31)


def usage_load_check(spark: SparkSession, root: str, start=HISTORY_START, end=STAGED_END) -> DataFrame:
    """Per request day: rows landed in usage staging and whether there were any."""
    return quality.check_non_empty(spark, tables.usage_daily(spark, root), "ds", start, end)


def crm_load_check(spark: SparkSession, root: str, start=HISTORY_START, end=HISTORY_END,
                   every: int = 7) -> DataFrame:
    """Per expected weekly CRM load: its row count and whether there were any."""
    return quality.check_non_empty(spark, tables.crm_daily(spark, root), "load_date", start, end, every)


def activity_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL (company_id, activity_date) in a batch built straight from staging."""
    batch = tables.usage_daily(spark, root).select("company_id", F.col("date").alias("activity_date"))
    return quality.check_primary_key(batch, ["company_id", "activity_date"])


def event_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL (company_id, date, event_id) in the event facts."""
    return quality.check_primary_key(tables.fact_events(spark, root), ["company_id", "date", "event_id"])


def crm_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL (company_id, load_date) in the CRM snapshots."""
    return quality.check_primary_key(tables.crm_daily(spark, root), ["company_id", "load_date"])


def usage_volume_drop(spark: SparkSession, root: str, start=HISTORY_START, end=STAGED_END,
                      pct: int = 10) -> DataFrame:
    """Days whose landed usage row count fell by more than ``pct`` percent from the day before."""
    return quality.check_volume_drop(spark, tables.usage_daily(spark, root), "ds", start, end, pct)


def usage_missing_days(spark: SparkSession, root: str, end=STAGED_END) -> DataFrame:
    """Company-days with no usage row, from each company's first day to ``end``."""
    return quality.check_missing_days(tables.usage_daily(spark, root), end)


def usage_event_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """API usage event counts against event-table totals per company and UTC day."""
    return quality.reconcile_sources(tables.usage_daily(spark, root), tables.fact_events(spark, root))


def usage_event_mismatch_causes(spark: SparkSession, root: str) -> DataFrame:
    """Why event totals differ from the usage API's, over stored usage and raw API responses together."""
    records = payloads.usage_records(tables.usage_responses(spark, root)).select(*USAGE_COLUMNS)
    usage = tables.usage_daily(spark, root).select(*USAGE_COLUMNS).unionByName(records)
    return quality.mismatch_causes(usage, tables.fact_events(spark, root))


def event_spike_check(spark: SparkSession, root: str, factor: int = 3) -> DataFrame:
    """Company-days whose event total exceeds ``factor`` times the mean of the previous 7 days."""
    totals = rollups.daily_event_totals(tables.fact_events(spark, root))
    return quality.check_event_spikes(totals, factor)


def usage_records(spark: SparkSession, root: str) -> DataFrame:
    """Normalized usage records of the counted raw API responses."""
    return payloads.usage_records(tables.usage_responses(spark, root))


def payload_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Per request day: bad bodies and absent, unknown or uncastable record fields."""
    counted = payloads.counted_responses(tables.usage_responses(spark, root))
    return payloads.payload_findings(counted)


def usage_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write usage staging rows with a NULL company_id or date, with the reason, to a
    quarantine table by request day, and return it."""
    rejected = quality.quarantine_usage(tables.usage_daily(spark, root))
    target = scratch_path(spark, "quarantine")
    overwrite_partitions(rejected, target, "ds")
    return spark.read.schema(rejected.schema).parquet(target).select(*rejected.columns)


class ChecksFailed(RuntimeError):
    """A run was stopped by failed checks; ``alerts`` holds the outcome of all checks."""

    def __init__(self, failed: int, alerts: DataFrame):
        super().__init__(f"{failed} checks failed")
        self.alerts = alerts


def run_checks(spark: SparkSession, root: str, folder: str, start, end, pct: int = 10) -> DataFrame:
    """Check the landed rows of each request day, store the outcome in an alerts table, and
    return it.  Raises :class:`ChecksFailed` after storing it if any check failed.

    The landed rows of a day are the staged usage rows of that request day plus
    the records of the raw API responses fetched for it.
    """
    counted = payloads.counted_responses(tables.usage_responses(spark, root))
    records = payloads.records_from_bodies(counted)
    landed = (tables.usage_daily(spark, root).select("ds", "company_id", "date")
              .unionByName(records.select("ds", "company_id", "date")))
    findings = payloads.payload_findings(counted)
    alerts = quality.quality_alerts(spark, landed, findings, start, end, pct)
    overwrite_partitions(alerts, folder, "ds")
    stored = spark.read.schema(alerts.schema).parquet(folder).select(*alerts.columns).where(
        F.col("ds").between(F.lit(as_date(start)), F.lit(as_date(end))))
    if failed := stored.where("status = 'fail'").count():
        raise ChecksFailed(failed, stored)
    return stored


def quality_alerts(spark: SparkSession, root: str, start=HISTORY_START, end=HISTORY_END,
                   pct: int = 10) -> DataFrame:
    """Whether each check of each request day passed, also when failed checks stopped the run."""
    try:
        return run_checks(spark, root, scratch_path(spark, "alerts"), start, end, pct)
    except ChecksFailed as stopped:
        log.warning("the run was stopped: %s", stopped)
        return stopped.alerts


def company_id_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Company ids missing from the CRM, usage or event data."""
    return quality.company_id_gaps(tables.crm_daily(spark, root), tables.usage_daily(spark, root),
                                   tables.fact_events(spark, root))


def event_rhythm_breaks(spark: SparkSession, root: str, end=HISTORY_END, factor: int = 3) -> DataFrame:
    """Company-days whose de-duplicated events break the company's rhythm of that weekday."""
    return quality.check_event_rhythm(rollups.deduped_event_totals(tables.fact_events(spark, root)), end, factor)


def crm_duplicate_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies probably entered twice: pairs of ids whose latest CRM names are within two edits."""
    return matching.duplicate_companies(company_latest_snapshot(tables.crm_daily(spark, root)))
