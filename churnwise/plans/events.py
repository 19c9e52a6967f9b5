"""Table-level jobs over the event fact table: date restriction, UTC alignment,
company enrichment and the company-day rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import projections, rollups
from churnwise.sources import tables


def daily_event_totals(spark: SparkSession, root: str) -> DataFrame:
    """Events per company-day with every stored row counted."""
    return rollups.daily_event_totals(tables.fact_events(spark, root))


def distinct_event_totals(spark: SparkSession, root: str) -> DataFrame:
    """Events per company-day after removing exact repeats."""
    return rollups.distinct_event_totals(tables.fact_events(spark, root))


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """One event row per (company_id, date, event_id), the largest events kept."""
    return rollups.dedupe_events(tables.fact_events(spark, root))


def deduped_event_totals(spark: SparkSession, root: str) -> DataFrame:
    """Events per company-day over the de-duplicated facts."""
    return rollups.deduped_event_totals(tables.fact_events(spark, root))


def utc_daily_event_totals(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated events per company and UTC calendar day."""
    return rollups.utc_daily_event_totals(tables.fact_events(spark, root))


def events_for_run_date(spark: SparkSession, root: str, start=dt.date(2025, 3, 1), end=None) -> DataFrame:
    """Event rows of one run date (or ``start`` to ``end``); the filter reaches the scan."""
    return projections.filter_run_date(tables.fact_events(spark, root), start, end)


def events_utc_date(spark: SparkSession, root: str) -> DataFrame:
    """Every event row with the UTC instant and UTC date of its New York wall-clock time."""
    facts = tables.fact_events(spark, root).select("event_id", "company_id", "date", "event_timestamp",
                                                   "events")
    return projections.with_utc_date(facts)


def events_with_company(spark: SparkSession, root: str) -> DataFrame:
    """Every event row with the attributes of its company's latest CRM snapshot."""
    return rollups.events_with_company(tables.fact_events(spark, root), tables.crm_daily(spark, root))


def industry_daily_events(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated event totals and company counts per date and industry."""
    return rollups.industry_daily_events(tables.fact_events(spark, root), tables.crm_daily(spark, root))


def events_touched_dates(spark: SparkSession, root: str,
                         since=dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc),
                         until=dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Event dates of rows ingested in ``[since, until)``, with late-row counts."""
    return rollups.events_touched_dates(tables.fact_events(spark, root), since, until)


def late_event_effect(spark: SparkSession, root: str) -> DataFrame:
    """What a rollup of only the run date misses, per date."""
    return rollups.late_event_effect(tables.fact_events(spark, root))
