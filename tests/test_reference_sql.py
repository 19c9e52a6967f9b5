"""Every table-level job against its reference SQL, on the small scale and on the
odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from churnwise.plans import (activity, activity_sql, events, events_sql, monitored, monitored_sql, quality,
                             quality_sql, tables, tables_sql)
from tests.compare import assert_same
from tests.conftest import data_root

PAIRS = {
    "company_daily_activity": (activity.company_daily_activity, activity_sql.COMPANY_DAILY_ACTIVITY),
    "company_daily_activity_all_snapshots": (activity.company_daily_activity_all_snapshots,
                                             activity_sql.COMPANY_DAILY_ACTIVITY_ALL_SNAPSHOTS),
    "company_daily_activity_rows8": (activity.company_daily_activity_rows8,
                                     activity_sql.COMPANY_DAILY_ACTIVITY_ROWS8),
    "company_daily_activity_rows7": (activity.company_daily_activity_rows7,
                                     activity_sql.COMPANY_DAILY_ACTIVITY_ROWS7),
    "company_daily_activity_rows7_as_written": (activity.company_daily_activity_rows7_as_written,
                                                activity_sql.COMPANY_DAILY_ACTIVITY_ROWS7_AS_WRITTEN),
    "activity_for_dates": (activity.activity_for_dates, activity_sql.ACTIVITY_FOR_DATES),
    "churn_inactive_days": (activity.churn_inactive_days, activity_sql.CHURN_INACTIVE_DAYS),
    "churn_risk_companies": (activity.churn_risk_companies, activity_sql.CHURN_RISK_COMPANIES),
    "churn_profile_comparison": (activity.churn_profile_comparison, activity_sql.CHURN_PROFILE_COMPARISON),
    "churn_risk_runs": (activity.churn_risk_runs, activity_sql.CHURN_RISK_RUNS),
    "activity_dates_to_refresh": (activity.activity_dates_to_refresh, activity_sql.ACTIVITY_DATES_TO_REFRESH),
    "crm_projection": (activity.crm_projection, activity_sql.CRM_PROJECTION),
    "usage_projection": (activity.usage_projection, activity_sql.USAGE_PROJECTION),
    "usage_latest_per_day": (activity.usage_latest_per_day, activity_sql.USAGE_LATEST_PER_DAY),
    "usage_late_corrections": (activity.usage_late_corrections, activity_sql.USAGE_LATE_CORRECTIONS),
    "company_latest_snapshot": (activity.company_latest_snapshot, activity_sql.COMPANY_LATEST_SNAPSHOT),
    "crm_snapshot_dedup": (activity.crm_snapshot_dedup, activity_sql.CRM_SNAPSHOT_DEDUP),
    "daily_active_users": (activity.daily_active_users, activity_sql.DAILY_ACTIVE_USERS),
    "daily_active_users_by_country": (activity.daily_active_users_by_country,
                                      activity_sql.DAILY_ACTIVE_USERS_BY_COUNTRY),
    "daily_active_users_by_industry": (activity.daily_active_users_by_industry,
                                       activity_sql.DAILY_ACTIVE_USERS_BY_INDUSTRY),
    "weekly_activity_trend": (activity.weekly_activity_trend, activity_sql.WEEKLY_ACTIVITY_TREND),
    "monthly_activity_trend": (activity.monthly_activity_trend, activity_sql.MONTHLY_ACTIVITY_TREND),
    "daily_event_totals": (events.daily_event_totals, events_sql.DAILY_EVENT_TOTALS),
    "distinct_event_totals": (events.distinct_event_totals, events_sql.DISTINCT_EVENT_TOTALS),
    "dedupe_events": (events.dedupe_events, events_sql.DEDUPE_EVENTS),
    "deduped_event_totals": (events.deduped_event_totals, events_sql.DEDUPED_EVENT_TOTALS),
    "utc_daily_event_totals": (events.utc_daily_event_totals, events_sql.UTC_DAILY_EVENT_TOTALS),
    "events_for_run_date": (events.events_for_run_date, events_sql.EVENTS_FOR_RUN_DATE),
    "events_utc_date": (events.events_utc_date, events_sql.EVENTS_UTC_DATE),
    "events_with_company": (events.events_with_company, events_sql.EVENTS_WITH_COMPANY),
    "industry_daily_events": (events.industry_daily_events, events_sql.INDUSTRY_DAILY_EVENTS),
    "events_touched_dates": (events.events_touched_dates, events_sql.EVENTS_TOUCHED_DATES),
    "usage_load_check": (quality.usage_load_check, quality_sql.USAGE_LOAD_CHECK),
    "crm_load_check": (quality.crm_load_check, quality_sql.CRM_LOAD_CHECK),
    "activity_key_check": (quality.activity_key_check, quality_sql.ACTIVITY_KEY_CHECK),
    "event_key_check": (quality.event_key_check, quality_sql.EVENT_KEY_CHECK),
    "crm_key_check": (quality.crm_key_check, quality_sql.CRM_KEY_CHECK),
    "usage_volume_drop": (quality.usage_volume_drop, quality_sql.USAGE_VOLUME_DROP),
    "usage_missing_days": (quality.usage_missing_days, quality_sql.USAGE_MISSING_DAYS),
    "usage_event_reconciliation": (quality.usage_event_reconciliation, quality_sql.USAGE_EVENT_RECONCILIATION),
    "event_spike_check": (quality.event_spike_check, quality_sql.EVENT_SPIKE_CHECK),
    "usage_records": (quality.usage_records, quality_sql.USAGE_RECORDS),
    "payload_schema_check": (quality.payload_schema_check, quality_sql.PAYLOAD_SCHEMA_CHECK),
    "usage_quarantine": (quality.usage_quarantine, quality_sql.USAGE_QUARANTINE),
    "quality_alerts": (quality.quality_alerts, quality_sql.QUALITY_ALERTS),
    "land_usage_json": (tables.land_usage_json, tables_sql.LAND_USAGE_JSON),
    "append_usage_staging": (tables.append_usage_staging, tables_sql.APPEND_USAGE_STAGING),
    "events_partitioned_write": (tables.events_partitioned_write, tables_sql.EVENTS_PARTITIONED_WRITE),
    "events_clustered_write": (tables.events_clustered_write, tables_sql.EVENTS_CLUSTERED_WRITE),
    "insert_activity": (tables.insert_activity, tables_sql.INSERT_ACTIVITY),
    "upsert_activity": (tables.upsert_activity, tables_sql.UPSERT_ACTIVITY),
    "events_daily_refresh": (tables.events_daily_refresh, tables_sql.EVENTS_DAILY_REFRESH),
    "events_daily_backfill": (tables.events_daily_backfill, tables_sql.EVENTS_DAILY_BACKFILL),
    "activity_table_backfill_by_month": (tables.activity_table_backfill_by_month,
                                         tables_sql.ACTIVITY_TABLE_BACKFILL_BY_MONTH),
    "catalog_tables": (tables.catalog_tables, tables_sql.CATALOG_TABLES),
    "monitored_daily_runs": (monitored.monitored_daily_runs, monitored_sql.MONITORED_DAILY_RUNS),
    "company_activity_as_of": (activity.company_activity_as_of, activity_sql.COMPANY_ACTIVITY_AS_OF),
    "event_rhythm_breaks": (quality.event_rhythm_breaks, quality_sql.EVENT_RHYTHM_BREAKS),
    "events_two_way_write": (tables.events_two_way_write, tables_sql.EVENTS_TWO_WAY_WRITE),
    "company_history": (activity.company_history, activity_sql.COMPANY_HISTORY),
    "churn_by_industry": (activity.churn_by_industry, activity_sql.CHURN_BY_INDUSTRY),
    "company_id_gaps": (quality.company_id_gaps, quality_sql.COMPANY_ID_GAPS),
    "company_retention": (activity.company_retention, activity_sql.COMPANY_RETENTION),
    "churn_contact_outcomes": (activity.churn_contact_outcomes, activity_sql.CHURN_CONTACT_OUTCOMES),
    "usage_event_mismatch_causes": (quality.usage_event_mismatch_causes, quality_sql.USAGE_EVENT_MISMATCH_CAUSES),
    "late_event_effect": (events.late_event_effect, events_sql.LATE_EVENT_EFFECT),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = PAIRS[name]
    folder = f"{data_root()}/{scale}"
    assert_same(job(spark, folder), sql, folder)
