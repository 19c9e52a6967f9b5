"""Table-level jobs over the stored staging tables: the activity table in its
profiles, churn views, company dimension, usage summaries and trends.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing runs until the caller acts on it.  Default dates and the
default load time describe the standard run over the stored history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import activity as A
from churnwise.operators import forecast, projections, retention, rollups, snapshots
from churnwise.operators import windows as W
from churnwise.plans import periods
from churnwise.session import scratch_path
from churnwise.sources import tables

# Load time stamped on every activity row by the standard run.
LOADED_AT = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
RUN_END = dt.date(2025, 3, 17)


def company_daily_activity(spark: SparkSession, root: str, loaded_at=LOADED_AT) -> DataFrame:
    """The calendar activity table over all stored usage, latest CRM snapshot attributes."""
    return A.activity_calendar(tables.usage_daily(spark, root), tables.crm_daily(spark, root),
                               "latest", loaded_at)


def company_daily_activity_all_snapshots(spark: SparkSession, root: str, loaded_at=LOADED_AT) -> DataFrame:
    """The calendar activity table with each usage row repeated for every CRM row of its company."""
    return A.activity_calendar(tables.usage_daily(spark, root), tables.crm_daily(spark, root),
                               "all", loaded_at)


def company_daily_activity_rows8(spark: SparkSession, root: str, loaded_at=LOADED_AT) -> DataFrame:
    """The activity table with a 7-row sum and the 8-row churn rule."""
    return A.activity_rows(tables.usage_daily(spark, root), tables.crm_daily(spark, root), "rows8",
                           "latest", loaded_at)


def company_daily_activity_rows7(spark: SparkSession, root: str, loaded_at=LOADED_AT) -> DataFrame:
    """The activity table with a 7-row sum and the repaired 7-row churn rule."""
    return A.activity_rows(tables.usage_daily(spark, root), tables.crm_daily(spark, root), "rows7",
                           "latest", loaded_at)


def company_daily_activity_rows7_as_written(spark: SparkSession, root: str, loaded_at=LOADED_AT) -> DataFrame:
    """The 7-row profile with its original churn test, which is never true."""
    return A.activity_rows(tables.usage_daily(spark, root), tables.crm_daily(spark, root), "rows7",
                           "latest", loaded_at, as_written=True)


def activity_for_dates(spark: SparkSession, root: str, start=dt.date(2025, 3, 1), end=RUN_END,
                       loaded_at=LOADED_AT) -> DataFrame:
    """Calendar activity rows dated ``start`` to ``end``, reading usage only from ``start - 6``."""
    return A.activity_for_dates(tables.usage_daily(spark, root), tables.crm_daily(spark, root),
                                start, end, loaded_at)


def churn_inactive_days(spark: SparkSession, root: str, end=RUN_END, days: int = 7) -> DataFrame:
    """Per company and day up to ``end``: last active day, idle days and the idle-days churn flag."""
    return W.idle_days_table(tables.usage_daily(spark, root), end, days)


def churn_risk_companies(spark: SparkSession, root: str, as_of=RUN_END, days: int = 7) -> DataFrame:
    """Each company's churn state as of one day, with its latest CRM attributes."""
    state = W.idle_days_as_of(tables.usage_daily(spark, root), as_of, days)
    dim = snapshots.company_latest_snapshot(tables.crm_daily(spark, root)).select(
        "company_id", "company_name", "country", "industry_tag")
    return state.join(dim, "company_id", "left").select(
        "company_id", "company_name", "country", "industry_tag", "last_active_date", "idle_days",
        "is_churn_risk")


def churn_risk_runs(spark: SparkSession, root: str, loaded_at=LOADED_AT) -> DataFrame:
    """Runs of consecutive churn-risk days per company in the calendar activity table."""
    return A.churn_risk_runs(company_daily_activity(spark, root, loaded_at))


def churn_profile_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Usage rows on which the calendar, 8-row and repaired 7-row churn flags disagree."""
    return A.churn_profile_comparison(tables.usage_daily(spark, root))


def activity_dates_to_refresh(spark: SparkSession, root: str, since=dt.date(2025, 3, 1),
                              until=RUN_END) -> DataFrame:
    """(company_id, activity_date) pairs touched by the usage landed from ``since`` to ``until``."""
    usage = tables.usage_daily(spark, root)
    batch = projections.filter_run_date(usage, since, until, "ds")
    return A.dates_to_refresh(batch)


def crm_projection(spark: SparkSession, root: str) -> DataFrame:
    return projections.project_crm(tables.crm_daily(spark, root))


def usage_projection(spark: SparkSession, root: str) -> DataFrame:
    return projections.project_usage(tables.usage_daily(spark, root))


def usage_latest_per_day(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.usage_latest_per_day(tables.usage_daily(spark, root))


def usage_late_corrections(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.usage_late_corrections(tables.usage_daily(spark, root))


def company_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.company_latest_snapshot(tables.crm_daily(spark, root))


def crm_snapshot_dedup(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.crm_snapshot_dedup(tables.crm_daily(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_active_users(tables.usage_daily(spark, root))


def daily_active_users_by_country(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_active_users(tables.usage_daily(spark, root), tables.crm_daily(spark, root),
                                      ("country",))


def daily_active_users_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_active_users(tables.usage_daily(spark, root), tables.crm_daily(spark, root),
                                      ("industry_tag",))


def weekly_activity_trend(spark: SparkSession, root: str) -> DataFrame:
    return rollups.activity_trend(tables.usage_daily(spark, root), "week")


def monthly_activity_trend(spark: SparkSession, root: str) -> DataFrame:
    return rollups.activity_trend(tables.usage_daily(spark, root), "month")


def company_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each company's CRM attributes stayed the same."""
    return snapshots.company_history(tables.crm_daily(spark, root))


def churn_by_industry(spark: SparkSession, root: str, end=RUN_END, days: int = 7) -> DataFrame:
    """Companies at churn risk, newly at risk and recovered, per day and industry."""
    return A.churn_by_industry(churn_inactive_days(spark, root, end, days), tables.crm_daily(spark, root))


def company_activity_as_of(spark: SparkSession, root: str, loaded_at=LOADED_AT) -> DataFrame:
    """The calendar activity table with the CRM attributes that each company had on each day."""
    return A.activity_as_of(tables.usage_daily(spark, root), tables.crm_daily(spark, root), loaded_at)


def active_companies_any_period(spark: SparkSession, root: str, start=dt.date(2024, 10, 1), end=RUN_END) -> DataFrame:
    """Distinct active companies in the 7, 28 and 91 days up to each day, from stored daily summaries."""
    folder = scratch_path(spark, "active-companies")
    periods.store_summaries(tables.usage_daily(spark, root), folder)
    return periods.trailing_companies(spark, folder, start, end, (7, 28, 91))


def company_retention(spark: SparkSession, root: str, end=RUN_END) -> DataFrame:
    """By month of first use, the companies still active in each later month and their user-days."""
    return retention.company_retention(tables.usage_daily(spark, root), end)


def churn_contact_outcomes(spark: SparkSession, root: str, end=RUN_END, days: int = 7) -> DataFrame:
    """Each period of churn risk with the contacts during it and when usage returned."""
    return retention.contact_outcomes(tables.usage_daily(spark, root), tables.crm_daily(spark, root), end, days)


def churn_forecast(spark: SparkSession, root: str, as_of=dt.date(2025, 3, 3), horizon: int = 14) -> DataFrame:
    """The chance that each company shows no usage in the ``horizon`` days after ``as_of``."""
    return forecast.silence_forecast(tables.usage_daily(spark, root), as_of, horizon)
