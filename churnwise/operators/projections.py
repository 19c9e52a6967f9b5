"""Row-level projections and filters of the staging and fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date, as_utc_instant, utc_date_of_instant, wall_clock_to_instant

EVENT_ZONE = "America/New_York"


def project_crm(crm: DataFrame) -> DataFrame:
    """CRM staging in the transform's shape: ``company_name`` and the snapshot date ``crm_date``."""
    return crm.select("company_id", F.col("name").alias("company_name"), "country", "industry_tag",
                      "last_contact_at", F.col("load_date").cast("date").alias("crm_date"))


def project_usage(usage: DataFrame) -> DataFrame:
    """Usage staging in the transform's shape, with ``activity_date``."""
    return usage.select("company_id", F.col("date").cast("date").alias("activity_date"),
                        "active_users", "events")


def filter_run_date(df: DataFrame, start, end=None, date_col: str = "date") -> DataFrame:
    """Rows whose date lies from ``start`` to ``end`` (default ``start``), both included.

    A plain comparison on the column, so Catalyst pushes it into the scan as a
    Parquet filter and, on a date-partitioned layout, prunes folders.
    """
    start = as_date(start)
    end = as_date(end) if end is not None else start
    return df.where((F.col(date_col) >= F.lit(start)) & (F.col(date_col) <= F.lit(end)))


def with_utc_date(events: DataFrame, ts_col: str = "event_timestamp", zone: str = EVENT_ZONE,
                  instant_col: str = "event_utc", date_col: str = "utc_date") -> DataFrame:
    """Add the UTC instant of a wall-clock time in ``zone`` and its UTC calendar date."""
    return (events.withColumn(instant_col, wall_clock_to_instant(ts_col, zone))
                  .withColumn(date_col, utc_date_of_instant(instant_col)))


def stamp_loaded_at(df: DataFrame, at=None, col: str = "record_loaded_at") -> DataFrame:
    """One load timestamp for every row of a run: ``at`` (read as UTC when naive), or now."""
    value: Column = F.current_timestamp() if at is None else F.lit(as_utc_instant(at))
    return df.withColumn(col, value)
