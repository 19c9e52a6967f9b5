"""Schemas of the staging, landing and output tables."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType, TimestampType)

CRM_COLUMNS = ["company_id", "name", "country", "industry_tag", "last_contact_at", "load_date"]
CRM_FILE_COLUMNS = CRM_COLUMNS[:5]
USAGE_COLUMNS = ["company_id", "date", "active_users", "events", "ds"]
FACT_COLUMNS = ["event_id", "company_id", "date", "event_timestamp", "events", "ingested_at"]

CRM_FILE_SCHEMA = StructType([
    StructField("company_id", StringType()),
    StructField("name", StringType()),
    StructField("country", StringType()),
    StructField("industry_tag", StringType()),
    StructField("last_contact_at", TimestampNTZType()),
])

USAGE_RECORD_SCHEMA = StructType([
    StructField("company_id", StringType()),
    StructField("date", DateType()),
    StructField("active_users", IntegerType()),
    StructField("events", IntegerType()),
])

USAGE_SCHEMA = StructType(USAGE_RECORD_SCHEMA.fields + [StructField("ds", DateType())])

# The company-day activity table; (company_id, activity_date) is its key.
ACTIVITY_COLUMNS = [
    "activity_date", "company_id", "company_name", "country", "industry_tag",
    "last_contact_at", "active_users", "events", "active_users_7d", "is_churn_risk",
    "record_loaded_at",
]
ACTIVITY_SCHEMA = StructType([
    StructField("activity_date", DateType(), False),
    StructField("company_id", StringType(), False),
    StructField("company_name", StringType()),
    StructField("country", StringType()),
    StructField("industry_tag", StringType()),
    StructField("last_contact_at", TimestampNTZType()),
    StructField("active_users", IntegerType()),
    StructField("events", IntegerType()),
    StructField("active_users_7d", LongType()),
    StructField("is_churn_risk", BooleanType()),
    StructField("record_loaded_at", TimestampType()),
])
ACTIVITY_KEY = ["company_id", "activity_date"]

ROLLUP_SCHEMA = StructType([
    StructField("company_id", StringType()),
    StructField("date", DateType()),
    StructField("events", LongType()),
])
