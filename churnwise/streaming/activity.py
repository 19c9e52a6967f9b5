"""Streaming catch-up of the activity table from usage landings.

Usage landings arrive as a stream of staging-shaped rows (company_id, date,
active_users, events, ds).  Each micro-batch:

1. sets aside rows without a company or date in a quarantine table, one
   folder per batch, so a replayed batch replaces its own rows;
2. upserts the rest into usage staging by (company_id, date): the row with the
   latest ``ds`` wins, ties to the greater active_users, then events;
3. recomputes the calendar activity rows of the dates the batch touches (each
   usage date and the six days after it) from staging, reading only those
   dates and the six days before each, and upserts them into the target by
   (company_id, activity_date).

Staging and target are Parquet tables partitioned by date, so a batch reads
and rewrites only its own dates.  Every step is idempotent, and the streaming
checkpoint records processed input, so stops, restarts and replays leave the
same tables as one run over everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.functions.columns import latest_per_key
from churnwise.operators import activity as A
from churnwise.operators import quality
from churnwise.schemas import ACTIVITY_KEY, ACTIVITY_SCHEMA, USAGE_COLUMNS, USAGE_SCHEMA
from churnwise.session import remove_scratch, scratch_path
from churnwise.sinks import keyed
from churnwise.sinks.files import overwrite_partitions

STAGING_ORDER = ["ds", "active_users", "events"]


def upsert_staging(good: DataFrame, staging_root: str, dates: list) -> None:
    """Merge keyed usage rows into staging, rewriting only ``dates``."""
    spark = good.sparkSession
    old = keyed.read_keyed(spark, staging_root, USAGE_SCHEMA).where(F.col("date").isin(dates))
    merged = latest_per_key(old.unionByName(good), ["company_id", "date"], STAGING_ORDER)
    staged = scratch_path(spark, "usage-staging")
    merged.select(*USAGE_COLUMNS).write.partitionBy("date").parquet(staged)
    overwrite_partitions(spark.read.schema(USAGE_SCHEMA).parquet(staged).select(*USAGE_COLUMNS),
                         staging_root, "date")
    remove_scratch(spark, staged)


def refresh_batch(batch: DataFrame, batch_id: int, crm: DataFrame, staging_root: str, quarantine_root: str,
                  target_root: str, loaded_at=None, days: int = 7) -> list:
    """Process one batch of usage landings; return the activity dates it rewrote."""
    spark = batch.sparkSession
    rows = batch.select(*USAGE_COLUMNS).persist()
    try:
        rejected = quality.quarantine_usage(rows)
        rejected.write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/batch={batch_id}")
        good = quality.passing_usage(rows)
        dates = sorted(r[0] for r in good.select("date").distinct().collect())
        if not dates:
            return []
        upsert_staging(good, staging_root, dates)
        touched = sorted({d + dt.timedelta(days=k) for d in dates for k in range(days)})
        needed = sorted({t - dt.timedelta(days=k) for t in touched for k in range(days)})
        staging = keyed.read_keyed(spark, staging_root, USAGE_SCHEMA).where(F.col("date").isin(needed))
        fresh = (A.activity_calendar(staging, crm, "latest", loaded_at, days)
                 .where(F.col("activity_date").isin(touched)))
        keyed.upsert_rows(fresh, target_root, ACTIVITY_KEY, "activity_date", ACTIVITY_SCHEMA)
        return touched
    finally:
        rows.unpersist()


def start_activity_refresh(landings: DataFrame, crm: DataFrame, staging_root: str, quarantine_root: str,
                           target_root: str, checkpoint: str, loaded_at=None,
                           available_now: bool = True, trigger_seconds: int | None = None) -> StreamingQuery:
    """Start the catch-up query over ``landings`` (a streaming DataFrame of usage rows).

    ``crm`` is the CRM staging table, read whole; its latest snapshot per
    company gives the attributes.
    """
    writer = (landings.select(*USAGE_COLUMNS).writeStream
              .foreachBatch(lambda batch, batch_id: refresh_batch(
                  batch, batch_id, crm, staging_root, quarantine_root, target_root, loaded_at))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_target(spark, target_root: str) -> DataFrame:
    return keyed.read_keyed(spark, target_root, ACTIVITY_SCHEMA)
