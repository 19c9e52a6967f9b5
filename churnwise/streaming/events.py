"""Streaming maintenance of the de-duplicated company-day event rollup.

Event fact rows arrive as a stream (files, a message bus, any streaming
source).  Each micro-batch is merged into a per-event state table, which keeps
the greatest ``events`` per (company_id, date, event_id) and is partitioned by
date and company bucket.  The company-day totals of the buckets the batch
touched are recomputed from that state and swapped into the rollup table.  Only
the touched (date, bucket) partitions are read or written.

The state keeps one row per event id, not per raw row, and lives in an
ordinary Parquet table rather than the streaming state store, so rows that
arrive weeks late need no watermark and the state does not grow in executor
memory.  Both merges are idempotent (a max and a recomputation), so a batch
replayed after a failure writes the same result, and the checkpoint records
which input has been processed, so a restart resumes where the last run
stopped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from churnwise.operators.rollups import dealt_by_event
from churnwise.schemas import ROLLUP_SCHEMA
from churnwise.session import remove_scratch, scratch_path
from churnwise.sinks import keyed
from churnwise.sinks.files import overwrite_partitions

EVENT_KEY = ["company_id", "date", "event_id"]
# Company buckets per date, by default one.  With more, a late row rewrites one
# bucket of its date instead of the whole date; see buckets_for.
DEFAULT_BUCKETS = 1
# About this many per-event state rows per bucket keeps files large and rewrites small.
ROWS_PER_BUCKET = 20_000_000

STATE_SCHEMA = StructType([
    StructField("company_id", StringType()),
    StructField("event_id", LongType()),
    StructField("events", LongType()),
    StructField("date", DateType()),
])


def greatest_per_event(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Greatest ``events`` per (company_id, date, event_id); NULL only when all are NULL.

    The rows are dealt by event first, so a task holds a bounded number of them, however
    large the batch and its files are.  ``count`` is their number, if it is known.
    """
    return (dealt_by_event(rows, count=count).groupBy(*EVENT_KEY).agg(F.max(F.col("events").cast("bigint")).alias("events"))
            .select(*STATE_SCHEMA.fieldNames()))


def buckets_for(rows_per_date: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Company buckets per date for event tables of about ``rows_per_date`` rows a day:
    enough that a bucket holds about ``rows_per_bucket`` rows, and at least one.
    A company holding a large share of the rows makes its own bucket large."""
    return max(1, -(-int(rows_per_date) // rows_per_bucket))


def company_bucket(buckets: int) -> Column:
    """A stable bucket of company_id (NULL ids share one), so each company-day lives in one bucket."""
    return F.pmod(F.xxhash64("company_id"), F.lit(buckets)).cast("int")


def settled_buckets(spark, state_root: str, buckets: int) -> int:
    """The bucket count of the state table at ``state_root``: ``buckets`` for a new one.

    It is stored beside the data when the table is created and holds for its lifetime,
    since a company-day must stay in one bucket.
    """
    settings = f"{state_root.rstrip('/')}/_settings"
    if not keyed.table_exists(spark, settings):
        spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(settings)
    return spark.read.schema("buckets int").parquet(settings).first()["buckets"]


def merge_event_batch(batch: DataFrame, state_root: str, rollup_root: str,
                      buckets: int = DEFAULT_BUCKETS) -> list:
    """Fold one batch of fact rows into the state and rollup tables; return the touched
    (date, bucket) pairs.

    Both tables are partitioned by date and company bucket, so a few late rows
    rewrite only the buckets of their companies on their dates, not whole days.
    The batch is computed once and kept on disk meanwhile, not in executor memory.
    Merged rows are staged as they were dealt; only the write into the state table
    gathers them by partition, and the totals are summed from there.
    """
    spark = batch.sparkSession
    buckets = settled_buckets(spark, state_root, buckets)
    rows = (batch.select(*EVENT_KEY, F.col("events").cast("bigint").alias("events"))
            .withColumn("bucket", company_bucket(buckets)).persist(StorageLevel.DISK_ONLY))
    try:
        held = rows.groupBy("date", "bucket").count().collect()
        touched = [(r["date"], r["bucket"]) for r in held]
        if not touched:
            return []
        old = touched_rows(read_partitioned(spark, state_root, STATE_SCHEMA), touched)
        merged = greatest_per_event(old.drop("bucket").unionByName(rows.drop("bucket")),
                                    old.count() + sum(r["count"] for r in held))
        staged = scratch_path(spark, "event-state")
        merged.withColumn("bucket", company_bucket(buckets)).write.parquet(staged)
        overwrite_partitions(read_partitioned(spark, staged, STATE_SCHEMA), state_root, ["date", "bucket"])
        totals = (touched_rows(read_partitioned(spark, state_root, STATE_SCHEMA), touched)
                  .groupBy("company_id", "date", "bucket").agg(F.sum("events").alias("events")))
        overwrite_partitions(totals.select("company_id", "events", "date", "bucket"), rollup_root,
                             ["date", "bucket"])
        remove_scratch(spark, staged)
        return touched
    finally:
        rows.unpersist()


def touched_rows(table: DataFrame, touched: list) -> DataFrame:
    """Rows of the touched (date, bucket) partitions of a table; only the folders of their dates and buckets are read."""
    pairs = table.sparkSession.createDataFrame(touched, "day date, number int")
    days, numbers = {day for day, _ in touched if day}, {number for _, number in touched}
    return (table.where((F.col("date").isin(sorted(days)) | F.isnull("date")) & F.col("bucket").isin(sorted(numbers)))
            .join(F.broadcast(pairs), F.col("date").eqNullSafe(F.col("day")) & (F.col("bucket") == F.col("number")),
                  "left_semi"))


def read_partitioned(spark, root: str, schema: StructType) -> DataFrame:
    """A (date, bucket)-partitioned table with its bucket column; empty when absent."""
    full = StructType(schema.fields + [StructField("bucket", IntegerType())])
    return keyed.read_keyed(spark, root, full)


def start_event_rollup(facts: DataFrame, state_root: str, rollup_root: str, checkpoint: str,
                       available_now: bool = True, trigger_seconds: int | None = None,
                       buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Start the streaming rollup of ``facts`` (a streaming DataFrame of event fact rows).

    ``available_now`` processes everything present and stops (a scheduled
    catch-up run); otherwise the query runs every ``trigger_seconds``.  ``buckets``
    counts only for a new state table; later runs keep the table's own number.
    """
    rows = facts.select("company_id", "date", "event_id", "events")
    writer = (rows.writeStream
              .foreachBatch(lambda batch, _id: merge_event_batch(batch, state_root, rollup_root, buckets))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_rollup(spark, rollup_root: str) -> DataFrame:
    """The rollup table (company_id, date, events); empty before the first batch.
    A filter on date prunes to that date's folders."""
    return read_partitioned(spark, rollup_root, ROLLUP_SCHEMA).select(*ROLLUP_SCHEMA.fieldNames())
