"""Streaming alerts for companies that have gone silent.

A company that stops sending data brings no row that could raise an alert.  So the stream
keeps, per company, only what its landings changed: from which day on an earlier first day
or a later active day was known.  The alerts up to any day follow from these changes, also
for companies that send nothing more.

Changes are merged by minimum and maximum into a table partitioned by the day on which
they became known, so replayed batches change nothing, and the streaming checkpoint
records processed input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from churnwise.functions.columns import as_date
from churnwise.schemas import USAGE_COLUMNS
from churnwise.session import remove_scratch, scratch_path
from churnwise.sinks import keyed
from churnwise.sinks.files import overwrite_partitions

CHANGE_SCHEMA = StructType([StructField("company_id", StringType()), StructField("first_date", DateType()),
                            StructField("last_active_date", DateType()), StructField("known_on", DateType())])


def _merged(changes: DataFrame) -> DataFrame:
    return changes.groupBy("company_id", "known_on").agg(
        F.min("first_date").alias("first_date"), F.max("last_active_date").alias("last_active_date")).select(
        *CHANGE_SCHEMA.fieldNames())


def note_landings(batch: DataFrame, changes: str) -> None:
    """Merge what a batch of usage landings tells about companies into the table at ``changes``."""
    spark = batch.sparkSession
    # A row counts from its landing on, and not before the day that it describes.
    fresh = _merged(batch.where("company_id is not null and date is not null").select(
        "company_id", F.col("date").alias("first_date"), F.when(F.col("active_users") > 0, F.col("date")).alias("last_active_date"),
        F.greatest("ds", "date").alias("known_on")))
    ready, staged = scratch_path(spark, "silence-batch"), scratch_path(spark, "silence-changes")
    fresh.write.parquet(ready)
    fresh = spark.read.schema(CHANGE_SCHEMA).parquet(ready)
    days = [r.known_on for r in fresh.select("known_on").distinct().collect()]
    if days:
        old = keyed.read_keyed(spark, changes, CHANGE_SCHEMA).where(F.col("known_on").isin(days))
        _merged(old.unionByName(fresh)).write.parquet(staged)
        overwrite_partitions(spark.read.schema(CHANGE_SCHEMA).parquet(staged), changes, "known_on")
        remove_scratch(spark, staged)
    remove_scratch(spark, ready)


def start_silence_watch(landings: DataFrame, changes: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query over ``landings``, a streaming DataFrame of usage rows; by default it
    processes what has arrived and stops."""
    writer = (landings.select(*USAGE_COLUMNS).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: note_landings(batch, changes)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def silence_alerts(spark: SparkSession, changes: str, end, days: int = 7) -> DataFrame:
    """Alerts up to ``end``: company_id, raised_on, last_active_date and cleared_on.

    An alert is raised on the day on which a company, as known then, has been idle for ``days``
    days, counted from its first day if it never was active.  It is cleared on the day on which
    usage is known again, and open (NULL) if that has not happened by ``end``.
    """
    end = F.lit(as_date(end))
    order = Window.partitionBy("company_id").orderBy("known_on")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    known = keyed.read_keyed(spark, changes, CHANGE_SCHEMA).where(F.col("known_on") <= end).select(
        "company_id", "known_on", F.min("first_date").over(so_far).alias("first_date"),
        F.max("last_active_date").over(so_far).alias("last_active_date"),
        F.coalesce(F.date_sub(F.lead("known_on").over(order), 1), end).alias("until"))
    idle_from = F.date_add(F.coalesce("last_active_date", F.date_sub("first_date", 1)), days)
    risks = known.withColumn("since", F.greatest("known_on", idle_from)).where("since <= until")
    # Later news that leave a company idle continue its alert.
    fresh = F.coalesce(F.datediff("since", F.lag("until").over(order)) > 1, F.lit(True))
    runs = risks.withColumn("fresh", fresh.cast("int")).withColumn("run", F.sum("fresh").over(so_far))
    return runs.groupBy("company_id", "run").agg(
        F.min("since").alias("raised_on"), F.min_by("last_active_date", "since").alias("last_active_date"),
        F.max("until").alias("until")).select(
        "company_id", "raised_on", "last_active_date", F.when(F.col("until") < end, F.date_add("until", 1)).alias("cleared_on"))
