"""Distinct active companies over any period, from one small stored summary per day.

Distinct counts can't be added up: a company active on two days counts once.  A day's
summary is a sketch of its companies instead, and sketches can be merged.  Up to a few
thousand companies the counts are all but exact, beyond that within about 1 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date, date_range
from churnwise.operators.snapshots import usage_latest_per_day
from churnwise.sinks.files import overwrite_partitions

SUMMARY_SCHEMA = "companies binary, date date"
# Sketches have 2**14 cells of a byte, for a standard error of 0.8 %.
_SKETCH_BITS = 14


def store_summaries(usage: DataFrame, folder: str, days=()) -> None:
    """Store a summary for each day of ``usage``; summaries of other days stay as they are.

    A company is active on a day when its latest landing has active users.  ``days``
    names days to clear if nobody is active on them any more.
    """
    active = usage_latest_per_day(usage).where("active_users > 0")
    overwrite_partitions(active.groupBy("date").agg(F.hll_sketch_agg("company_id", _SKETCH_BITS).alias("companies")),
                         folder, "date", "parquet", [as_date(d) for d in days])


def companies_active(spark: SparkSession, folder: str, start, end) -> float:
    """How many companies were active on at least one day from ``start`` to ``end``."""
    days = (spark.read.schema(SUMMARY_SCHEMA).parquet(folder)
            .where(F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))))
    return float(days.agg(F.hll_sketch_estimate(F.hll_union_agg("companies"))).first()[0] or 0)


def trailing_companies(spark: SparkSession, folder: str, start, end, lengths: tuple[int, ...]) -> DataFrame:
    """Per day from ``start`` to ``end``: active companies in the last ``lengths`` days, a column for each length."""
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(folder)
    later = summaries.select("companies", F.posexplode(F.sequence("date", F.date_add("date", max(lengths) - 1)))
                             .alias("age", "date"))
    merged = later.where(F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))).groupBy("date").agg(*(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("companies")))).alias(f"active_{n}d")
        for n in lengths))
    return date_range(spark, start, end).join(merged, "date", "left").select(
        "date", *(F.coalesce(F.col(f"active_{n}d"), F.lit(0)).cast("double").alias(f"active_{n}d") for n in lengths))
