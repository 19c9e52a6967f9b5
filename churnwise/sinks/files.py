"""Writers for landed usage, staging tables and the event fact layouts.

Every writer works on a folder given by the caller.  Replacing data uses
Spark's own overwrite modes: dynamic partition overwrite for the days present
in a batch, and a plain overwrite of one day's folder when a requested day has
no rows, so an empty rerun still replaces the earlier landing.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date


def overwrite_partitions(df: DataFrame, root: str, part_col: str | list[str], fmt: str = "parquet",
                         days=(), **options) -> None:
    """Replace the ``part_col`` partitions present in ``df`` under ``root``, and clear the
    partitions named in ``days`` that ``df`` does not hold.  Other partitions stay.
    ``part_col`` may list several columns; ``days`` then must stay empty.

    ``df`` is computed once: the days it holds are noted while it is written.  Rows
    are rebalanced on the partition columns first, so each partition gets few files.
    """
    columns = [part_col] if isinstance(part_col, str) else part_col
    seen = Observation()
    noted = df.observe(seen, F.collect_set(part_col).alias("days")) if days else df
    (noted.hint("rebalance", *columns).write.mode("overwrite").partitionBy(columns)
     .option("partitionOverwriteMode", "dynamic").options(**options).format(fmt).save(root))
    if days:
        try:
            present = set(seen.get["days"])
        except Py4JJavaError:  # nothing is noted where the plan is known to be empty beforehand
            present = set()
        empty = df.sparkSession.createDataFrame([], df.drop(part_col).schema)
        for day in sorted(set(days) - present):
            (empty.write.mode("overwrite").options(**options).format(fmt)
             .save(f"{root.rstrip('/')}/{part_col}={day.isoformat()}"))


def land_usage_json(records: DataFrame, root: str, days) -> None:
    """Land normalized usage records (ds, company_id, date, active_users, events) as one
    JSON folder per request day ``ds`` under ``root``.

    Every day in ``days`` is replaced, even when it has no records now; other
    days stay as they were.  Null fields are written as nulls.
    """
    days = [as_date(d) for d in days]
    out = records.select("company_id", "date", "active_users", "events", "ds")
    overwrite_partitions(out, root, "ds", "json", days, ignoreNullFields="false",
                         dateFormat="yyyy-MM-dd")


def append_staging(rows: DataFrame, root: str, part_col: str | None = None) -> None:
    """Append rows to a staging table stored as Parquet; repeats are accepted."""
    writer = rows.write.mode("append")
    if part_col:
        writer = writer.partitionBy(part_col)
    writer.parquet(root)


def write_partitioned(df: DataFrame, root: str, date_col: str = "date", files_per_date: int = 0) -> None:
    """Lay a fact table out with one folder per date, so a run for one date reads one folder.

    By default the rows are rebalanced on the date before writing: adaptive
    execution sizes the write tasks from the data (``advisoryPartitionSizeInBytes``),
    splitting a date with very many rows over several tasks and merging small
    dates, so files stay near the advisory size at any scale.  ``files_per_date``
    instead range-partitions on (date, event_id) into that many tasks.
    """
    if files_per_date:
        laid = df.repartitionByRange(int(files_per_date), date_col, "event_id")
    else:
        laid = df.hint("rebalance", date_col)
    (laid.sortWithinPartitions(date_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(date_col).parquet(root))


def write_clustered(df: DataFrame, table: str, path: str, buckets: int = 256,
                    rows_per_task: int = 2_000_000) -> None:
    """Write a catalog table bucketed by company_id and sorted by (company_id, date).

    Grouping or windowing by company_id (and date) over the table then needs
    no shuffle.  Each task sorts and writes about ``rows_per_task`` rows that follow each other
    in the order of bucket, company and date.  So a bucket is one sorted file, or several whose
    rows continue in the order of their names where a company has very many rows.
    """
    tasks = max(1, -(-df.count() // rows_per_task))
    bucket = F.pmod(F.hash("company_id"), F.lit(buckets))  # as bucketBy numbers them
    (df.repartitionByRange(tasks, bucket, "company_id", "date").write.mode("overwrite").format("parquet")
     .option("path", path).bucketBy(buckets, "company_id").sortBy("company_id", "date").saveAsTable(table))


def write_two_way(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write event facts so that a lookup by company and one by date each read few files.

    The dates are cut into slices of about equal size, as many as there are files in each,
    and each slice is spread over its files by company, then date.  So the smallest and
    largest values that Parquet keeps for each file rule out all but about the square root
    of the number of files for either filter.  A company with very many rows fills several
    files of each slice.  By default there is a file for every five million rows, and 64 at
    least.
    """
    day = F.unix_date("date")
    # One row for each date reaches the driver.
    dates = df.groupBy(day.alias("day")).count().collect()
    files = files or max(64, -(-sum(r["count"] for r in dates) // 5_000_000))
    slices = max(round(files ** 0.5), 1)
    known = sorted((r["day"], r["count"]) for r in dates if r["day"] is not None)
    upto = list(accumulate(n for _, n in known))
    borders = {known[bisect_left(upto, upto[-1] * i / slices)][0] for i in range(1, slices)} if known else set()
    number = sum((F.when(day > border, 1).otherwise(0) for border in sorted(borders)), F.lit(0))
    order = [number, F.col("company_id"), F.col("date"), F.col("event_id")]
    (df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path))
