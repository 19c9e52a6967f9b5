"""Keyed writes into date-partitioned Parquet tables: checked inserts, upserts that
rewrite only the dates a batch touches, and per-date refreshes of rollups.

Parquet has no transactions, so an upsert first stages the merged partitions
in the shared checkpoint folder and then swaps them in with a dynamic
partition overwrite.  One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.functions.columns import key_violations
from churnwise.session import remove_scratch, scratch_path
from churnwise.sinks.files import overwrite_partitions


class KeyViolationError(ValueError):
    """A batch was refused because keys are NULL, repeated, or already in the target.

    ``violations`` is a table of all offending keys; the message shows one of them.
    """

    def __init__(self, message: str, violations: DataFrame, example: tuple):
        super().__init__(f"{message}; e.g. {example}")
        self.violations = violations


def _refuse_any(violations: DataFrame, message: str) -> None:
    example = violations.first()
    if example is not None:
        raise KeyViolationError(message, violations, tuple(example))


def table_exists(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def read_keyed(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table at ``root`` in ``schema``'s column order; empty when it does not exist yet."""
    if not table_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def check_batch_keys(batch: DataFrame, key: list[str]) -> None:
    """Raise :class:`KeyViolationError` when a key of the batch is NULL or repeated."""
    _refuse_any(key_violations(batch, key), "batch has NULL or repeated keys")


def insert_rows(batch: DataFrame, root: str, key: list[str], part_col: str, schema: StructType) -> None:
    """Append ``batch`` to the table at ``root`` only when none of its keys is NULL,
    repeated within the batch or already present; otherwise raise and write nothing.
    Only the target partitions of the batch's ``part_col`` values are probed."""
    spark = batch.sparkSession
    check_batch_keys(batch, key)
    touched = [r[0] for r in batch.select(part_col).distinct().collect()]
    target = read_keyed(spark, root, schema).where(F.col(part_col).isin(touched))
    _refuse_any(target.select(*key).join(batch.select(*key).hint("merge"), key, "left_semi"), "keys already present in the target")
    batch.select(*schema.fieldNames()).hint("rebalance", part_col).write.mode("append").partitionBy(part_col).parquet(root)


def merge_rows(old: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """The rows of ``batch``, and those of ``old`` whose key it does not hold.

    The keys are never broadcast: Spark judges their size by compressed files, and in memory
    they can be hundreds of times larger.
    """
    return old.join(batch.select(*key).hint("merge"), key, "left_anti").unionByName(batch)


def upsert_rows(batch: DataFrame, root: str, key: list[str], part_col: str, schema: StructType) -> None:
    """Merge ``batch`` into the table at ``root``: per key the batch row wins, and rows
    of other keys stay unchanged.  Only the ``part_col`` partitions the batch
    touches are rewritten, so merging the same batch again changes nothing.  The batch
    is computed once, into the shared checkpoint folder.
    """
    spark = batch.sparkSession
    ready = scratch_path(spark, "upsert-batch")
    batch.select(*schema.fieldNames()).write.parquet(ready)
    batch = spark.read.schema(schema).parquet(ready)
    check_batch_keys(batch, key)
    touched = [r[0] for r in batch.select(part_col).distinct().collect()]
    if not touched:
        remove_scratch(spark, ready)
        return
    old = read_keyed(spark, root, schema).where(F.col(part_col).isin(touched))
    staged = scratch_path(spark, "upsert")
    merge_rows(old, batch, key).write.parquet(staged)
    swapped = spark.read.schema(schema).parquet(staged).select(*schema.fieldNames())
    overwrite_partitions(swapped, root, part_col)
    remove_scratch(spark, staged)
    remove_scratch(spark, ready)


def replace_dates(rows: DataFrame, root: str, part_col: str, days, schema: StructType) -> None:
    """Replace the ``days`` partitions of the table at ``root`` with ``rows``; a day in
    ``days`` without rows is left empty, and days outside it are not touched."""
    overwrite_partitions(rows.select(*schema.fieldNames()), root, part_col, "parquet", list(days))
