"""Intermediate tables in the shared checkpoint folder.

A staged table cuts the lineage of a job: what is computed once is read back by
every later step, also after executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import remove_scratch, scratch_path


# A staged table joined with a much larger one is sent to every executor up to this size.
BROADCAST_BYTES = 32 << 20


def if_small(table: DataFrame, row_bytes: int = 64) -> DataFrame:
    """The table marked for broadcasting if its counted rows fit the bound, else as it is, to be shuffled."""
    return F.broadcast(table) if table.count() * row_bytes <= BROADCAST_BYTES else table


# Rows given to Python at a time while a table is written, so that workers hold few texts at once.
_ROWS = 2_000


class Stage:
    """Parquet tables written by one run.

    ``drop`` removes a table of this run that no returned DataFrame reads any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label, self.paths = spark, label, {}

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        path = scratch_path(self.spark, f"{self.label}-{name}")
        rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
        before = self.spark.conf.get(rows)
        self.spark.conf.set(rows, str(min(int(before), _ROWS) if int(before) > 0 else _ROWS))
        try:
            frame.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(rows, before)
        self.paths[name] = path
        return self.spark.read.schema(frame.schema).parquet(path)

    def write_keyed(self, name: str, frame: DataFrame, key: str) -> DataFrame:
        """The frame as a table in buckets of its key, so that joins on the key don't move its rows again."""
        path = scratch_path(self.spark, f"{self.label}-{name}")
        count = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = path.rpartition("/")[2].replace("-", "_")
        (frame.repartition(count, key).write.format("parquet").option("compression", "zstd").option("path", path)
         .bucketBy(count, key).saveAsTable(table))
        self.paths[name] = path
        return self.spark.table(table)

    def drop(self, *names: str) -> None:
        for name in names:
            remove_scratch(self.spark, self.paths.pop(name))


# A key that more than this part of all rows have is joined without moving its rows.
_HOT_PART = 10_000


def join_keys(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows to a table that has each key once, with the number of its rows in column ``n``.

    Keys with a large share of all rows are sent to every task: there are at most
    ``_HOT_PART`` of them.  All other rows are shuffled by their keys.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(table.where(F.col("n") * _HOT_PART > total))
    rest = table.where(F.col("n") * _HOT_PART <= total)
    return rows.join(hot, keys).union(rows.join(hot.select(keys), keys, "left_anti").join(rest, keys))
