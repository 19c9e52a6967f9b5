"""Publishing to and reading from a relational database over JDBC.

Writes go out from every task at once, in batches; reads are split into
ranges of a numeric or date column so that each task fetches one range.
The JDBC driver of the database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", connections: int = 16, batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table``; at most ``connections`` tasks write at once.

    ``mode="overwrite"`` truncates the table rather than dropping it, so its
    keys, indexes and grants stay.
    """
    writer = (df.repartition(connections).write.format("jdbc").mode(mode)
              .option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", "true")
              .option("isolationLevel", "READ_COMMITTED"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower, upper,
                     partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column`` between ``lower`` and
    ``upper``.  The bounds only cut the ranges: rows outside them are still read
    by the first and last range."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def publish_activity(activity: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                     connections: int = 16) -> None:
    """Replace the published activity table with ``activity``."""
    write_jdbc(activity, url, table, properties, "overwrite", connections)
