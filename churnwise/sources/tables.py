"""Readers for the stored staging and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``.

    Nothing is selected here: callers project the columns they need, and the
    scan only reads those (column pruning) plus whatever filters they push.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def crm_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_daily")


def usage_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "usage_daily")


def usage_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "usage_responses")


def fact_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_events")
