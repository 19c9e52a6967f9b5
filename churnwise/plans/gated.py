"""Loading of one request day behind checks: a day that fails is reported and not published."""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date
from churnwise.schemas import USAGE_COLUMNS, USAGE_SCHEMA
from churnwise.session import remove_scratch, scratch_path
from churnwise.sinks.files import overwrite_partitions
from churnwise.sinks.keyed import read_keyed

ALERT_SCHEMA = "ds date, check_name string, found long, allowed long"


class LoadRefused(RuntimeError):
    """A day's load failed checks; ``findings`` has the name, the value found and the limit of each."""

    def __init__(self, day: dt.date, findings: list[tuple[str, int, int]]):
        super().__init__(f"load of {day} refused: " + ", ".join(f"{name} ({found}, limit {limit})"
                                                              for name, found, limit in findings))
        self.day, self.findings = day, findings


def publish_usage(rows: DataFrame, day, target: str, alerts: str, pct: int = 10, max_keyless: int = 0) -> int:
    """Replace the partition of request day ``day`` in the staging table at ``target`` by ``rows``.

    The rows are computed once, into the shared checkpoint folder, and counted on the way.
    Only if every check holds are they published: there are rows, not over ``pct`` percent
    fewer than the day before has, all are of that day, and at most ``max_keyless`` lack a
    company or date.  Otherwise the findings are stored in the alerts table, the target stays
    as it is, and :class:`LoadRefused` is raised.  A load that passes clears the alerts of its
    day.  Returns the number of rows published.
    """
    spark, day = rows.sparkSession, as_date(day)
    staged, seen = scratch_path(spark, "gated-load"), Observation()
    keyless = F.col("company_id").isNull() | F.col("date").isNull()
    rows.select(*USAGE_COLUMNS).observe(
        seen, F.count(F.lit(1)).alias("records"), F.count_if(keyless).alias("keyless"),
        F.count_if(~F.col("ds").eqNullSafe(F.lit(day))).alias("other_days")).write.parquet(staged)
    try:
        found = seen.get
    except Py4JJavaError:  # nothing is counted where the plan is known to be empty beforehand
        found = {"records": 0, "keyless": 0, "other_days": 0}
    before = read_keyed(spark, target, USAGE_SCHEMA).where(F.col("ds") == F.lit(day - dt.timedelta(days=1))).count()
    least = max(-(-before * (100 - pct) // 100), 1)
    findings = [("records", found["records"], least)] if found["records"] < least else []
    findings += [(name, found[name], most) for name, most in (("keyless", max_keyless), ("other_days", 0)) if found[name] > most]
    try:
        overwrite_partitions(spark.createDataFrame([(day, *f) for f in findings], ALERT_SCHEMA), alerts, "ds", "parquet", [day])
        if findings:
            raise LoadRefused(day, findings)
        overwrite_partitions(spark.read.schema(USAGE_SCHEMA).parquet(staged), target, "ds", "parquet", [day])
    finally:
        remove_scratch(spark, staged)
    return found["records"]
