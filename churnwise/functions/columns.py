"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO string (a ``T00:00:00`` suffix is allowed)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_utc_instant(value) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def day_no(col: str | Column) -> Column:
    """Days since 1970-01-01: an integer ordering key for calendar range frames."""
    return F.unix_date(F.col(col) if isinstance(col, str) else col)


def utc_date_of_instant(col: str | Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def wall_clock_to_instant(col: str | Column, zone: str) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock time in ``zone`` and return the instant.

    The zone is explicit, so the session zone plays no part.  A time inside a
    skipped spring hour is read with the offset before the change, and one
    inside a repeated autumn hour with the earlier offset.
    """
    c = F.col(col) if isinstance(col, str) else col
    seconds = F.extract(F.lit("SECOND"), c)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            seconds, F.lit(zone))


def struct_max(*cols: str) -> Column:
    """``max(struct(cols...))``: the greatest tuple, compared left to right, NULL lowest.

    Max is an ordinary aggregate, so Spark combines it map-side before the
    shuffle; a key holding a large share of the rows does not pile up in one
    task the way a window or ``collect_list`` would.
    """
    return F.max(F.struct(*[F.col(c) for c in cols]))


def latest_per_key(df: DataFrame, key: list[str], order: list[str],
                   payload: list[str] | None = None) -> DataFrame:
    """One row per key value: the one with the greatest ``order`` tuple (NULL lowest).

    Ties in every ordering column must be exact repeats for the result to be
    determined; list every non-key column in ``order`` when that matters.
    """
    payload = [c for c in (payload or []) if c not in order and c not in key]
    picked = df.groupBy(*key).agg(struct_max(*order, *payload).alias("_best"))
    return picked.select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + payload])


def date_range(spark: SparkSession, start, end, step_days: int = 1, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, every ``step_days``.

    Empty when ``start`` is after ``end``.
    """
    start, end = as_date(start), as_date(end)
    n = max((end - start).days // step_days + 1, 0) if end >= start else 0
    return spark.range(n).select(
        F.date_add(F.lit(start), (F.col("id") * step_days).cast("int")).alias(name))


def key_violations(df: DataFrame, key: list[str], count_name: str = "rows") -> DataFrame:
    """Key values that repeat or contain a NULL part, with their row counts.

    NULLs group with NULLs.  The count is a partially aggregated group-by, so
    a hot key is combined map-side before the shuffle.
    """
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_name))
    any_null = None
    for k in key:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return counted.where((F.col(count_name) > 1) | any_null)
