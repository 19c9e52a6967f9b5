"""Rolling active-user sums and the churn rules built on them.

Two families exist:

* calendar frames, ``[d - 6, d]`` in days, which age out old rows when days
  are missing; and
* row frames, the last 7 (or 8) rows of a company however old, ordered by
  (date, active_users, events) with NULLs first.

Calendar frames are computed over per-company-day sums (a map-side combined
aggregate), so a window partition holds at most one row per calendar day of a
company, whatever the number of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date, day_no

# Row frames order a company's rows by these columns, ascending with NULLs first.
ROW_ORDER_COLUMNS = ["date", "active_users", "events"]


def row_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ROW_ORDER_COLUMNS]


def calendar_rolling_sum(usage: DataFrame, days: int = 7, out: str = "active_users_7d") -> DataFrame:
    """Per non-NULL (company_id, date): the sum of active_users over the company's
    rows dated ``date - (days-1)`` to ``date``, repeats included, NULLs skipped.

    Plan: partial + final aggregation on (company_id, date), then one range
    window per company over day numbers.  NULL when no value in range is non-NULL.
    """
    keyed = usage.where(F.col("company_id").isNotNull() & F.col("date").isNotNull())
    daily = keyed.groupBy("company_id", "date").agg(F.sum("active_users").alias("_day_sum"))
    frame = (Window.partitionBy("company_id").orderBy(day_no("date"))
             .rangeBetween(-(days - 1), 0))
    return daily.select("company_id", "date", F.sum("_day_sum").over(frame).alias(out))


def churn_from_sum(sum_col: str = "active_users_7d") -> Column:
    """Calendar churn: true exactly when the rolling sum is 0; a NULL sum gives false."""
    return F.coalesce(F.col(sum_col) == 0, F.lit(False))


def row_frame(rows: int) -> Window:
    return Window.partitionBy("company_id").orderBy(*row_order()).rowsBetween(-(rows - 1), 0)


def rolling_sum_rows(rows: int = 7) -> Column:
    """Sum of active_users over the row and the ``rows - 1`` before it (NULL when none is non-NULL)."""
    return F.sum("active_users").over(row_frame(rows))


def last_active_in_rows(rows: int = 8) -> Column:
    """Latest date with active_users > 0 among the row and the ``rows - 1`` before it."""
    return F.max(F.when(F.col("active_users") > 0, F.col("date"))).over(row_frame(rows))


def active_row_count(rows: int = 7) -> Column:
    """Rows with active_users > 0 among the last ``rows``: NULL (not 0) when there are none."""
    return F.sum(F.when(F.col("active_users") > 0, F.lit(1))).over(row_frame(rows))


def churn_rows8() -> Column:
    """Today's count is 0 and no row among the last 8 was active; never NULL."""
    return F.coalesce((F.col("active_users") == 0) & last_active_in_rows(8).isNull(), F.lit(False))


def churn_rows7(as_written: bool = False) -> Column:
    """Today's count is 0 and no row among the last 7 was active.

    ``as_written`` keeps the original test, which compares the NULL-or-positive
    count with 0 and so is never true.
    """
    n = active_row_count(7)
    if not as_written:
        n = F.coalesce(n, F.lit(0))
    return F.coalesce((F.col("active_users") == 0) & (n == 0), F.lit(False))


def idle_days_table(usage: DataFrame, end, days: int = 7) -> DataFrame:
    """The documented rule "no usage for ``days`` or more days", one row per company-day.

    For each company (non-NULL id) from its first date to ``end``: the latest
    active day on or before the date (active_users > 0; missing, zero and NULL
    days are idle), the idle day count and the flag.  The calendar grid is
    generated per company with ``sequence``; the running maximum runs in one
    window per company over at most one row per day.
    """
    end = as_date(end)
    keyed = usage.where(F.col("company_id").isNotNull() & F.col("date").isNotNull())
    first = (keyed.groupBy("company_id").agg(F.min("date").alias("first"))
             .where(F.col("first") <= F.lit(end)))
    grid = first.select("company_id", "first",
                        F.explode(F.sequence(F.col("first"), F.lit(end))).alias("date"))
    active = (keyed.where((F.col("active_users") > 0) & (F.col("date") <= F.lit(end)))
              .groupBy("company_id", "date").agg(F.lit(True).alias("_active")))
    running = Window.partitionBy("company_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    marked = grid.join(active, ["company_id", "date"], "left")
    last_active = F.max(F.when(F.col("_active"), F.col("date"))).over(running)
    out = marked.select("company_id", "date", "first", last_active.alias("last_active_date"))
    idle = F.datediff(F.col("date"), F.coalesce(F.col("last_active_date"), F.date_sub(F.col("first"), 1)))
    return out.select("company_id", "date", "last_active_date", idle.cast("int").alias("idle_days"),
                      (idle >= days).alias("is_churn_risk"))


def idle_days_as_of(usage: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The row of :func:`idle_days_table` dated ``as_of`` for each company, as one aggregate.

    Only the first date and the last active date up to ``as_of`` are needed,
    so no calendar grid is built.  Companies that went silent count their
    silent days as idle.
    """
    as_of = as_date(as_of)
    keyed = usage.where(F.col("company_id").isNotNull() & F.col("date").isNotNull()
                        & (F.col("date") <= F.lit(as_of)))
    agg = keyed.groupBy("company_id").agg(
        F.min("date").alias("first"),
        F.max(F.when(F.col("active_users") > 0, F.col("date"))).alias("last_active_date"))
    idle = F.datediff(F.lit(as_of), F.coalesce(F.col("last_active_date"), F.date_sub(F.col("first"), 1)))
    return agg.select("company_id", "last_active_date", idle.cast("int").alias("idle_days"),
                      (idle >= days).alias("is_churn_risk"))
