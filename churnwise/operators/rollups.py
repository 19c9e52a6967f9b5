"""Event rollups, company enrichment of events, and usage summaries and trends.

Event rows are dealt by event before repeats are removed, so a company that owns a
large share of them is spread over all tasks.  Totals per company and day are then
summed inside each task before anything else is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import as_utc_instant, utc_date_of_instant
from churnwise.operators.projections import with_utc_date
from churnwise.operators.snapshots import company_latest_snapshot, usage_latest_per_day

# A larger company dimension is joined with a shuffle instead of being broadcast to every task.
BROADCAST_MAX_BYTES = 64 << 20
# Event rows that one task compares for repeats; about 300 MB of memory.
EVENTS_PER_TASK = 1_000_000


def daily_event_totals(facts: DataFrame) -> DataFrame:
    """Sum of events per (company_id, date), every row counted (repeats too)."""
    return facts.groupBy("company_id", "date").agg(F.sum("events").alias("events"))


def dealt_by_event(facts: DataFrame, rows_per_task: int = EVENTS_PER_TASK, count: int | None = None) -> DataFrame:
    """``facts`` with all rows of an event in one task, and about ``rows_per_task`` rows in each.

    Few events repeat, so looking for repeats before the shuffle would hold nearly every row of
    an input split in memory and remove little.  The rows are counted first, unless their
    ``count`` is given: more of them make more tasks, not larger ones.
    """
    count = facts.count() if count is None else count
    tasks = max(facts.sparkSession.sparkContext.defaultParallelism, -(-count // rows_per_task))
    return facts.repartition(tasks, "company_id", "date", "event_id")


def distinct_event_totals(facts: DataFrame) -> DataFrame:
    """Totals after removing exact repeats of (company_id, date, event_id, events)."""
    distinct = dealt_by_event(facts.select("company_id", "date", "event_id", "events")).distinct()
    return daily_event_totals(distinct)


def dedupe_events(facts: DataFrame) -> DataFrame:
    """One row per (company_id, date, event_id): the greatest events (NULL lowest),
    then the latest ingested_at, then the latest event_timestamp."""
    # A greatest struct needs sorted input; dealing the rows by key first leaves one sort instead of two.
    dealt = facts.select("company_id", "date", "event_id", "events", "ingested_at", "event_timestamp").repartition(
        "company_id", "date", "event_id")
    best = dealt.groupBy("company_id", "date", "event_id").agg(
        F.max(F.struct("events", "ingested_at", "event_timestamp")).alias("_best"))
    return best.select("event_id", "company_id", "date", "_best.event_timestamp", "_best.events",
                       "_best.ingested_at")


def deduped_event_totals(facts: DataFrame) -> DataFrame:
    """Daily totals over de-duplicated facts: per event id only the greatest events counts."""
    dealt = dealt_by_event(facts.select("company_id", "date", "event_id", "events"))
    per_event = dealt.groupBy("company_id", "date", "event_id").agg(F.max("events").alias("events"))
    return daily_event_totals(per_event)


def utc_daily_event_totals(facts: DataFrame) -> DataFrame:
    """De-duplicated totals per company and UTC calendar day of the New York wall-clock time."""
    kept = with_utc_date(dedupe_events(facts))
    return kept.groupBy("company_id", "utc_date").agg(F.sum("events").alias("events"))


def events_touched_dates(facts: DataFrame, since, until) -> DataFrame:
    """Event dates of rows ingested in ``[since, until)``, with the count of late rows
    (dated more than one day before the UTC date of their arrival)."""
    since, until = as_utc_instant(since), as_utc_instant(until)
    recent = facts.where((F.col("ingested_at") >= F.lit(since)) & (F.col("ingested_at") < F.lit(until)))
    late = F.col("date") < F.date_sub(utc_date_of_instant("ingested_at"), 1)
    return recent.groupBy("date").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if(late).alias("late_rows"))


def sized_broadcast(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> tuple[DataFrame, bool]:
    """Mark ``dim`` for broadcasting only when its size is proven small.

    The bytes of its texts, and 16 for each field of a row, are summed in one cheap
    aggregate.  Beyond the bound the join stays a shuffle join (with adaptive skew handling).
    """
    texts = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in dim.dtypes if kind == "string"), F.lit(0))
    size = dim.agg(F.sum(texts + 16 * len(dim.columns))).first()[0] or 0
    if size <= max_bytes:
        return F.broadcast(dim), True
    return dim, False


def events_with_company(facts: DataFrame, crm: DataFrame,
                        max_broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Every event row with company_name, country and industry_tag of its company's
    latest CRM snapshot (NULLs when unmatched).  The dimension is broadcast when
    small, so the fact table is not shuffled for the join."""
    dim = company_latest_snapshot(crm).select("company_id", "company_name", "country", "industry_tag")
    dim, _ = sized_broadcast(dim, max_broadcast_bytes)
    return facts.join(dim, "company_id", "left").select(*facts.columns, "company_name", "country",
                                                        "industry_tag")


def industry_daily_events(facts: DataFrame, crm: DataFrame) -> DataFrame:
    """Per (date, industry_tag): de-duplicated events and the number of companies.

    Events are reduced to company-day totals first, so the join with the
    company dimension sees one row per company-day instead of one per event,
    and the company count is a plain count (each company-day is unique).
    """
    per_day = deduped_event_totals(facts.where(F.col("company_id").isNotNull()))
    dim = company_latest_snapshot(crm).select("company_id", "industry_tag")
    joined = per_day.join(dim, "company_id", "left")
    return joined.groupBy("date", "industry_tag").agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events_total"),
        F.count(F.lit(1)).alias("companies"))


def daily_active_users(usage: DataFrame, crm: DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Per day (and optionally country or industry_tag of the latest snapshot):
    summed users and events, active companies and companies, over one usage row
    per company-day (the latest landing)."""
    rows = usage_latest_per_day(usage)
    if by:
        dim = company_latest_snapshot(crm).select("company_id", *by)
        rows = rows.join(dim, "company_id", "left")
    return rows.groupBy("date", *by).agg(
        F.sum("active_users").alias("active_users"),
        F.sum("events").cast("bigint").alias("events"),
        F.count_if(F.col("active_users") > 0).alias("active_companies"),
        F.count(F.lit(1)).alias("companies"))


def activity_trend(usage: DataFrame, grain: str = "week") -> DataFrame:
    """Per company and week (starting Monday) or month: user-days, events, active days,
    and the change from the immediately preceding period (NULL when it has no rows)."""
    if grain not in ("week", "month"):
        raise ValueError("grain must be 'week' or 'month'")
    rows = usage_latest_per_day(usage)
    period = F.trunc(F.col("date"), grain).alias("period_start")
    per = rows.groupBy("company_id", period).agg(
        F.sum("active_users").alias("user_days"),
        F.sum("events").cast("bigint").alias("events"),
        F.count_if(F.col("active_users") > 0).alias("active_days"))
    w = Window.partitionBy("company_id").orderBy("period_start")
    expected_prev = (F.date_sub(F.col("period_start"), 7) if grain == "week"
                     else F.add_months(F.col("period_start"), -1))
    adjacent = F.lag("period_start").over(w) == expected_prev
    prev_users = F.when(adjacent, F.lag("user_days").over(w))
    prev_events = F.when(adjacent, F.lag("events").over(w))
    out = per.select("company_id", "period_start", "user_days", "events", "active_days",
                     prev_users.alias("prev_user_days"), prev_events.alias("prev_events"))
    return out.withColumn("user_days_change", F.col("user_days") - F.col("prev_user_days"))


def late_event_effect(facts: DataFrame) -> DataFrame:
    """Per date, de-duplicated event totals as its daily run saw them against those with all late rows.

    The run of a date starts at the first midnight UTC after the date has ended in New
    York, two days after it.  A company counts as changed when its total differs, a
    missing total being NULL.
    """
    run = F.timestamp_seconds((F.unix_date("date").cast("long") + 2) * 86400)
    in_time = F.col("ingested_at") < run
    dealt = dealt_by_event(facts.select("company_id", "date", "event_id", "events", "ingested_at"))
    per_event = dealt.groupBy("company_id", "date", "event_id").agg(
        F.max(F.when(in_time, F.col("events"))).alias("at_run"), F.max("events").alias("final"),
        F.count_if(~in_time).alias("late_rows"))
    per_company = per_event.groupBy("company_id", "date").agg(
        F.sum("at_run").alias("at_run"), F.sum("final").alias("final"), F.sum("late_rows").alias("late_rows"))
    return per_company.groupBy("date").agg(
        F.coalesce(F.sum("at_run"), F.lit(0)).alias("events_at_run"),
        F.coalesce(F.sum("final"), F.lit(0)).alias("events_final"), F.sum("late_rows").alias("late_rows"),
        F.count_if(~F.col("at_run").eqNullSafe(F.col("final"))).alias("companies_changed"))
