"""Data-quality checks.  Each returns its findings as a DataFrame; the caller decides
whether a finding stops a run.

All checks are aggregations with map-side combining, or joins of small per-day
and per-company summaries, so none of them gathers a large group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date, date_range, day_no, key_violations
from churnwise.operators.projections import with_utc_date
from churnwise.operators.rollups import utc_daily_event_totals
from churnwise.operators.snapshots import usage_latest_per_day


def daily_counts(df: DataFrame, date_col: str) -> DataFrame:
    """(date_col, n) per date present; repeats counted."""
    return df.groupBy(date_col).agg(F.count(F.lit(1)).alias("n"))


def check_non_empty(spark: SparkSession, df: DataFrame, date_col: str, start, end,
                    every_days: int = 1) -> DataFrame:
    """One row per expected load date from ``start`` to ``end`` (every ``every_days``):
    the row count of that date (0 when none) and ``passed = rows > 0``."""
    days = date_range(spark, start, end, every_days, date_col)
    counts = daily_counts(df.where(F.col(date_col).between(F.lit(as_date(start)), F.lit(as_date(end)))),
                          date_col)
    joined = days.join(counts, date_col, "left")
    rows = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(date_col, rows.alias("rows"), (rows > 0).alias("passed"))


def check_volume_drop(spark: SparkSession, df: DataFrame, date_col: str, start, end,
                      pct: int = 10) -> DataFrame:
    """Per calendar day from ``start`` to ``end``: its row count, the previous calendar
    day's count (also before ``start``; a missing day counts 0) and
    ``flagged = rows * 100 < prev_rows * (100 - pct)``.

    The previous day's count comes from a join on ``date + 1`` against the small
    per-day counts, so there is no unpartitioned window.
    """
    start, end = as_date(start), as_date(end)
    counts = daily_counts(df.where(F.col(date_col).between(F.date_sub(F.lit(start), 1), F.lit(end))),
                          date_col)
    days = date_range(spark, start, end, 1, date_col)
    prev = counts.select(F.date_add(F.col(date_col), 1).alias(date_col), F.col("n").alias("prev_n"))
    joined = days.join(counts, date_col, "left").join(prev, date_col, "left")
    rows = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    prev_rows = F.coalesce(F.col("prev_n"), F.lit(0)).cast("bigint")
    return joined.select(date_col, rows.alias("rows"), prev_rows.alias("prev_rows"),
                         (rows * 100 < prev_rows * (100 - pct)).alias("flagged"))


def check_primary_key(df: DataFrame, key: list[str], count_name: str = "rows") -> DataFrame:
    """Key values that repeat or hold a NULL part, with their row counts."""
    return key_violations(df, key, count_name)


def check_missing_days(usage: DataFrame, end) -> DataFrame:
    """(company_id, date) for each day from a company's first date to ``end`` with no row.

    Each company's calendar is generated from its first date (one small row per
    company) and anti-joined with the distinct company-days present.
    """
    end = as_date(end)
    keyed = usage.where(F.col("company_id").isNotNull() & F.col("date").isNotNull())
    first = (keyed.groupBy("company_id").agg(F.min("date").alias("first"))
             .where(F.col("first") <= F.lit(end)))
    grid = first.select("company_id", F.explode(F.sequence(F.col("first"), F.lit(end))).alias("date"))
    present = keyed.where(F.col("date") <= F.lit(end)).select("company_id", "date").distinct()
    return grid.join(present, ["company_id", "date"], "left_anti")


def reconcile_sources(usage: DataFrame, facts: DataFrame) -> DataFrame:
    """Usage API event counts against de-duplicated event-table totals per company and
    UTC day, labelled ``match``, ``mismatch``, ``api_only`` or ``facts_only``."""
    api = (usage_latest_per_day(usage)
           .select("company_id", "date", F.col("events").alias("api_events"), F.lit(True).alias("_api")))
    fact = (utc_daily_event_totals(facts).where(F.col("company_id").isNotNull())
            .select("company_id", F.col("utc_date").alias("date"), F.col("events").alias("fact_events"),
                    F.lit(True).alias("_fact")))
    both = api.join(fact, ["company_id", "date"], "full_outer")
    status = (F.when(F.col("_fact").isNull(), F.lit("api_only"))
              .when(F.col("_api").isNull(), F.lit("facts_only"))
              .when(F.col("api_events").cast("bigint").eqNullSafe(F.col("fact_events")), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return both.select("company_id", "date", "api_events", "fact_events", status.alias("status"))


def mismatch_causes(usage: DataFrame, facts: DataFrame) -> DataFrame:
    """Company-days whose plain event totals differ from the usage API's, with the causes of the difference.

    ``duplicate_events`` come from repeated event rows, ``local_date_events`` from events
    whose New York date is not their UTC date, and the rest is ``unexplained_events``.  The
    causes add up to the difference; each may be negative.

    Event rows are reduced once, to one row per event id, which then counts on both of its dates.
    """
    per_event = (facts.where(F.col("company_id").isNotNull())
                 .repartition("company_id", "date", "event_id").groupBy("company_id", "date", "event_id")
                 .agg(F.sum("events").alias("all"), F.max(F.struct("events", "ingested_at", "event_timestamp")).alias("kept"))
                 .select("company_id", "date", "all", F.col("kept.events").alias("events"), "kept.event_timestamp"))
    nothing = F.lit(0).cast("long")
    day = lambda date, api, dashboard, single, utc: F.struct(
        F.col(date).alias("date"), api.cast("long").alias("api"), dashboard.cast("long").alias("dashboard"),
        single.cast("long").alias("single"), utc.cast("long").alias("utc"))
    counted = with_utc_date(per_event).select("company_id", F.explode(F.array(
        day("date", nothing, F.col("all"), F.col("events"), nothing),
        day("utc_date", nothing, nothing, nothing, F.col("events")))).alias("day"))
    api = usage_latest_per_day(usage).select("company_id", day("date", F.col("events"), nothing, nothing, nothing).alias("day"))
    totals = counted.union(api).select("company_id", "day.*").groupBy("company_id", "date").agg(*(
        F.coalesce(F.sum(name), nothing).alias(name) for name in ("api", "dashboard", "single", "utc")))
    return totals.where("dashboard != api").select(
        "company_id", "date", F.col("api").alias("api_events"), F.col("dashboard").alias("dashboard_events"),
        (F.col("dashboard") - F.col("single")).alias("duplicate_events"),
        (F.col("single") - F.col("utc")).alias("local_date_events"), (F.col("utc") - F.col("api")).alias("unexplained_events"))


def check_event_spikes(totals: DataFrame, factor: int = 3, days: int = 7, min_days: int = 3) -> DataFrame:
    """Company-days whose events exceed ``factor`` times the mean of the previous
    ``days`` calendar days, given at least ``min_days`` such days.

    ``totals`` holds one row per (company_id, date).  The window partition of a
    company holds one row per day, so a busy company does not enlarge it.
    """
    rows = totals.where(F.col("company_id").isNotNull() & F.col("events").isNotNull())
    frame = Window.partitionBy("company_id").orderBy(day_no("date")).rangeBetween(-days, -1)
    scored = rows.select("company_id", "date", F.col("events").cast("bigint").alias("events"),
                         F.count(F.lit(1)).over(frame).alias("prior_days"),
                         F.sum("events").over(frame).cast("bigint").alias("prior_total"))
    return scored.where((F.col("prior_days") >= min_days)
                        & (F.col("events") * F.col("prior_days") > F.lit(factor) * F.col("prior_total")))


def quarantine_usage(usage: DataFrame) -> DataFrame:
    """Usage rows that cannot enter the keyed activity table, with the reason."""
    reason = (F.when(F.col("company_id").isNull(), F.lit("null_company_id"))
              .when(F.col("date").isNull(), F.lit("null_date")))
    return usage.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


def passing_usage(usage: DataFrame) -> DataFrame:
    """The complement of :func:`quarantine_usage`."""
    return usage.where(F.col("company_id").isNotNull() & F.col("date").isNotNull())


def quality_alerts(spark: SparkSession, landed: DataFrame, payload_findings: DataFrame, start, end,
                   pct: int = 10) -> DataFrame:
    """One ``(ds, check_name, status, n_findings)`` row per day and check.

    ``landed`` holds (ds, company_id, date) of every landed usage row;
    ``payload_findings`` is the output of the payload schema check.  Checks:
    ``non_empty``, ``volume_drop``, ``payload_schema`` and ``primary_key``.
    """
    start, end = as_date(start), as_date(end)
    days = date_range(spark, start, end, 1, "ds")
    non_empty = check_non_empty(spark, landed, "ds", start, end).select(
        "ds", F.lit("non_empty").alias("check_name"), F.when(F.col("passed"), 0).otherwise(1).alias("n"))
    volume = check_volume_drop(spark, landed, "ds", start, end, pct).select(
        "ds", F.lit("volume_drop").alias("check_name"), F.when(F.col("flagged"), 1).otherwise(0).alias("n"))
    per_day = payload_findings.groupBy("ds").agg(F.sum("n").alias("pn"))
    payload = days.join(per_day, "ds", "left").select(
        "ds", F.lit("payload_schema").alias("check_name"), F.coalesce(F.col("pn"), F.lit(0)).alias("n"))
    in_range = landed.where(F.col("ds").between(F.lit(start), F.lit(end)))
    pk = key_violations(in_range, ["ds", "company_id", "date"]).groupBy("ds").agg(
        F.count(F.lit(1)).alias("pk"))
    primary = days.join(pk, "ds", "left").select(
        "ds", F.lit("primary_key").alias("check_name"), F.coalesce(F.col("pk"), F.lit(0)).alias("n"))
    allchecks = non_empty.unionByName(volume).unionByName(payload).unionByName(primary)
    n = F.col("n").cast("bigint")
    return allchecks.select("ds", "check_name", F.when(n > 0, F.lit("fail")).otherwise(F.lit("pass"))
                            .alias("status"), n.alias("n_findings"))


def company_id_gaps(crm: DataFrame, usage: DataFrame, facts: DataFrame) -> DataFrame:
    """Company ids absent from at least one of the three sources, with their row count in each.

    ``crm_match`` is the CRM id that an id absent from the CRM equals but for outer blanks
    and the case of A to Z: the first such id, NULL if there is none.
    """
    ids = None
    for rows, name in ((crm, "crm_rows"), (usage, "usage_rows"), (facts, "event_rows")):
        counted = rows.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.count("*").alias(name))
        ids = counted if ids is None else ids.join(counted, "company_id", "full")
    ids = ids.na.fill(0, ["crm_rows", "usage_rows", "event_rows"])

    def plain(name: str) -> F.Column:
        return F.translate(F.trim(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    known = (crm.where(F.col("company_id").isNotNull()).groupBy(plain("company_id").alias("_plain"))
             .agg(F.min("company_id").alias("crm_match")))
    gaps = ids.where(F.least("crm_rows", "usage_rows", "event_rows") == 0)
    return (gaps.join(known, (plain("company_id") == F.col("_plain")) & (F.col("crm_rows") == 0), "left")
            .select("company_id", "crm_rows", "usage_rows", "event_rows", "crm_match"))


def check_event_rhythm(totals: DataFrame, end, factor: int = 3) -> DataFrame:
    """Company-days far above or below what is usual for the company on that weekday.

    ``totals`` has company_id, date and events.  Each company has a value for every day
    from its first one to ``end``, 0 where nothing is given.  What is usual is the median of
    the same weekday in the eight weeks before, so a single outlier doesn't move it.  Days with
    fewer than four such weeks, or where nothing is usual, are not judged.
    """
    end = F.lit(as_date(end))
    totals = totals.where(F.col("company_id").isNotNull() & F.col("date").isNotNull() & (F.col("date") <= end))
    days = totals.groupBy("company_id").agg(F.min("date").alias("first")).select(
        "company_id", F.explode(F.sequence("first", end)).alias("date"))
    weekday = Window.partitionBy("company_id", F.weekday("date")).orderBy("date").rowsBetween(-8, -1)
    before = (days.join(totals, ["company_id", "date"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
              .withColumn("_before", F.sort_array(F.collect_list("events").over(weekday))).where(F.size("_before") >= 4))
    lower, upper = (F.element_at("_before", (F.floor(F.size("_before") / 2 + half)).cast("int")) for half in (0.5, 1))
    judged = before.withColumn("usual_events", (lower + upper) / 2).where("usual_events > 0")
    kind = (F.when(F.col("events") > factor * F.col("usual_events"), "spike")
            .when(F.col("events") * factor < F.col("usual_events"), "drop"))
    return judged.select("company_id", "date", "events", "usual_events", kind.alias("kind")).where("kind is not null")
