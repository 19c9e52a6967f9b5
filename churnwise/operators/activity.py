"""The company-day activity table in its three profiles.

``calendar`` (the default) sums active users over 7 calendar days and flags a
company-day whose sum is 0.  ``rows8`` and ``rows7`` use row frames, as two
older versions of the job did.  Attributes come from each company's latest
CRM snapshot, or from every snapshot row with ``snapshots="all"``, which
repeats output rows the way a plain join on company_id does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date, day_no
from churnwise.operators import windows as W
from churnwise.operators.projections import stamp_loaded_at
from churnwise.operators.snapshots import company_latest_snapshot, crm_snapshot_dedup, usage_latest_per_day
from churnwise.schemas import ACTIVITY_COLUMNS

ATTRIBUTES = ["company_name", "country", "industry_tag", "last_contact_at"]


def company_attributes(crm: DataFrame, snapshots: str = "latest") -> DataFrame:
    """(company_id, company_name, country, industry_tag, last_contact_at) per company.

    ``latest`` gives one row per company; ``all`` gives every CRM row with a
    non-NULL id.
    """
    if snapshots == "latest":
        return company_latest_snapshot(crm).select("company_id", *ATTRIBUTES)
    if snapshots == "all":
        return crm.where(F.col("company_id").isNotNull()).select(
            "company_id", F.col("name").alias("company_name"), "country", "industry_tag",
            "last_contact_at")
    raise ValueError(f"snapshots must be 'latest' or 'all', not {snapshots!r}")


def _finish(df: DataFrame, loaded_at) -> DataFrame:
    out = stamp_loaded_at(df.withColumnRenamed("date", "activity_date"), loaded_at)
    return out.select(*ACTIVITY_COLUMNS)


def activity_calendar(usage: DataFrame, crm: DataFrame, snapshots: str = "latest",
                      loaded_at=None, days: int = 7) -> DataFrame:
    """One activity row per usage row (repeats and NULL keys kept).

    Plan: usage rows with both keys are shuffled once by company for one range window
    over day numbers.  Rows with a NULL id or date get no sum and skip the window.
    Both then take the company attributes in one join.
    """
    usage = usage.select("company_id", "date", "active_users", "events")
    attrs = company_attributes(crm, snapshots)
    frame = Window.partitionBy("company_id").orderBy(day_no("date")).rangeBetween(-(days - 1), 0)
    keyed = (usage.where(F.col("company_id").isNotNull() & F.col("date").isNotNull())
             .withColumn("active_users_7d", F.sum("active_users").over(frame)))
    loose = (usage.where(F.col("company_id").isNull() | F.col("date").isNull())
             .withColumn("active_users_7d", F.lit(None).cast("bigint")))
    both = keyed.unionByName(loose).join(attrs, "company_id", "left")
    return _finish(both.withColumn("is_churn_risk", W.churn_from_sum()), loaded_at)


def activity_as_of(usage: DataFrame, crm: DataFrame, loaded_at=None, days: int = 7) -> DataFrame:
    """Calendar activity rows with each company's attributes as they stood on the day.

    One row per company-day of usage (the latest landing wins).  Its attributes and
    ``crm_date`` come from the company's last CRM snapshot loaded on or before the day,
    and are NULL before the first one, so a new snapshot changes no earlier row.

    Plan: snapshots and usage lie in one sequence per company, ordered by day, and each
    usage row takes the last snapshot before it.  No snapshot is paired with days that it
    does not describe, and both windows share one shuffle.
    """
    known = F.struct(F.col("name").alias("company_name"), "country", "industry_tag", "last_contact_at",
                     F.col("load_date").alias("crm_date"))
    snapshots = crm_snapshot_dedup(crm).select("company_id", F.col("load_date").alias("date"), known.alias("_crm"))
    rows = usage_latest_per_day(usage).drop("ds").withColumn("_usage", F.lit(True))
    company = Window.partitionBy("company_id")
    so_far = company.orderBy("date", F.col("_usage").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    recent = company.orderBy(day_no("date")).rangeBetween(-(days - 1), 0)
    out = (rows.unionByName(snapshots, allowMissingColumns=True)
           .withColumns({"_crm": F.last("_crm", ignorenulls=True).over(so_far),
                         "active_users_7d": F.sum("active_users").over(recent)})
           .where("_usage").select("*", "_crm.*").withColumnsRenamed({"date": "activity_date"})
           .withColumn("is_churn_risk", W.churn_from_sum()))
    columns = [c for name in ACTIVITY_COLUMNS for c in ([name, "crm_date"] if name == "last_contact_at" else [name])]
    return stamp_loaded_at(out, loaded_at).select(*columns)


def activity_rows(usage: DataFrame, crm: DataFrame, profile: str = "rows8", snapshots: str = "latest",
                  loaded_at=None, as_written: bool = False) -> DataFrame:
    """The row-frame profiles: a 7-row sum and the 8-row rule (``rows8``) or the 7-row
    rule (``rows7``; ``as_written`` keeps its never-true test).

    Rows are grouped by company_id (NULL ids form one group) and ordered by
    (date, active_users, events), NULLs first.  The windows run on the usage
    rows before the attributes are attached, so several CRM snapshots repeat
    rows without changing their sums.
    """
    usage = usage.select("company_id", "date", "active_users", "events")
    if profile == "rows8":
        flag = W.churn_rows8()
    elif profile == "rows7":
        flag = W.churn_rows7(as_written)
    else:
        raise ValueError(f"unknown row profile {profile!r}")
    metrics = usage.select("*", W.rolling_sum_rows(7).alias("active_users_7d"), flag.alias("is_churn_risk"))
    out = metrics.join(company_attributes(crm, snapshots), "company_id", "left")
    return _finish(out, loaded_at)


def build_activity(usage: DataFrame, crm: DataFrame, profile: str = "calendar", snapshots: str = "latest",
                   loaded_at=None, as_written: bool = False) -> DataFrame:
    """Dispatch to one of the three profiles."""
    if profile == "calendar":
        return activity_calendar(usage, crm, snapshots, loaded_at)
    return activity_rows(usage, crm, profile, snapshots, loaded_at, as_written)


def activity_for_dates(usage: DataFrame, crm: DataFrame, start, end, loaded_at=None,
                       days: int = 7) -> DataFrame:
    """Calendar activity rows dated ``start`` to ``end`` only.

    The usage scan is limited to ``[start - (days-1), end]`` before the
    window runs (a filter above a window prunes nothing), so the rolling sums
    still see the days before ``start``; the output is then trimmed.
    """
    start, end = as_date(start), as_date(end)
    lookback = F.date_sub(F.lit(start), days - 1)
    scoped = usage.where((F.col("date") >= lookback) & (F.col("date") <= F.lit(end)))
    out = activity_calendar(scoped, crm, "latest", loaded_at, days)
    return out.where((F.col("activity_date") >= F.lit(start)) & (F.col("activity_date") <= F.lit(end)))


def churn_profile_comparison(usage: DataFrame) -> DataFrame:
    """Usage rows whose calendar, 8-row and repaired 7-row churn flags disagree.

    The two row rules share one sort of the usage rows; the calendar flag comes
    from the per-company-day rolling sums joined on (company_id, date).
    """
    usage = usage.select("company_id", "date", "active_users", "events")
    flagged = usage.select("*", W.churn_rows8().alias("rows8_flag"), W.churn_rows7().alias("rows7_flag"))
    rolled = W.calendar_rolling_sum(usage)
    both = flagged.join(rolled, ["company_id", "date"], "left")
    out = both.select(F.col("company_id"), F.col("date").alias("activity_date"), "active_users", "events",
                      W.churn_from_sum().alias("calendar_flag"), "rows8_flag", "rows7_flag")
    agree = (F.col("calendar_flag") == F.col("rows8_flag")) & (F.col("rows8_flag") == F.col("rows7_flag"))
    return out.where(~agree)


def dates_to_refresh(batch: DataFrame, days: int = 7) -> DataFrame:
    """(company_id, activity_date) pairs a batch of usage rows touches: ``date`` to ``date + days - 1``.

    Rows with a NULL id or date touch nothing.
    """
    keyed = batch.where(F.col("company_id").isNotNull() & F.col("date").isNotNull())
    touched = keyed.select("company_id", F.explode(
        F.sequence(F.col("date"), F.date_add(F.col("date"), days - 1))).alias("activity_date"))
    return touched.distinct()


def churn_risk_runs(activity: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days on which a company is flagged at churn risk:
    one row per run with company_id, run_start, run_end and days.

    Repeated activity rows of a company-day count once, and a day without a
    row ends a run.  Within a run, the day number minus the day's rank among
    the company's flagged days is constant, so one window (at most one row per
    flagged company-day) and one aggregate find the runs.
    """
    flagged = (activity.where(F.col("is_churn_risk") & F.col("company_id").isNotNull()
                              & F.col("activity_date").isNotNull())
               .select("company_id", "activity_date").distinct())
    rank = F.row_number().over(Window.partitionBy("company_id").orderBy("activity_date"))
    keyed = flagged.select("company_id", "activity_date", (day_no("activity_date") - rank).alias("_run"))
    runs = keyed.groupBy("company_id", "_run").agg(F.min("activity_date").alias("run_start"),
                                                   F.max("activity_date").alias("run_end"),
                                                   F.count(F.lit(1)).alias("days"))
    return runs.select("company_id", "run_start", "run_end", "days")


def churn_by_industry(idle: DataFrame, crm: DataFrame) -> DataFrame:
    """Companies at churn risk per day and industry, with those that became so that day and those that recovered.

    ``idle`` has one row per company and day without gaps, as ``idle_days_table`` gives it.
    """
    before = F.coalesce(F.lag("is_churn_risk").over(Window.partitionBy("company_id").orderBy("date")), F.lit(False))
    industries = company_latest_snapshot(crm).select("company_id", "industry_tag")
    risk = F.col("is_churn_risk")
    return (idle.select("company_id", "date", "is_churn_risk", before.alias("_before"))
            .join(industries, "company_id", "left").groupBy("date", "industry_tag")
            .agg(F.count("*").alias("companies"), F.count_if(risk).alias("at_risk"),
                 F.count_if(risk & ~F.col("_before")).alias("newly_at_risk"),
                 F.count_if(~risk & F.col("_before")).alias("recovered")))
