"""How long companies stay: retention by month of first use, and what happened in periods of churn risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date
from churnwise.operators.snapshots import usage_latest_per_day


def company_retention(usage: DataFrame, end) -> DataFrame:
    """Per month of first use and later month up to that of ``end``: companies still active, and their user-days.

    A company is active on the days whose latest landing has active users.  Returns
    cohort_month, month, companies, active_companies, user_days and retained, the active part.

    Usage is added up to one row per company and month first, so the window over a
    company's months is short.
    """
    end = as_date(end)
    active = usage_latest_per_day(usage).where((F.col("active_users") > 0) & (F.col("date") <= F.lit(end)))
    monthly = active.groupBy("company_id", F.trunc("date", "month").alias("month")).agg(F.sum("active_users").alias("user_days"))
    counted = (monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("company_id")))
               .groupBy("cohort_month", "month").agg(F.count("*").alias("active_companies"), F.sum("user_days").alias("user_days")))
    # Every company is active in its first month, so that month has the size of the cohort.
    grid = counted.where("month = cohort_month").select(
        "cohort_month", F.col("active_companies").alias("companies"),
        F.explode(F.sequence("cohort_month", F.lit(end.replace(day=1)), F.expr("interval 1 month"))).alias("month"))
    filled = grid.join(counted, ["cohort_month", "month"], "left").na.fill(0, ["active_companies", "user_days"])
    return filled.select("cohort_month", "month", "companies", "active_companies", "user_days",
                         (F.col("active_companies") / F.col("companies")).alias("retained"))


def risk_periods(usage: DataFrame, end, days: int = 7) -> DataFrame:
    """Unbroken periods in which a company had been idle for ``days`` (1 or more) days or longer, up to ``end``.

    Returns company_id, risk_from, risk_to and returned_on, the day of the next usage,
    NULL if there was none by ``end``.  Days before a company's first row don't count as
    idle.  Periods follow from the gaps between active days; no row per idle day is made.
    """
    if days < 1:
        raise ValueError("days must be 1 or more")
    end = as_date(end)
    known = usage.where(F.col("company_id").isNotNull() & (F.col("date") <= F.lit(end)))
    active = known.where("active_users > 0").select("company_id", "date").distinct()
    before = known.groupBy("company_id").agg(F.date_sub(F.min("date"), 1).alias("date"))
    following = F.lead("date").over(Window.partitionBy("company_id").orderBy("date"))
    gaps = active.union(before).select("company_id", F.date_add("date", days).alias("risk_from"), following.alias("returned_on"))
    return gaps.select("company_id", "risk_from", F.coalesce(F.date_sub("returned_on", 1), F.lit(end)).alias("risk_to"),
                       "returned_on").where("risk_from <= risk_to")


def contact_outcomes(usage: DataFrame, crm: DataFrame, end, days: int = 7) -> DataFrame:
    """Each period of churn risk with the contacts made during it and the days from the first one to the next usage.

    A contact is a different ``last_contact_at`` of the company in any CRM load; times
    dated after their load are left out as mistaken.
    """
    contacts = (crm.where(F.col("last_contact_at").cast("date") <= F.col("load_date"))
                .select(F.col("company_id").alias("_company"), "last_contact_at").distinct())
    day = F.col("last_contact_at").cast("date")
    period = ["company_id", "risk_from", "risk_to", "returned_on"]
    joined = risk_periods(usage, end, days).join(
        contacts, (F.col("company_id") == F.col("_company")) & day.between(F.col("risk_from"), F.col("risk_to")), "left")
    return joined.groupBy(*period).agg(
        F.count("last_contact_at").alias("contacts"), F.min("last_contact_at").alias("first_contact_at")).withColumn(
        "days_to_return", F.datediff("returned_on", F.col("first_contact_at").cast("date")))
