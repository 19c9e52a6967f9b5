"""Forecast of which companies will stop using the product, learned from what others did before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import as_date

# Companies are compared by idle days, up to _IDLE, and by active weeks' worth of days in the last four weeks.
_IDLE, _WEEKS = 28, 4


def _states(active: DataFrame, days: list[dt.date], horizon: int) -> DataFrame:
    """company_id, last_active_date, idle, weeks and silent (nothing in the next ``horizon`` days) as of each of the days."""
    # A company has at most one entry for each day of the history.
    history = active.groupBy("company_id").agg(F.collect_set("date").alias("dates"))
    day, dates = F.col("day"), F.col("dates")
    known = history.select("company_id", "dates", F.explode(F.array(*map(F.lit, days))).alias("day"))
    last = F.array_max(F.filter(dates, lambda d: d <= day))
    recent = F.size(F.filter(dates, lambda d: (d <= day) & (d > F.date_sub(day, 7 * _WEEKS))))
    return known.select(
        "company_id", last.alias("last_active_date"), F.least(F.datediff(day, last), F.lit(_IDLE)).alias("idle"),
        F.ceil(recent / 7).cast("int").alias("weeks"),
        (~F.exists(dates, lambda d: (d > day) & (d <= F.date_add(day, horizon)))).alias("silent")).where("last_active_date is not null")


def silence_forecast(usage: DataFrame, as_of, horizon: int = 14, weeks: int = 26) -> DataFrame:
    """Per company active by ``as_of``, the chance that it has no active user in the ``horizon`` days after.

    Only usage dated and landed by ``as_of`` is read.  It is looked at as it stood on the
    same weekday of up to ``weeks`` earlier weeks, whose next ``horizon`` days are known:
    the forecast is the part of companies that then went silent, among those idle for as
    long and as active before.  Where few were, those with nearly as many idle days count
    too, and then all.  The counts are whole numbers, so a rerun gives the same forecast.

    Returns company_id, last_active_date and silence_probability.
    """
    as_of = as_date(as_of)
    active = usage.where(F.col("company_id").isNotNull() & (F.col("active_users") > 0) & (F.col("date") <= F.lit(as_of))
                         & (F.col("ds") <= F.lit(as_of))).select("company_id", "date")
    earlier = [as_of - dt.timedelta(days=horizon + (-horizon) % 7 + 7 * week) for week in range(weeks)]
    seen = _states(active, earlier, horizon).groupBy("idle", "weeks").agg(
        F.count("*").alias("n"), F.count_if("silent").alias("silent"))
    # One row for each of the few possible states, so these windows stay small.
    grid = usage.sparkSession.range((_IDLE + 1) * (_WEEKS + 1)).select(
        (F.col("id") % (_IDLE + 1)).cast("int").alias("idle"), F.floor(F.col("id") / (_IDLE + 1)).cast("int").alias("weeks"))
    everyone = Window.partitionBy(F.lit(0))
    chance = (F.sum("silent").over(everyone) + 1) / (F.sum("n").over(everyone) + 2)
    for similar in (everyone.orderBy("idle").rangeBetween(-1, 1), Window.partitionBy("idle", "weeks")):
        chance = (F.sum("silent").over(similar) + 2 * chance) / (F.sum("n").over(similar) + 2)
    rates = grid.join(seen, ["idle", "weeks"], "left").na.fill(0).select("idle", "weeks", chance.alias("silence_probability"))
    return _states(active, [as_of], horizon).join(F.broadcast(rates), ["idle", "weeks"]).select(
        "company_id", "last_active_date", "silence_probability")
