"""The forecast of silent companies, judged by what happened afterwards."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from churnwise.operators.forecast import silence_forecast
from churnwise.plans import activity
from churnwise.sources import tables
from tests.conftest import data_root


def test_forecast_tells_silent_companies_from_active_ones(spark):
    folder, as_of = f"{data_root()}/sf0.1", dt.date(2025, 3, 3)
    later = {r[0] for r in tables.usage_daily(spark, folder).where(
        (F.col("active_users") > 0) & F.col("date").between(as_of + dt.timedelta(1), as_of + dt.timedelta(14)))
        .select("company_id").distinct().collect()}
    rows = activity.churn_forecast(spark, folder).collect()
    chance = np.array([r.silence_probability for r in rows])
    silent = np.array([r.company_id not in later for r in rows])
    assert len(rows) == len({r.company_id for r in rows}) >= 500 and ((chance >= 0) & (chance <= 1)).all()
    gap = chance[silent][:, None] - chance[~silent]
    ordered, error = ((gap > 0) + (gap == 0) / 2).mean(), ((chance - silent) ** 2).mean()
    print(f"ordered pairs {ordered:.3f}, squared error {error / silent.var():.3f} of that of the mean")
    assert ordered >= 0.9
    assert error <= 0.5 * silent.var()


def test_forecast_reads_only_what_was_known(spark):
    folder, as_of = f"{data_root()}/odd", dt.date(2025, 1, 6)
    usage = tables.usage_daily(spark, folder)
    known = usage.where((F.col("ds") <= F.lit(as_of)) & (F.col("date") <= F.lit(as_of)))
    everything = sorted(map(tuple, silence_forecast(usage, as_of).collect()))
    assert everything == sorted(map(tuple, silence_forecast(known, as_of).collect()))
    want = known.where("active_users > 0 and company_id is not null").groupBy("company_id").agg(F.max("date")).collect()
    assert [row[:2] for row in everything] == sorted(map(tuple, want))
    assert silence_forecast(usage.limit(0), as_of).count() == 0
