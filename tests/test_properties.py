"""Properties of the window rules on generated usage: the calendar sum against a brute
force, row and calendar frames agreeing on gap-free unique days, and the latest-snapshot
join keeping every usage row."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnwise.operators import activity as A
from churnwise.operators import windows as W
from churnwise.schemas import USAGE_SCHEMA

START = dt.date(2025, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

counts = st.one_of(st.none(), st.integers(min_value=-2, max_value=9))
usage_rows = st.lists(st.tuples(st.sampled_from(["C1", "C2", " c1", None]),
                                st.one_of(st.none(), st.integers(min_value=0, max_value=20)), counts),
                      min_size=1, max_size=40)


def brute_calendar_sum(rows, company, day):
    values = [u for c, d, u in rows if c == company and d is not None and 0 <= (day - d).days <= 6 and u is not None]
    return sum(values) if values else None


@SETTINGS
@given(usage_rows)
def test_calendar_sum_matches_brute_force(spark, generated):
    rows = [(c, None if k is None else START + dt.timedelta(days=k), u) for c, k, u in generated]
    df = spark.createDataFrame([(c, d, u, 1, START) for c, d, u in rows], USAGE_SCHEMA)
    got = {(r.company_id, r.date): r.active_users_7d for r in W.calendar_rolling_sum(df).collect()}
    keys = {(c, d) for c, d, _ in rows if c is not None and d is not None}
    assert got == {(c, d): brute_calendar_sum(rows, c, d) for c, d in keys}


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=25))
def test_row_and_calendar_frames_agree_on_gap_free_days(spark, users):
    df = spark.createDataFrame([("C1", START + dt.timedelta(days=i), u, 0, START) for i, u in enumerate(users)],
                               USAGE_SCHEMA)
    rows = {r.date: r.s for r in df.select("date", W.rolling_sum_rows(7).alias("s")).collect()}
    calendar = {r.date: r.active_users_7d for r in W.calendar_rolling_sum(df).collect()}
    assert rows == calendar


@SETTINGS
@given(usage_rows)
def test_latest_snapshot_join_keeps_every_usage_row(spark, generated):
    usage = spark.createDataFrame(
        [(c, None if k is None else START + dt.timedelta(days=k), u, 1, START) for c, k, u in generated],
        USAGE_SCHEMA)
    crm = spark.createDataFrame(
        [("C1", "One", "US", "saas", None, START), ("C1", "One Renamed", "US", "saas", None, START + dt.timedelta(7)),
         ("C2", "Two", "GB", "retail", None, START)],
        "company_id string, name string, country string, industry_tag string, last_contact_at timestamp_ntz, "
        "load_date date")
    out = A.activity_calendar(usage, crm)
    assert out.count() == len(generated)
    names = {r.company_name for r in out.where("company_id = 'C1'").collect()}
    assert names <= {"One Renamed"}
