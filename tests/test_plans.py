"""The physical plans the jobs are meant to have: filters reaching the scan, a broadcast
of the small company dimension, one window over company-day aggregates, and no
Python evaluation in any query."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.operators.projections import filter_run_date
from churnwise.operators.rollups import daily_event_totals
from churnwise.plans import activity, events, quality
from churnwise.sinks import keyed
from churnwise.sinks.files import write_clustered, write_partitioned
from churnwise.streaming.events import greatest_per_event
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture
def no_adaptive(spark):
    """Plan without adaptive re-planning, so the static plan is what is checked."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_run_date_filter_reaches_the_scan(spark, capsys):
    plan = plan_of(events.events_for_run_date(spark, f"{data_root()}/sf0.01"), capsys)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan


def test_activity_for_dates_reads_only_the_look_back(spark, capsys):
    plan = plan_of(activity.activity_for_dates(spark, f"{data_root()}/sf0.01"), capsys)
    assert "GreaterThanOrEqual(date,2025-02-23)" in plan


def test_company_dimension_is_broadcast_to_the_events(no_adaptive, capsys):
    plan = plan_of(events.events_with_company(no_adaptive, f"{data_root()}/sf0.01"), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_streamed_events_are_dealt_before_they_are_compared(no_adaptive, capsys):
    # Spark would replace constant columns by their values and then shuffle twice, so company and date vary.
    rows = no_adaptive.range(10).selectExpr("string(id % 3) company_id", "date_add(date'2025-03-18', int(id % 2)) date",
                                            "id event_id", "1 events")
    header = plan_of(greatest_per_event(rows), capsys).split("\n\n", 1)[0]
    before_dealing = header.split("Exchange", 1)[1]
    assert "HashAggregate" in header and "Aggregate" not in before_dealing  # else a task holds all keys of its input split


def test_activity_has_one_usage_shuffle_and_no_self_join(no_adaptive, capsys):
    plan = plan_of(activity.company_daily_activity(no_adaptive, f"{data_root()}/sf0.01"), capsys)
    header = plan.split("\n\n", 1)[0]
    assert header.count("Window") == 1
    assert header.count("Join") == 1  # with the company attributes
    window_input = header.split("Window", 1)[1].split("Filter", 1)[0]
    assert window_input.count("Exchange") == 1 and "Join" not in window_input


@pytest.mark.parametrize("job", [
    activity.company_daily_activity, activity.company_daily_activity_rows8, activity.churn_risk_companies,
    activity.weekly_activity_trend, events.deduped_event_totals, events.utc_daily_event_totals,
    events.industry_daily_events, quality.usage_records, quality.payload_schema_check,
    quality.usage_event_reconciliation, quality.event_spike_check,
])
def test_no_python_in_query_plans(spark, capsys, job):
    plan = plan_of(job(spark, f"{data_root()}/sf0.01"), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_keys_of_a_merged_batch_are_not_broadcast(no_adaptive, scratch, capsys):
    no_adaptive.range(10).write.parquet(f"{scratch}/batch")
    no_adaptive.range(5, 15).write.parquet(f"{scratch}/old")
    old, batch = (no_adaptive.read.parquet(f"{scratch}/{name}") for name in ("old", "batch"))
    merged = keyed.merge_rows(old, batch, ["id"])
    assert "Broadcast" not in plan_of(merged, capsys)
    assert sorted(r.id for r in merged.collect()) == [*range(15)]


def test_one_run_date_reads_one_date_folder(spark, scratch, capsys):
    write_partitioned(spark.read.parquet(f"{data_root()}/sf0.01/fact_events.parquet"), f"{scratch}/facts")
    day = filter_run_date(spark.read.parquet(f"{scratch}/facts"), dt.date(2025, 1, 15))
    plan = plan_of(day.groupBy("company_id").agg(F.sum("events")), capsys)
    assert "PartitionFilters: [isnotnull(date" in plan and "2025-01-15" in plan.split("PartitionFilters", 1)[1]


def test_company_day_totals_over_the_bucketed_layout_need_no_shuffle(no_adaptive, scratch, capsys):
    spark = no_adaptive
    write_clustered(spark.read.parquet(f"{data_root()}/sf0.01/fact_events.parquet"), "events_bucketed_plan_test",
                    f"{scratch}/bucketed", 8)
    try:
        plan = plan_of(daily_event_totals(spark.table("events_bucketed_plan_test")), capsys)
        assert "Exchange" not in plan
    finally:
        spark.sql("DROP TABLE IF EXISTS events_bucketed_plan_test")
