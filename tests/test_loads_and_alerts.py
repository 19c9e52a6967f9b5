"""Checked loads, alerts, stored summaries and layouts, on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnwise.plans import activity, activity_sql, gated, periods, quality
from churnwise.plans.monitored import MonitoredFolders, run_monitored
from churnwise.schemas import USAGE_SCHEMA
from churnwise.sinks import files
from churnwise.sources import tables, usage_api
from churnwise.streaming import silence
from tests.compare import duckdb_rows

D = dt.date
CRM_SCHEMA = ("company_id string, name string, country string, industry_tag string, "
              "last_contact_at timestamp_ntz, load_date date")


def usage(spark, *rows):
    return spark.createDataFrame(rows, USAGE_SCHEMA)


def test_refused_load_is_reported_and_changes_nothing(spark, scratch):
    target, alerts = f"{scratch}/staging", f"{scratch}/alerts"
    stored = lambda path: sorted(map(tuple, spark.read.parquet(path).select("ds").collect()))
    full = [(f"C{i}", D(2025, 3, 1), 1, 1, D(2025, 3, 1)) for i in range(10)]
    assert gated.publish_usage(usage(spark, *full), "2025-03-01", target, alerts) == 10
    next_day = [(f"C{i}", D(2025, 3, 2), 1, 1, D(2025, 3, 2)) for i in range(10)]
    for rows, names in ((next_day[:8], ["records"]), ([], ["records"]), (next_day[:9] + [(None, *next_day[0][1:])], ["keyless"]),
                        (full, ["other_days"])):
        with pytest.raises(gated.LoadRefused) as refused:
            gated.publish_usage(usage(spark, *rows), "2025-03-02", target, alerts)
        assert [name for name, *_ in refused.value.findings] == names
        assert stored(target) == [(D(2025, 3, 1),)] * 10 and stored(alerts) == [(D(2025, 3, 2),)]
    assert gated.publish_usage(usage(spark, *next_day[:9]), "2025-03-02", target, alerts) == 9
    assert len(stored(target)) == 19 and stored(alerts) == []


def test_failed_checks_stop_the_run_after_their_alerts_are_stored(spark, root, scratch):
    with pytest.raises(quality.ChecksFailed) as stopped:
        quality.run_checks(spark, f"{root}/sf0.01", f"{scratch}/alerts", D(2025, 1, 9), D(2025, 1, 9))
    failed = {r.check_name for r in stopped.value.alerts.where("status = 'fail'").collect()}
    assert "non_empty" in failed and spark.read.parquet(f"{scratch}/alerts").where("status = 'fail'").count() == len(failed)


def test_rerun_of_a_corrected_day_takes_back_its_alert(spark, scratch):
    folders = MonitoredFolders(*(os.path.join(scratch, n) for n in ("staging", "quarantine", "activity", "alerts", "runs")))
    crm, bodies = spark.createDataFrame([], CRM_SCHEMA), spark.createDataFrame([], usage_api.PAGE_SCHEMA)
    first = [("C1", D(2025, 3, 1), 1, 1, D(2025, 3, 1)), (None, D(2025, 3, 1), 1, 1, D(2025, 3, 1))]
    corrected = [("C1", D(2025, 3, 1), 1, 1, D(2025, 3, 1)), ("C2", D(2025, 3, 1), 1, 1, D(2025, 3, 1)),
                 ("C1", D(2025, 3, 2), 1, 1, D(2025, 3, 2)), ("C2", D(2025, 3, 2), 1, 1, D(2025, 3, 2))]
    for rows, alerts, quarantined in ((first, 1, 1), (corrected, 0, 0)):
        run_monitored(spark, usage(spark, *rows), bodies, crm, folders, "2025-03-01", "2025-03-02")
        assert spark.read.schema("ds date").parquet(folders.alerts).count() == alerts
        assert spark.read.schema("ds date").parquet(folders.quarantine).count() == quarantined


def test_a_new_snapshot_changes_no_earlier_day(spark):
    from churnwise.operators.activity import activity_as_of
    rows = usage(spark, *((c, D(2025, 3, d), 1, 1, D(2025, 3, d)) for c in ("C1", "C2") for d in (1, 5, 9)))
    crm = [("C1", "Old", "GB", None, None, D(2025, 3, 2)), ("C1", None, None, None, None, D(2025, 3, 5))]
    one, two = ({(r.company_id, r.activity_date.day): (r.company_name, r.crm_date) for r in
                 activity_as_of(rows, spark.createDataFrame(crm[:n], CRM_SCHEMA)).collect()} for n in (1, 2))
    assert one == {("C1", 1): (None, None), ("C1", 5): ("Old", D(2025, 3, 2)), ("C1", 9): ("Old", D(2025, 3, 2)),
                   ("C2", 1): (None, None), ("C2", 5): (None, None), ("C2", 9): (None, None)}
    assert two == one | {("C1", 5): (None, D(2025, 3, 5)), ("C1", 9): (None, D(2025, 3, 5))}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_companies_are_counted_within_five_percent(spark, root, scale):
    folder = f"{root}/{scale}"
    exact = {row[0]: row[1:] for row in duckdb_rows(activity_sql.ACTIVE_COMPANIES_ANY_PERIOD, folder)[1]}
    got = activity.active_companies_any_period(spark, folder).collect()
    assert len(got) == len(exact) == 168
    for date, *counts in got:
        for count, (_, true) in zip(counts, exact["d", date.isoformat()], strict=True):
            assert abs(count - true) <= 0.05 * true


def test_a_changed_day_replaces_only_its_summary(spark, scratch):
    days = [[(f"C{i}", D(2025, 3, d), 1, 1, D(2025, 3, d)) for i in range(d, d + 5)] for d in (1, 2, 3)]
    periods.store_summaries(usage(spark, *sum(days, [])), scratch)
    assert round(periods.companies_active(spark, scratch, "2025-03-01", "2025-03-03")) == 7
    periods.store_summaries(usage(spark, ("C1", D(2025, 3, 3), 0, 0, D(2025, 3, 4))), scratch, ["2025-03-03"])
    assert round(periods.companies_active(spark, scratch, "2025-03-01", "2025-03-03")) == 6
    assert periods.companies_active(spark, scratch, "2025-03-03", "2025-03-09") == 0


def test_two_way_layout_rules_out_most_files(spark, root, scratch):
    facts = tables.fact_events(spark, f"{root}/sf0.01")
    files.write_two_way(facts, scratch)
    kept = [{c.path_in_schema: c.statistics for g in range(meta.num_row_groups) for c in
             (meta.row_group(g).column(i) for i in range(meta.num_columns))}
            for meta in map(pq.read_metadata, glob.glob(f"{scratch}/*.parquet"))]
    holds = lambda column, value: sum(s[column].has_min_max and s[column].min <= value <= s[column].max for s in kept)
    companies = facts.where("company_id is not null").groupBy("company_id").count().orderBy("count").collect()
    assert len(kept) > 40
    assert holds("company_id", companies[len(companies) // 2].company_id) <= len(kept) / 3
    assert holds("date", D(2025, 1, 15)) <= len(kept) / 3
    assert holds("company_id", companies[-1].company_id) > 3


def test_two_way_layout_takes_three_passes(spark, scratch):
    """One for the dates, one for the borders of the files, and one for the write."""
    seen = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    schema = "event_id long, company_id string, date date"
    rows = spark.range(0, 1200, numPartitions=4).select(
        F.col("id").alias("event_id"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("C"), F.col("id") % 7)).alias("company_id"),
        F.when(F.col("id") % 50 > 0, F.date_add(F.lit(D(2025, 1, 1)), (F.col("id") % 30).cast("int"))).alias("date"))
    files.write_two_way(rows.mapInPandas(noted, schema), scratch)
    assert seen.value == 3 * 1200
    back = spark.read.schema(schema).parquet(scratch)
    assert back.exceptAll(rows).count() == rows.exceptAll(back).count() == 0


def test_silence_alerts_do_not_depend_on_batches(spark, scratch):
    rows = [("C1", D(2025, 3, 1), 4, 1, D(2025, 3, 1)), ("C1", D(2025, 3, 2), 0, 0, D(2025, 3, 2)),
            ("C2", D(2025, 3, 1), 0, 0, D(2025, 3, 1)), ("C2", D(2025, 3, 4), 3, 1, D(2025, 3, 12)),
            ("C1", D(2025, 3, 10), 2, 1, D(2025, 3, 10)), (None, D(2025, 3, 1), 1, 1, D(2025, 3, 1))]
    want = [("C1", D(2025, 3, 8), D(2025, 3, 1), D(2025, 3, 10)), ("C1", D(2025, 3, 17), D(2025, 3, 10), None),
            ("C2", D(2025, 3, 7), None, None)]
    for name, batches in (("one", [rows]), ("many", [[r] for r in reversed(rows)] + [rows[:2]])):
        for batch in batches:
            silence.note_landings(usage(spark, *batch), f"{scratch}/{name}")
        got = silence.silence_alerts(spark, f"{scratch}/{name}", "2025-03-18").orderBy("company_id", "raised_on").collect()
        assert [tuple(r) for r in got] == want
