"""Behaviour the reference SQL cannot state: failures, retries, refusals, idempotent
reruns and streaming restarts, on small inputs built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from churnwise.operators import activity as A
from churnwise.operators import snapshots
from churnwise.plans import daily
from churnwise.schemas import ACTIVITY_KEY, ACTIVITY_SCHEMA, USAGE_SCHEMA
from churnwise.sinks import keyed
from churnwise.sources import files as landed_files
from churnwise.sources import usage_api
from churnwise.streaming import activity as activity_stream
from churnwise.streaming import events as events_stream

D = dt.date
CRM_SCHEMA = ("company_id string, name string, country string, industry_tag string, "
              "last_contact_at timestamp_ntz, load_date date")
# A made-up token for the fake API below.
TOKEN = "made-up-token"


class ScriptedApi:
    """A fake usage API answering from a script: (shard, day, page) -> answers in order."""

    def __init__(self, script):
        self.script = script
        self.asked = Counter()

    def __call__(self, shard, day, page, token):
        assert token == TOKEN
        key = (shard, day.isoformat(), page)
        answers = self.script.get(key, [(404, None)])
        n = self.asked[key]
        self.asked[key] += 1
        status, body = answers[min(n, len(answers) - 1)]
        return status, body, 0.0


def test_fetch_retries_and_stops_at_the_last_page(spark):
    api = ScriptedApi({
        ("s1", "2025-03-18", 1): [(429, '{"error":"rate_limited","retry_after":0}'), (200, '{"usage":[{"a":1}]}')],
        ("s1", "2025-03-18", 2): [(200, '{"usage":[]}')],
        ("s1", "2025-03-18", 3): [(200, '{"usage":[{"never":"asked"}]}')],
        ("s2", "2025-03-18", 1): [(500, "<html>down</html>"), (503, None), (200, "not json")],
    })
    rows = usage_api.fetch_usage(spark, api, ["s1", "s2"], "2025-03-18", "2025-03-18", TOKEN).collect()
    got = sorted((r.shard, r.ds, r.page, r.body) for r in rows)
    assert got == [("s1", D(2025, 3, 18), 1, '{"usage":[{"a":1}]}'), ("s1", D(2025, 3, 18), 2, '{"usage":[]}'),
                   ("s2", D(2025, 3, 18), 1, "not json")]


def test_fetch_fails_without_token_and_on_a_day_that_never_answers(spark):
    api = ScriptedApi({("s1", "2025-03-18", 1): [(503, None)]})
    with pytest.raises(usage_api.FetchError):
        usage_api.fetch_usage(spark, api, ["s1"], "2025-03-18", "2025-03-18", "")
    with pytest.raises(PythonException, match="no successful answer"):
        usage_api.fetch_usage(spark, api, ["s1"], "2025-03-18", "2025-03-18", TOKEN, max_attempts=2).collect()
    assert usage_api.fetch_usage(spark, api, ["s1"], "2025-03-19", "2025-03-18", TOKEN).count() == 0


def test_bucket_count_grows_with_rows_per_date():
    assert events_stream.buckets_for(0) == 1
    assert events_stream.buckets_for(300) == 1
    assert events_stream.buckets_for(5_000_000_000) == 250


def test_retry_after_is_read_from_header_or_body():
    assert usage_api.retry_after_seconds("7", None) == 7.0
    assert usage_api.retry_after_seconds(None, '{"error":"rate_limited","retry_after":30}') == 30.0
    assert usage_api.retry_after_seconds(None, "<html>") is None


def test_usage_json_array_files(spark, scratch):
    folder = os.path.join(scratch, "usage")
    os.makedirs(folder)
    with open(os.path.join(folder, "usage_2025-01-01.json"), "w") as f:
        f.write('[{"company_id":" Cmp-1 ","date":"2024-12-31","active_users":null,"events":3},\n'
                '{"company_id":" Cmp-1 ","date":"2024-12-31","active_users":null,"events":3}]')
    with open(os.path.join(folder, "usage_2025-01-02.json"), "w") as f:
        f.write("[]")
    rows = landed_files.read_usage_json_arrays(spark, folder).collect()
    assert [tuple(r) for r in rows] == [(" Cmp-1 ", D(2024, 12, 31), None, 3, D(2025, 1, 1))] * 2
    with open(os.path.join(folder, "usage_2025-01-03.json"), "w") as f:
        f.write('{"usage": []}')
    with pytest.raises(SparkRuntimeException, match="not a JSON array"):
        landed_files.read_usage_json_arrays(spark, folder).collect()


def test_crm_csv_with_another_header_fails(spark, scratch):
    folder = os.path.join(scratch, "crm")
    os.makedirs(folder)
    with open(os.path.join(folder, "crm_2025-01-06.csv"), "w") as f:
        f.write("company_id,name,country,industry,last_contact_at\nCMP-1,A,us,saas,2025-01-01 10:00:00\n")
    with pytest.raises(Exception, match="(?i)header|schema|CSV"):
        landed_files.read_crm_csv(spark, folder).collect()


def _activity_rows(spark, rows):
    return spark.createDataFrame(rows, ACTIVITY_SCHEMA)


def _row(day, company, users, at=dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)):
    return (day, company, "Name", "US", "saas", None, users, 1, users, users == 0, at)


def test_insert_refuses_a_batch_with_repeated_keys(spark, scratch):
    target = os.path.join(scratch, "activity")
    bad = _activity_rows(spark, [_row(D(2025, 1, 1), "C1", 1), _row(D(2025, 1, 1), "C1", 2)])
    with pytest.raises(keyed.KeyViolationError):
        keyed.insert_rows(bad, target, ACTIVITY_KEY, "activity_date", ACTIVITY_SCHEMA)
    assert not os.path.exists(target)
    good = _activity_rows(spark, [_row(D(2025, 1, 1), "C1", 1)])
    keyed.insert_rows(good, target, ACTIVITY_KEY, "activity_date", ACTIVITY_SCHEMA)
    with pytest.raises(keyed.KeyViolationError, match="already present"):
        keyed.insert_rows(good, target, ACTIVITY_KEY, "activity_date", ACTIVITY_SCHEMA)
    assert keyed.read_keyed(spark, target, ACTIVITY_SCHEMA).count() == 1


def test_upsert_new_row_wins_and_rerun_changes_nothing(spark, scratch):
    target = os.path.join(scratch, "activity")
    first = _activity_rows(spark, [_row(D(2025, 1, 1), "C1", 1), _row(D(2025, 1, 2), "C1", 2)])
    keyed.upsert_rows(first, target, ACTIVITY_KEY, "activity_date", ACTIVITY_SCHEMA)
    batch = _activity_rows(spark, [_row(D(2025, 1, 2), "C1", 5), _row(D(2025, 1, 2), "C2", 0)])
    keyed.upsert_rows(batch, target, ACTIVITY_KEY, "activity_date", ACTIVITY_SCHEMA)
    once = sorted(tuple(r) for r in keyed.read_keyed(spark, target, ACTIVITY_SCHEMA).collect())
    keyed.upsert_rows(batch, target, ACTIVITY_KEY, "activity_date", ACTIVITY_SCHEMA)
    twice = sorted(tuple(r) for r in keyed.read_keyed(spark, target, ACTIVITY_SCHEMA).collect())
    assert once == twice
    assert [(r[0], r[1], r[6]) for r in once] == [(D(2025, 1, 1), "C1", 1), (D(2025, 1, 2), "C1", 5),
                                                 (D(2025, 1, 2), "C2", 0)]


def test_daily_run_writes_nothing_when_a_body_is_unreadable(spark, scratch):
    folders = daily.RunFolders(*(os.path.join(scratch, n) for n in
                                 ("crm_files", "crm_staging", "landing", "quarantine", "target")))
    os.makedirs(folders.crm_files)
    bodies = spark.createDataFrame([
        ("s1", D(2025, 3, 18), 1, '{"usage":[{"company_id":"C1","date":"2025-03-18","active_users":1,"events":2}]}'),
        ("s1", D(2025, 3, 19), 1, '{"usage":null}'),
    ], usage_api.PAGE_SCHEMA)
    usage = spark.createDataFrame([], USAGE_SCHEMA)
    with pytest.raises(daily.RunFailed) as failed:
        daily.run_daily(spark, folders, bodies, usage, "2025-03-18", "2025-03-19")
    assert failed.value.day == D(2025, 3, 19)
    for path in (folders.crm_staging, folders.landing, folders.quarantine, folders.target):
        assert not os.path.exists(path)


def _arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


FACT_SCHEMA = "company_id string, date date, event_id long, events int"


def test_event_stream_survives_restarts_and_late_rows(spark, scratch):
    arrivals, state, rollup, checkpoint = (os.path.join(scratch, n) for n in ("in", "state", "rollup", "cp"))
    waves = [
        [("C1", D(2025, 1, 1), 1, 5), ("C1", D(2025, 1, 1), 1, 5), ("C1", D(2025, 1, 1), 2, None),
         (None, D(2025, 1, 1), 3, 4)],
        [("C1", D(2025, 1, 1), 1, 9), ("C2", D(2025, 1, 2), 4, None)],
        [("C1", D(2024, 12, 20), 5, 7), ("C1", D(2025, 1, 1), 1, 2), (None, D(2025, 1, 1), 6, 1)],
    ]
    seen = []
    for wave in waves:
        _arrive(spark, wave, FACT_SCHEMA, arrivals)
        seen += wave
        source = spark.readStream.schema(FACT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(arrivals)
        events_stream.start_event_rollup(source, state, rollup, checkpoint, buckets=3).awaitTermination()
    # Brute force: greatest events per event id (None lowest), summed per company-day.
    best = {}
    for company, day, event_id, events in seen:
        key = (company, day, event_id)
        if key not in best or (events is not None and (best[key] is None or events > best[key])):
            best[key] = events
    expected = {}
    for (company, day, _), events in best.items():
        total = expected.get((company, day))
        expected[(company, day)] = total if events is None else (total or 0) + events
    got = {(r.company_id, r.date): r.events for r in events_stream.read_rollup(spark, rollup).collect()}
    assert got == expected
    source = spark.readStream.schema(FACT_SCHEMA).parquet(arrivals)
    events_stream.start_event_rollup(source, state, rollup, checkpoint, buckets=3).awaitTermination()
    again = {(r.company_id, r.date): r.events for r in events_stream.read_rollup(spark, rollup).collect()}
    assert again == expected


def test_activity_stream_equals_the_batch_table(spark, scratch):
    names = ("in", "staging", "quarantine", "target", "cp")
    arrivals, staging, quarantine, target, checkpoint = (os.path.join(scratch, n) for n in names)
    crm = spark.createDataFrame([("C1", "One", "US", "saas", None, D(2025, 1, 6))],
                                "company_id string, name string, country string, industry_tag string, "
                                "last_contact_at timestamp_ntz, load_date date")
    waves = [
        [("C1", D(2025, 1, 1), 3, 1, D(2025, 1, 1)), ("C1", D(2025, 1, 2), 0, 0, D(2025, 1, 2)),
         (None, D(2025, 1, 2), 1, 1, D(2025, 1, 2)), ("C2", None, 1, 1, D(2025, 1, 2))],
        [("C1", D(2025, 1, 9), 0, 0, D(2025, 1, 9)), ("C2", D(2025, 1, 3), 2, 2, D(2025, 1, 9))],
        # A late correction of an early day, and an exact repeat.
        [("C1", D(2025, 1, 1), 0, 0, D(2025, 1, 10)), ("C1", D(2025, 1, 9), 0, 0, D(2025, 1, 9))],
    ]
    everything = []
    for wave in waves:
        _arrive(spark, wave, USAGE_SCHEMA, arrivals)
        everything += wave
        source = spark.readStream.schema(USAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(arrivals)
        activity_stream.start_activity_refresh(source, crm, staging, quarantine, target, checkpoint,
                                               dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)).awaitTermination()
    usage = spark.createDataFrame(everything, USAGE_SCHEMA)
    batch = A.activity_calendar(snapshots.usage_latest_per_day(usage), crm, "latest",
                                dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc))
    got = Counter(tuple(r) for r in activity_stream.read_target(spark, target).collect())
    assert got == Counter(tuple(r) for r in batch.collect())
    assert spark.read.parquet(quarantine).where(F.col("reason").isNotNull()).count() == 2


def test_catalog_tables_keep_their_rows_and_default_the_load_time(spark, scratch):
    from churnwise.sinks import catalog
    database, place = "churnwise_catalog_test", os.path.join(scratch, "db")
    names = catalog.create_tables(spark, database, place)
    row = spark.createDataFrame([(D(2025, 1, 1), "C1", 3)], "activity_date date, company_id string, active_users int")
    catalog.append_to_table(row, database, catalog.ACTIVITY_TABLE)
    assert catalog.create_tables(spark, database, place) == names
    row = spark.table(f"{database}.{catalog.ACTIVITY_TABLE}").collect()[0]
    assert row.company_id == "C1" and row.record_loaded_at is not None
    empty = catalog.profile_tables(spark, database, [catalog.USAGE_TABLE]).collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, 0)] * 4
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_month_rebuild_replaces_its_month_only(spark, scratch):
    from churnwise.plans.tables import rebuild_activity_months
    usage = spark.createDataFrame([("C1", D(2025, 1, 30), 5, 1), ("C1", D(2025, 2, 2), 0, 1), ("C1", D(2025, 2, 9), 0, 1)],
                                  "company_id string, date date, active_users int, events int")
    crm = spark.createDataFrame([], CRM_SCHEMA)
    target = os.path.join(scratch, "activity")
    rebuild_activity_months(usage, crm, target)
    rebuild_activity_months(usage.where("active_users = 0 and date < '2025-02-05' or active_users > 0"), crm, target,
                            "2025-02-01", "2025-02-28")
    rows = keyed.read_keyed(spark, target, ACTIVITY_SCHEMA).select("activity_date", "active_users_7d").collect()
    assert sorted(map(tuple, rows)) == [(D(2025, 1, 30), 5), (D(2025, 2, 2), 5)]


def test_monitored_runs_hold_back_failed_days(spark, scratch):
    from churnwise.plans.monitored import MonitoredFolders, run_monitored
    folders = MonitoredFolders(*(os.path.join(scratch, n) for n in ("staging", "quarantine", "activity", "alerts", "runs")))
    usage = spark.createDataFrame([("C1", D(2025, 3, 1), 1, 1, D(2025, 3, 1)), ("C1", D(2025, 3, 2), 1, 1, D(2025, 3, 2)),
                                   (None, D(2025, 3, 2), 1, 1, D(2025, 3, 2)), ("C1", D(2025, 3, 3), 1, 1, D(2025, 3, 3)),
                                   ("C1", D(2025, 3, 5), 1, 1, D(2025, 3, 5))], USAGE_SCHEMA)
    # A made-up unreadable answer for the last day.
    bodies = spark.createDataFrame([("s1", D(2025, 3, 5), 1, "<html>")], usage_api.PAGE_SCHEMA)
    for _ in range(2):
        runs = run_monitored(spark, usage, bodies, spark.createDataFrame([], CRM_SCHEMA), folders, "2025-03-02", "2025-03-05")
        assert [(r.records, r.failed_check, r.target_rows) for r in runs.orderBy("ds").collect()] == [
            (2, None, 2), (1, "volume_drop", 2), (0, "no_records", 2), (1, "unreadable_body", 2)]
        dates = {r.activity_date for r in keyed.read_keyed(spark, folders.activity, ACTIVITY_SCHEMA).collect()}
        assert dates == {D(2025, 3, 1), D(2025, 3, 2)}
        assert spark.read.parquet(folders.alerts).count() == 3
        assert spark.read.parquet(folders.quarantine).count() == 1


def test_daily_run_quarantines_lands_upserts_and_reruns_unchanged(spark, scratch):
    folders = daily.RunFolders(*(os.path.join(scratch, n) for n in
                                 ("crm_files", "crm_staging", "landing", "quarantine", "target")))
    os.makedirs(folders.crm_files)
    # Made-up CRM snapshot; the second line repeats the company with a later contact.
    with open(os.path.join(folders.crm_files, "crm_2025-03-17.csv"), "w") as f:
        f.write("company_id,name,country,industry_tag,last_contact_at\n"
                "C1, One ,us,SaaS,2025-03-01 09:00:00\nC1, One ,us,SaaS,2025-03-02 09:00:00\n")
    bodies = spark.createDataFrame([
        ("s1", D(2025, 3, 18), 1, '{"usage":[{"company_id":"C1","date":"2025-03-18","active_users":0,"events":0},'
                                  '{"company_id":null,"date":"2025-03-18","active_users":4,"events":1}]}'),
        ("s1", D(2025, 3, 18), 2, '{"usage":[]}'),
    ], usage_api.PAGE_SCHEMA)
    usage = spark.createDataFrame([("C1", D(2025, 3, 12), 5, 9, D(2025, 3, 12)),
                                   ("C1", D(2025, 3, 17), 0, 0, D(2025, 3, 17))], USAGE_SCHEMA)
    loaded_at = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    touched = daily.run_daily(spark, folders, bodies, usage, "2025-03-18", loaded_at=loaded_at)
    assert touched == [D(2025, 3, 18) + dt.timedelta(days=k) for k in range(7)]
    first = sorted(tuple(r) for r in keyed.read_keyed(spark, folders.target, ACTIVITY_SCHEMA).collect())
    assert [(r[0], r[1], r[2], r[8], r[9]) for r in first] == [(D(2025, 3, 18), "C1", " One ", 5, False)]
    assert [(r.company_id, r.reason) for r in spark.read.parquet(folders.quarantine).collect()] == [
        (None, "null_company_id")]
    daily.run_daily(spark, folders, bodies, usage, "2025-03-18", loaded_at=loaded_at)
    again = sorted(tuple(r) for r in keyed.read_keyed(spark, folders.target, ACTIVITY_SCHEMA).collect())
    assert again == first
    assert spark.read.parquet(folders.quarantine).count() == 1


def test_backfill_loads_crm_files_once_and_stops_at_the_failing_day(spark, scratch, monkeypatch):
    folders = daily.RunFolders(*(os.path.join(scratch, n) for n in
                                 ("crm_files", "crm_staging", "landing", "quarantine", "target")))
    os.makedirs(folders.crm_files)
    with open(os.path.join(folders.crm_files, "crm_2025-03-17.csv"), "w") as f:  # a made-up CRM snapshot
        f.write("company_id,name,country,industry_tag,last_contact_at\nC1,One,us,SaaS,2025-03-01 09:00:00\n")
    record = '{{"usage":[{{"company_id":"C1","date":"2025-03-{}","active_users":1,"events":2}}]}}'
    bodies = spark.createDataFrame([("s1", D(2025, 3, 18), 1, record.format(18)), ("s1", D(2025, 3, 19), 1, record.format(19)),
                                    ("s1", D(2025, 3, 20), 1, "not JSON")], usage_api.PAGE_SCHEMA)
    loads, load = [], daily.load_crm
    monkeypatch.setattr(daily, "load_crm", lambda *args: loads.append(args) or load(*args))
    stopped = daily.backfill(spark, folders, bodies, spark.createDataFrame([], USAGE_SCHEMA), "2025-03-18", "2025-03-21")
    assert stopped == D(2025, 3, 20) and len(loads) == 1
    rows = keyed.read_keyed(spark, folders.target, ACTIVITY_SCHEMA).collect()
    assert sorted((r["activity_date"], r["company_name"], r["active_users_7d"]) for r in rows) == [
        (D(2025, 3, 18), "One", 1), (D(2025, 3, 19), "One", 2)]
