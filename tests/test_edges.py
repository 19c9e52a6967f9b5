"""Edge cases of readers, fetcher and writers, on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from churnwise.operators import rollups
from churnwise.schemas import ROLLUP_SCHEMA
from churnwise.sinks import files, keyed
from churnwise.sources import files as landed, usage_api
from churnwise.streaming import events

DAY = dt.date(2025, 3, 18)


def test_crm_csv_with_standard_quoting(spark, tmp_path):
    (tmp_path / "crm_2025-01-07.csv").write_text(
        "company_id,name,country,industry_tag,last_contact_at\n"
        '1,"O""Neil, Inc",US,,\n2,back\\,"",x,2025-01-01 10:00:00\n3,"two\nlines",DE,y,\n')
    rows = {r["company_id"]: r for r in landed.read_crm_csv(spark, str(tmp_path)).collect()}
    assert [rows[i]["name"] for i in "123"] == ['O"Neil, Inc', "back\\", "two\nlines"]
    assert rows["1"]["industry_tag"] is None and rows["2"]["country"] == ""


@pytest.mark.parametrize("text", ["[{}] oops", "[1,2]", "{}"])
def test_usage_files_must_be_arrays_of_objects(spark, tmp_path, text):
    (tmp_path / "usage_2025-01-07.json").write_text(text)
    with pytest.raises(PySparkException):
        landed.read_usage_json_arrays(spark, str(tmp_path)).collect()


def test_fetch_waits_as_asked_and_retries_timeouts(monkeypatch):
    waits, answers = [], [(429, None, 120.0), TimeoutError(), (200, "{}", None)]
    monkeypatch.setattr(usage_api.time, "sleep", waits.append)

    def transport(*_):
        answer = answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return answer

    assert len(list(usage_api.fetch_day(transport, "s", DAY, "token"))) == 1
    assert waits == [120.0, 2.0]
    later = (dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=90)).strftime("%a, %d %b %Y %H:%M:%S GMT")
    assert 80 < usage_api.retry_after_seconds(later, None) <= 90


def test_replaced_partitions_are_computed_once(spark, tmp_path):
    counted = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counted.add(len(batch))
            yield batch

    rows = spark.range(40, numPartitions=4).select("id", F.date_add(F.lit(DAY), (F.col("id") % 2).cast("int")).alias("ds"))
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    files.overwrite_partitions(rows.mapInPandas(count, rows.schema), str(tmp_path), "ds", days=days)
    assert counted.value == 40
    assert {p.name: len([*p.glob("part-*")]) for p in tmp_path.glob("ds=*")} == {
        "ds=2025-03-18": 1, "ds=2025-03-19": 1, "ds=2025-03-20": 1}


def test_all_offending_keys_are_reported(spark):
    rows = spark.range(25).select(F.explode(F.array("id", "id")).alias("id"))
    with pytest.raises(keyed.KeyViolationError) as refused:
        keyed.check_batch_keys(rows, ["id"])
    assert refused.value.violations.count() == 25


def test_each_bucket_is_one_file(spark, tmp_path):
    rows = spark.range(200, numPartitions=4).select((F.col("id") % 50).cast("string").alias("company_id"),
                                                    F.lit(DAY).alias("date"))
    files.write_clustered(rows, "one_file_a_bucket", str(tmp_path / "t"), 8)
    assert len([*(tmp_path / "t").glob("part-*")]) <= 8


def test_a_large_company_fills_several_files_of_its_bucket(spark, tmp_path):
    rows = spark.range(1000, numPartitions=4).select(
        F.when(F.col("id") % 10 > 0, "large").otherwise(F.col("id").cast("string")).alias("company_id"),
        F.date_add(F.lit(DAY), (F.col("id") % 97).cast("int")).alias("date"), "id")
    files.write_clustered(rows, "several_files_a_bucket", str(tmp_path / "t"), 8, rows_per_task=200)
    buckets = {}
    for part in sorted((tmp_path / "t").glob("part-*")):
        found = [tuple(r) for r in spark.read.parquet(str(part)).select("company_id", "date").collect()]
        buckets.setdefault(part.name.split("_")[-1], []).append(found)
    assert max(len(found) for parts in buckets.values() for found in parts) < 400
    assert max(len(parts) for parts in buckets.values()) > 2
    for parts in buckets.values():
        together = [row for found in parts for row in found]
        assert together == sorted(together)
    back = spark.table("several_files_a_bucket")
    assert sorted(r.id for r in back.select("id").collect()) == [*range(1000)]
    assert back.where("company_id = 'large'").count() == 900


def test_events_of_one_company_are_dealt_evenly_with_their_repeats(spark):
    once = spark.range(3000).select(F.lit("c").alias("company_id"), F.lit(DAY).alias("date"),
                                    F.col("id").alias("event_id"), F.lit(1).alias("events"))
    dealt = rollups.dealt_by_event(once.unionByName(once), rows_per_task=200).select(
        "event_id", F.spark_partition_id().alias("task"))
    assert dealt.groupBy("task").count().agg(F.max("count")).first()[0] < 400
    assert dealt.distinct().count() == 3000
    assert [r.events for r in rollups.distinct_event_totals(once.unionByName(once)).collect()] == [3000]


def test_bucket_count_outlives_a_restart(spark, tmp_path):
    state, rollup = str(tmp_path / "state"), str(tmp_path / "rollup")
    rows = lambda first, n: spark.range(first, first + n).select(
        F.lit("c").alias("company_id"), F.lit(DAY).alias("date"), F.col("id").alias("event_id"), F.lit(1).alias("events"))
    events.merge_event_batch(rows(0, 5), state, rollup, 1)
    events.merge_event_batch(rows(5, 1), state, rollup, 4)
    assert [tuple(r) for r in events.read_rollup(spark, rollup).select("company_id", "events").collect()] == [("c", 6)]
    assert set(ROLLUP_SCHEMA.fieldNames()) == {"company_id", "date", "events"}


def test_merged_events_are_gathered_by_partition_only_once(spark, tmp_path, monkeypatch):
    """The staged rows lie as they were dealt; also events without a company or a date are kept."""
    state, rollup, staged = str(tmp_path / "state"), str(tmp_path / "rollup"), []
    monkeypatch.setattr(events, "remove_scratch", lambda _, path: staged.extend(os.listdir(path)))
    schema = "company_id string, date date, event_id long, events int"
    for batch in ([("c", DAY, 1, 5), ("c", None, 2, 1), (None, DAY, 3, None), ("c", DAY, 1, 5)],
                  [("c", DAY, 1, 2), ("c", DAY, 4, 1), ("c", None, 5, 3)]):
        events.merge_event_batch(spark.createDataFrame(batch, schema), state, rollup, 2)
    assert staged and not [name for name in staged if "=" in name]
    assert {(r.company_id, r.date, r.events) for r in events.read_rollup(spark, rollup).collect()} == {
        ("c", DAY, 6), ("c", None, 4), (None, DAY, None)}
