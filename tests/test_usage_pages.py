"""The streaming usage API source: what it asks for, stores and logs, also across failures and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from churnwise.sources import usage_pages
from churnwise.sources.usage_api import FetchError

FIRST, SECOND = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


class CountingApi:
    """A made-up API with two full pages a day that notes each request as a file.

    Each first request for page 2 is rate-limited; shard ``b`` breaks down at page 3 while a file named ``down`` exists.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, shard, day, page, token):
        asked = sum(name.startswith(f"{shard} {day} {page} ") for name in os.listdir(self.folder))
        open(f"{self.folder}/{shard} {day} {page} {uuid.uuid4().hex}", "w").close()
        if page == 2 and not asked:
            return 429, None, 0.0
        if shard == "b" and page == 3 and os.path.exists(f"{self.folder}/down"):
            raise RuntimeError("broken on purpose")
        return 200, json.dumps({"usage": [{"company_id": "C1"}] * 3 if page < 3 else []}), None


def follow(spark, api, days, scratch):
    rows = usage_pages.follow_usage(spark, api, days, "made-up token", f"{scratch}/pages", max_wait_seconds=0)
    (rows.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True)
     .start(f"{scratch}/log").awaitTermination())
    return sorted(tuple(r)[:7] for r in spark.read.schema(usage_pages.LOG_SCHEMA).parquet(f"{scratch}/log").collect())


def test_restarts_ask_for_no_answered_page_again(spark, scratch):
    requests = f"{scratch}/requests"
    os.mkdir(requests)
    api, days = CountingApi(requests), [("a", FIRST), ("b", FIRST)]
    open(f"{requests}/down", "w").close()
    with pytest.raises(Exception, match="broken on purpose"):
        follow(spark, api, days, scratch)
    os.remove(f"{requests}/down")
    log = follow(spark, api, days, scratch)
    assert log == [(shard, FIRST, 3, 4, 1, 0, 6) for shard in "ab"]
    log = follow(spark, api, [*days, ("a", SECOND)], scratch)
    assert log == sorted([("a", FIRST, 3, 4, 1, 0, 6), ("b", FIRST, 3, 4, 1, 0, 6), ("a", SECOND, 3, 4, 1, 0, 6)])
    asked = [name.rpartition(" ")[0] for name in os.listdir(requests)]
    assert all(asked.count(f"{shard} {day} {page}") == (2 if page == 2 else 1)
               for shard, day in [("a", FIRST), ("a", SECOND), ("b", FIRST)] for page in (1, 2, 3) if (shard, page) != ("b", 3))
    stored = usage_pages.stored_pages(spark, f"{scratch}/pages")
    assert stored.count() == stored.select("shard", "ds", "page").distinct().count() == 9


def test_a_day_without_an_answer_stays_unfinished(tmp_path):
    answers = iter([(200, '{"usage": [1]}', None), (500, None, 0.0), (429, None, 0.0)])
    row = usage_pages.follow_day(lambda *_: next(answers), usage_pages.PageFolder(str(tmp_path)), "a/ü", FIRST, "t", 2)
    assert row == ("a/ü", FIRST, 1, 3, 1, 1, 1, None)


def test_no_request_without_a_token(spark, scratch):
    with pytest.raises(FetchError):
        usage_pages.follow_usage(spark, None, [("a", FIRST)], None, scratch)
