"""Fetch raw usage API pages on the executors, many request days and shards in parallel.

Each (shard, request day) is one unit of work: its pages are requested in
order from 1 until a page whose ``usage`` array is empty, absent, null or
unreadable, and every request is retried a bounded number of times on a
non-200 answer, waiting as a rate limit asks.  Units are spread over tasks
with ``mapInPandas``, so a long backfill is fetched by many executors at once
and no body passes through the driver.

The network call itself is a *transport*: a picklable callable
``transport(shard, day, page, token) -> (status, body, retry_after_seconds)``.
:class:`HttpTransport` talks to a real endpoint.
"""

from __future__ import annotations

import datetime as dt
import email.utils
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from churnwise.functions.columns import as_date

PAGE_SCHEMA = "shard string, ds date, page int, body string"

Transport = Callable[[str, dt.date, int, str], tuple[int, "str | None", "float | None"]]


class FetchError(RuntimeError):
    """A request day never answered successfully, or the token is missing."""


class HttpTransport:
    """GET ``<base_url>?shard=<shard>&date=<yyyy-mm-dd>&page=<n>`` with a bearer token."""

    def __init__(self, base_url: str, timeout_seconds: float = 60.0):
        self.base_url = base_url
        self.timeout_seconds = timeout_seconds

    def __call__(self, shard: str, day: dt.date, page: int, token: str):
        query = urllib.parse.urlencode({"shard": shard, "date": day.isoformat(), "page": page})
        request = urllib.request.Request(f"{self.base_url}?{query}",
                                         headers={"Authorization": f"Bearer {token}"})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_seconds) as answer:
                return answer.status, answer.read().decode("utf-8"), None
        except urllib.error.HTTPError as failed:
            body = failed.read().decode("utf-8", "replace")
            return failed.code, body, retry_after_seconds(failed.headers.get("Retry-After"), body)


def retry_after_seconds(header: str | None, body: str | None) -> float | None:
    """The wait a rate-limited answer asks for: its ``Retry-After`` header, given in
    seconds or as a date, else a numeric ``retry_after`` in its JSON body, else None."""
    if header:
        try:
            return float(header)
        except ValueError:
            pass
        try:
            until = email.utils.parsedate_to_datetime(header)
            return max((until - dt.datetime.now(until.tzinfo)).total_seconds(), 0.0)
        except ValueError:
            pass
    try:
        value = json.loads(body).get("retry_after") if body else None
    except (ValueError, AttributeError):
        return None
    return float(value) if isinstance(value, (int, float)) else None


def is_last_page(body: str | None) -> bool:
    """True when a page's ``usage`` array is empty, absent, null or unreadable."""
    try:
        usage = json.loads(body).get("usage") if body is not None else None
    except (ValueError, AttributeError):
        return True
    return not isinstance(usage, list) or len(usage) == 0


def fetch_day(transport: Transport, shard: str, day: dt.date, token: str, max_attempts: int = 5,
              max_wait_seconds: float = 60.0) -> Iterator[tuple[str, dt.date, int, str]]:
    """Yield ``(shard, day, page, body)`` for each page of one shard and day, the last
    page included.  Raise :class:`FetchError` when a page never answers 200.

    Timeouts and connection errors are retried like failed answers.  A wait that the
    API asks for is kept in full; ``max_wait_seconds`` bounds only the fetcher's own.
    """
    page = 1
    while True:
        for attempt in range(max_attempts):
            try:
                status, body, retry_after = transport(shard, day, page, token)
            except (OSError, http.client.HTTPException) as failed:
                status, body, retry_after = type(failed).__name__, None, None
            if status == 200:
                break
            if attempt + 1 < max_attempts:
                time.sleep(min(2.0 ** attempt, max_wait_seconds) if retry_after is None else retry_after)
        else:
            raise FetchError(f"shard {shard} day {day} page {page}: no successful answer "
                             f"after {max_attempts} attempts (last status {status})")
        yield shard, day, page, body
        if is_last_page(body):
            return
        page += 1


def fetch_usage(spark: SparkSession, transport: Transport, shards: list[str], start, end, token: str | None,
                max_attempts: int = 5, max_wait_seconds: float = 60.0,
                parallelism: int | None = None) -> DataFrame:
    """One row per fetched page ``(shard, ds, page, body)`` for request days ``start`` to
    ``end`` and every shard.  Fails before any request when ``token`` is empty."""
    if not token:
        raise FetchError("no API token given")
    start, end = as_date(start), as_date(end)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)] if start <= end else []
    requests = [(shard, day) for day in days for shard in shards]
    if not requests:
        return spark.createDataFrame([], PAGE_SCHEMA)
    slots = parallelism or min(len(requests), spark.sparkContext.defaultParallelism * 4)
    units = spark.createDataFrame(requests, "shard string, ds date").repartition(slots)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, day in zip(batch["shard"], batch["ds"]):
                for page in fetch_day(transport, shard, as_date(day), token, max_attempts, max_wait_seconds):
                    yield pd.DataFrame([page], columns=["shard", "ds", "page", "body"])

    return units.mapInPandas(fetch_partition, PAGE_SCHEMA)
