"""The usage API as a streaming source that never asks for an answered page again.

Each shard and request day is one partition of the stream, so executors fetch many days
side by side.  A page is stored as soon as it is answered, in one file of the page folder,
and a stopped, failed or repeated fetch goes on behind the stored pages.  The stream
itself carries one short row per shard and day about how the fetch went; the bodies stay
in the page folder, from where :func:`stored_pages` reads them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import http.client
import json
import time
import urllib.parse
import uuid
from collections.abc import Callable, Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from churnwise.functions.columns import as_date
from churnwise.sources.usage_api import FetchError, Transport, is_last_page

LOG_SCHEMA = ("shard string, ds date, pages long, requests long, rate_limited long, failed long, records long, "
              "completed_at timestamp")
STORED_SCHEMA = "shard string, ds date, page int, statuses array<int>, answered_at timestamp, body string"
_NAME = "usage_pages"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class PageFolder:
    """Answered pages of the API, one JSON file each, in any folder that all executors reach."""

    def __init__(self, folder: str):
        self.folder = folder

    def _place(self, shard: str, day: dt.date, page: int) -> tuple[fs.FileSystem, str]:
        system, root = fs.FileSystem.from_uri(self.folder)
        # The digest keeps shards apart whose names file systems may not tell apart.
        name = f"{urllib.parse.quote(shard, safe='')[:80]}-{hashlib.sha256(shard.encode()).hexdigest()[:12]}"
        return system, f"{root}/{day.isoformat()}/{name}/{page}.json"

    def read(self, shard: str, day: dt.date, page: int) -> dict | None:
        system, path = self._place(shard, day, page)
        if system.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with system.open_input_stream(path) as stored:
            return json.loads(stored.read())

    def write(self, shard: str, day: dt.date, page: int, statuses: list[int], answered_at: dt.datetime, body: str | None) -> dict:
        answer = {"shard": shard, "ds": day.isoformat(), "page": page, "statuses": statuses,
                  "answered_at": answered_at.isoformat(), "body": body}
        system, path = self._place(shard, day, page)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        # Names that start with an underscore are passed over by readers until the page is whole.
        part = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        with system.open_output_stream(part) as stored:
            stored.write(json.dumps(answer).encode())
        system.move(part, path)
        return answer


def follow_day(transport: Transport, pages: PageFolder, shard: str, day: dt.date, token: str, max_attempts: int = 5,
               max_wait_seconds: float = 60.0, clock: Callable[[], dt.datetime] = _now) -> tuple:
    """Request the pages of one shard and day that aren't stored yet, and return the day's row of the log.

    A page is requested until its first answer with status 200, ``max_attempts`` times at
    most.  If it has none by then, the day ends there and stays without ``completed_at``.
    Requests that end without any answer, such as timeouts, aren't counted in the log.
    """
    page, records, statuses = 1, 0, []
    while True:
        answer = pages.read(shard, day, page)
        tried: list[int] = []
        for attempt in range(max_attempts if answer is None else 0):
            try:
                status, body, wait = transport(shard, day, page, token)
                tried.append(status)
            except (OSError, http.client.HTTPException):
                status, body, wait = None, None, None
            if status == 200:
                answer = pages.write(shard, day, page, tried, clock(), body)
                break
            if attempt + 1 < max_attempts:
                time.sleep(min(2.0 ** attempt, max_wait_seconds) if wait is None else wait)
        statuses += tried if answer is None else answer["statuses"]
        last = answer is None or is_last_page(answer["body"])
        if last:
            done = dt.datetime.fromisoformat(answer["answered_at"]) if answer else None
            good, limited = statuses.count(200), statuses.count(429)
            return shard, day, good, len(statuses), limited, len(statuses) - good - limited, records, done
        records += len(json.loads(answer["body"])["usage"])
        page += 1


class _Day(InputPartition):
    def __init__(self, shard: str, day: dt.date):
        self.shard, self.day = shard, day


def follow_usage(spark: SparkSession, transport: Transport, days: list[tuple[str, dt.date]], token: str | None, folder: str,
                 max_attempts: int = 5, max_wait_seconds: float = 60.0, clock: Callable[[], dt.datetime] = _now) -> DataFrame:
    """A streaming DataFrame with one log row per shard and request day of ``days``; pages are stored in ``folder``.

    The stream's checkpoint records up to which request day everything was fetched.  A
    restart may name further days, later than those before; it goes on with these.
    """
    if not token:
        raise FetchError("no API token given")
    wanted = sorted({(as_date(day), shard) for shard, day in days})

    class Reader(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"through": ""}

        def latestOffset(self) -> dict:
            return {"through": wanted[-1][0].isoformat() if wanted else ""}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            return [_Day(shard, day) for day, shard in wanted if start["through"] < day.isoformat() <= end["through"]]

        def read(self, partition: _Day) -> Iterator[tuple]:
            yield follow_day(transport, PageFolder(folder), partition.shard, partition.day, token, max_attempts,
                             max_wait_seconds, clock)

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return _NAME

        def schema(self) -> str:
            return LOG_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return Reader()

    spark.dataSource.register(Source)
    return spark.readStream.format(_NAME).load()


def stored_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All answered pages in a page folder, each once."""
    return spark.read.schema(STORED_SCHEMA).option("recursiveFileLookup", "true").json(folder)
