"""A paged JSON feed as a Spark data source.

The feed serves JSON arrays of records by limit/offset pages, as open-data
portals do.  Each page is one input partition, so pages are fetched in
parallel on the executors.  A page is retried with doubling back-off; a page
that still fails raises an error instead of looking like the end of the data.

Options:
    url         page address with ``{offset}`` and ``{limit}`` placeholders
                (``http(s)://`` or ``file://``)
    page_size   records per page (default 1000)
    start       first offset (default 0)
    max_rows    rows to read, rounded up to whole pages; 0 reads pages until
                one has fewer records than ``page_size`` (default 0)
    attempts    fetch attempts per page (default 5)
    backoff     first back-off in seconds, doubled after each failure (default 2)

Rows are ``(offset, record, seconds)`` with the record as JSON text and the time its page took; ``parse_records``
types them with a declared schema.
"""

from __future__ import annotations

import json
import time
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from ..schemas import RAW_FEED_SCHEMA


class PageRange(InputPartition):
    def __init__(self, first: int, pages: int):
        self.first = first
        self.pages = pages


def fetch_page(url: str, attempts: int, backoff: float) -> list:
    delay = backoff
    last = None
    for attempt in range(attempts):
        try:
            with urllib.request.urlopen(url, timeout=60) as resp:
                body = resp.read().decode("utf-8")
            data = json.loads(body) if body.strip() else []
            if not isinstance(data, list):
                raise ValueError(f"page {url} is not a JSON array")
            return data
        except Exception as exc:  # retried below, then re-raised
            last = exc
            if attempt + 1 < attempts:
                time.sleep(delay)
                delay *= 2
    raise RuntimeError(f"page {url} failed after {attempts} attempts") from last


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 1000))
        self.start = int(options.get("start", 0))
        self.max_rows = int(options.get("max_rows", 0))
        self.attempts = int(options.get("attempts", 5))
        self.backoff = float(options.get("backoff", 2))

    def partitions(self):
        if self.max_rows > 0:
            pages = -(-self.max_rows // self.page_size)
            return [PageRange(self.start + i * self.page_size, 1) for i in range(pages)]
        # Unbounded: one reader walks the pages until a short page.
        return [PageRange(self.start, 0)]

    def read(self, partition: PageRange):
        offset = partition.first
        remaining = partition.pages
        while True:
            url = self.url.format(offset=offset, limit=self.page_size)
            began = time.monotonic()
            records = fetch_page(url, self.attempts, self.backoff)
            seconds = time.monotonic() - began
            for r in records:
                yield (offset, json.dumps(r, ensure_ascii=False), seconds)
            if remaining == 1 or len(records) < self.page_size:
                return
            remaining = max(remaining - 1, 0)
            offset += self.page_size


class PagedFeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return "offset bigint, record string, seconds double"

    def reader(self, schema) -> PagedFeedReader:
        return PagedFeedReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("paged_feed")`` available; the source ships to the
    Python workers with the job."""
    from pyspark import cloudpickle
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedFeedSource)


def read_paged(spark: SparkSession, url: str, start: int = 0, max_rows: int = 0, page_size: int = 1000,
               attempts: int = 5, backoff: float = 2.0) -> DataFrame:
    register(spark)
    return (spark.read.format("paged_feed").option("url", url).option("start", start)
            .option("max_rows", max_rows).option("page_size", page_size).option("attempts", attempts)
            .option("backoff", backoff).load())


def parse_records(pages: DataFrame, schema: StructType = RAW_FEED_SCHEMA) -> DataFrame:
    """Feed records typed with a declared schema (fields absent from a record are NULL)."""
    return pages.select("offset", F.from_json("record", schema).alias("r")).select("offset", "r.*")
