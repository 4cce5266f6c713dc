"""Fetch a paged events API into stored responses, as a Spark data source.

One count request (page 0, page size 1) on the driver reads ``TotalCount``
and plans ceil(TotalCount / page_size) pages. Executors then fetch the pages,
several partitions in parallel, each page retried up to ``retries`` more
times after a failed or cut-off response. Every attempt becomes one row with
the layout of :data:`conflictlake.schema.API_PAGE_SCHEMA`, so the landing job
(:func:`conflictlake.plans.ingest.land_history`) checks and lands fetched
pages exactly as it does stored ones; a page that never succeeds fails the
landing by name instead of being skipped.

``url`` is a template with ``{version}``, ``{page_size}`` and ``{page}``;
any scheme ``urllib`` opens works, ``file://`` included.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import math
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from conflictlake.schema import API_PAGE_SCHEMA


def fetch(url: str, timeout: float) -> tuple[int, str | None]:
    """(status, body) of one request; HTTP errors give their status and error page."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return getattr(response, "status", None) or 200, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", "replace") if err.fp is not None else None
        return err.code, body
    except (OSError, http.client.HTTPException, UnicodeDecodeError) as err:
        return 599, str(err)


def _complete(status: int, body: str | None) -> bool:
    if status != 200 or body is None:
        return False
    try:
        return isinstance(json.loads(body).get("Result"), list)
    except (ValueError, AttributeError):
        return False


class _Pages(InputPartition):
    def __init__(self, pages: list[int]):
        super().__init__(pages)
        self.pages = pages


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.version = options["api_version"]
        self.page_size = int(options.get("page_size", 10000))
        self.retries = int(options.get("retries", 1))
        self.timeout = float(options.get("timeout", 60))
        self.partitions_wanted = int(options.get("partitions", 16))

    def _url(self, page: int, size: int) -> str:
        return self.url.format(version=self.version, page_size=size, page=page)

    def partitions(self):
        status, body = fetch(self._url(0, 1), self.timeout)
        if not _complete(status, body):
            raise RuntimeError(f"count request for release {self.version} failed with {status}")
        total = int(json.loads(body)["TotalCount"])
        pages = list(range(math.ceil(total / self.page_size)))
        n = max(1, min(self.partitions_wanted, len(pages)))
        return [_Pages(pages[i::n]) for i in range(n)] if pages else [_Pages([])]

    def read(self, partition: _Pages) -> Iterator[tuple]:
        for page in partition.pages:
            url = self._url(page, self.page_size)
            for attempt in range(1, self.retries + 2):
                status, body = fetch(url, self.timeout)
                # Unique per (page, attempt) whatever the number of retries.
                response_id = page * (self.retries + 2) + attempt
                yield (response_id, self.version, page, self.page_size, attempt,
                       dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, url, body)
                if _complete(status, body):
                    break


class PagedApiSource(DataSource):
    """``spark.read.format("paged_api")`` with options url, api_version, page_size,
    retries, timeout and partitions."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self):
        return API_PAGE_SCHEMA

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(dict(self.options))


def fetch_pages(spark: SparkSession, url: str, api_version: str, page_size: int = 10000,
                retries: int = 1, timeout: float = 60, partitions: int = 16) -> DataFrame:
    """Every fetch attempt of every planned page of one release, as stored responses."""
    spark.dataSource.register(PagedApiSource)
    return (spark.read.format("paged_api")
            .option("url", url).option("api_version", api_version)
            .option("page_size", page_size).option("retries", retries)
            .option("timeout", timeout).option("partitions", partitions).load())
