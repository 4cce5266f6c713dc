"""Download candidate release files as a Spark data source.

Monthly releases are published one file per month and a cumulative file per
year. The driver only names the files; executors download them, one file per
partition, retrying a failed download up to ``retries`` more times. Each file
becomes one row with the layout of :data:`conflictlake.schema.RELEASE_FILE_SCHEMA`
(``declared_rows`` is NULL: a plain download declares no count), so
:func:`conflictlake.plans.ingest.land_releases` parses and lands downloads and
stored files alike. A file that cannot be downloaded fails the job by name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from conflictlake.schema import RELEASE_FILE_SCHEMA
from conflictlake.sources.api_fetch import fetch

# File names of a monthly and of a full-year candidate release.
MONTHLY_FILE = "GEDEvent_v{year}_0_{month}.csv"
FULL_YEAR_FILE = "GEDEvent_v{year}_01_{year}_12.csv"


def release_files(year: int, months: Sequence[int] | None = None) -> list[tuple[str, str]]:
    """(release key, file name) of the monthly releases of ``year``, or of its
    full-year release when ``months`` is absent or empty."""
    if months:
        return [(f"{year}_{m}", MONTHLY_FILE.format(year=year, month=m)) for m in months]
    return [(f"{year}_full", FULL_YEAR_FILE.format(year=year))]


class _File(InputPartition):
    def __init__(self, release: str, name: str):
        super().__init__((release, name))
        self.release, self.name = release, name


class ReleaseFileReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base = options["base_url"]
        self.files = [tuple(item.split("=", 1)) for item in options["files"].split(",")]
        self.retries = int(options.get("retries", 1))
        self.timeout = float(options.get("timeout", 180))

    def partitions(self):
        return [_File(release, name) for release, name in self.files]

    def read(self, partition: _File) -> Iterator[tuple]:
        url = self.base + partition.name
        status, body = 0, None
        for _ in range(self.retries + 1):
            status, body = fetch(url, self.timeout)
            if status == 200 and body is not None:
                break
        if status != 200 or body is None:
            raise RuntimeError(f"release file {url} could not be downloaded (status {status})")
        yield (url, partition.release, partition.name,
               dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), None, body)


class ReleaseFileSource(DataSource):
    """``spark.read.format("release_files")`` with options base_url, files
    ('release=file name' pairs joined by commas), retries and timeout."""

    @classmethod
    def name(cls) -> str:
        return "release_files"

    def schema(self):
        return RELEASE_FILE_SCHEMA

    def reader(self, schema) -> ReleaseFileReader:
        return ReleaseFileReader(dict(self.options))


def download_releases(spark: SparkSession, base_url: str, year: int,
                      months: Sequence[int] | None = None, retries: int = 1,
                      timeout: float = 180) -> DataFrame:
    """The downloaded files of the monthly or full-year releases of ``year``."""
    spark.dataSource.register(ReleaseFileSource)
    files = ",".join(f"{r}={n}" for r, n in release_files(year, months))
    return (spark.read.format("release_files").option("base_url", base_url)
            .option("files", files).option("retries", retries).option("timeout", timeout)
            .load())
