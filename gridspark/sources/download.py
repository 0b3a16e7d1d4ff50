"""Download feed files from the portal in parallel on the executors."""

import hashlib
import logging
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.parse import quote
from urllib.request import urlopen
from uuid import uuid4

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.stamps import from_epoch_seconds
from gridspark.sources.feed import SOURCE_URL_PATTERN, HTTP_OK
from gridspark.storage import files
from gridspark.storage.scratch import materialize

log = logging.getLogger(__name__)

TIMEOUT_SECONDS = 30

_FILES_IN_MEMORY = 32
_RESULT_SCHEMA = (
    "status string, fetched_at timestamp_ntz, http_status int, body string, size_bytes bigint, "
    "sha256 string, error string"
)


def download(
    requests: DataFrame,
    base_url: str,
    landing_folder: str,
    timeout_seconds: float = TIMEOUT_SECONDS,
    connections: int | None = None,
) -> DataFrame:
    """Fetch `base_url/file_name` once per request and write it to the landing folder.

    `base_url` is an HTTP(S) URL or a folder on shared storage, and `file_name` must be unique. At
    most `connections` downloads run concurrently. Failed downloads are recorded without retrying
    and do not affect other requests. The result is materialized, so reading it does not repeat the
    downloads. It has the request columns, followed by `status`, `fetched_at`, `http_status`,
    `body`, `size_bytes`, `sha256` and `error`.
    """
    spark = requests.sparkSession
    is_http = base_url.lower().startswith(("http://", "https://"))
    portal_uri = base_url.rstrip("/") if is_http else files.to_uri(spark, base_url)
    files.make_folder(spark, landing_folder)
    fetch = _make_fetcher(
        portal_uri, is_http, files.to_uri(spark, landing_folder), timeout_seconds
    )
    num_partitions = connections or spark.sparkContext.defaultParallelism
    partitioned = requests.repartition(num_partitions, "file_name")
    results = materialize(
        partitioned.mapInPandas(fetch, f"{requests.schema.toDDL()}, {_RESULT_SCHEMA}")
    )

    failures = results.where(F.col("error").isNotNull()).groupBy("error")
    for error, count, sample_file in failures.agg(
        F.count("*"), F.min("file_name")
    ).collect():
        log.warning(
            "%d files were not downloaded (%s), such as %s", count, error, sample_file
        )
    return results


def _make_fetcher(
    portal_uri: str, is_http: bool, landing: str, timeout_seconds: float
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the `mapInPandas` function as a closure, so executors do not need this package."""

    def read_file(file_name: str) -> tuple[int, bytes]:
        deadline = time.monotonic() + timeout_seconds
        uri = f"{portal_uri}/{quote(file_name, safe='')}"
        if is_http:
            stream = urlopen(uri, timeout=timeout_seconds)
        else:
            fs, path = FileSystem.from_uri(uri)
            stream = fs.open_input_stream(path, compression=None)
        with stream:
            content = bytearray()
            while chunk := stream.read1(1 << 16):
                if time.monotonic() > deadline:
                    raise TimeoutError(file_name)
                content += chunk
            if is_http and stream.length:
                raise ConnectionError(f"{file_name} was cut short")
            return stream.status if is_http else HTTP_OK, bytes(content)

    def write_to_landing(file_name: str, content: bytes) -> None:
        fs, folder = FileSystem.from_uri(landing)
        temp_path = f"{folder}/.{uuid4().hex}.partial"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        fs.move(temp_path, f"{folder}/{quote(file_name, safe='')}")

    def download_file(file_name: str) -> dict:
        status = content = None
        try:
            status, content = read_file(file_name)
            error = None if status == HTTP_OK else f"HTTP {status}"
        except (OSError, ValueError, HTTPException) as exc:
            status = getattr(exc, "status", None)
            error = f"HTTP {status}" if status else type(exc).__name__
        # Landing storage errors are not portal failures, so let them propagate and fail the task.
        if error is None:
            write_to_landing(file_name, content)
        return {
            "status": "unavailable" if error else "downloaded",
            "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
            "http_status": status,
            "body": None if error else content.decode(errors="replace"),
            "size_bytes": None if error else len(content),
            "sha256": None if error else hashlib.sha256(content).hexdigest(),
            "error": error,
        }

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_IN_MEMORY):
                requests = batch.iloc[start : start + _FILES_IN_MEMORY].to_dict(
                    "records"
                )
                yield pd.DataFrame(
                    [{**row, **download_file(row["file_name"])} for row in requests]
                )

    return fetch_partition


def to_responses(results: DataFrame, base_url: str) -> DataFrame:
    """Convert download results for `list_expected_files` to the download log schema."""
    return results.select(
        F.xxhash64("file_name", "fetched_at").alias("fetch_id"),
        "region_id",
        "source_month",
        F.concat(F.lit(f"{base_url.rstrip('/')}/"), "file_name").alias("source_url"),
        "fetched_at",
        "http_status",
        "body",
    )


def read_landing(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Read existing feed files from a landing folder into the download log schema.

    The region and month are parsed from the file name, and `fetched_at` is its modification time.
    """
    files_df = spark.read.format("binaryFile").load(landing_folder)
    return files_df.where(F.col("path").rlike(SOURCE_URL_PATTERN)).select(
        F.xxhash64("path", "modificationTime").alias("fetch_id"),
        F.regexp_extract("path", SOURCE_URL_PATTERN, 2).alias("region_id"),
        F.regexp_extract("path", SOURCE_URL_PATTERN, 1).alias("source_month"),
        F.col("path").alias("source_url"),
        from_epoch_seconds(F.unix_seconds("modificationTime")).alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
