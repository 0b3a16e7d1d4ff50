"""Ingest feed files into bronze.

The portal republishes a month's file whenever it grows or is revised, so each run reloads whole
months. This also picks up late-arriving and corrected rows.
"""

import logging
from collections import Counter
from collections.abc import Collection, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark import market
from gridspark.sources import download, feed, schemas
from gridspark.sources.bronze import BronzeTable, import_archive, replace_files
from gridspark.sources.literals import create_literal_df
from gridspark.sources.prefix import scan_prefix
from gridspark.storage.scratch import materialize
from gridspark.storage.table import Table, by_source_month

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 60
DAILY_LOOKBACK_DAYS = 2

_MANIFEST_SCHEMA = (
    "region_id string, source_month string, file_name string, fetch_id bigint, status string, "
    "data_rows bigint"
)


def download_recent_files(
    spark: SparkSession,
    base_url: str,
    landing_folder: str,
    lookback_days: int = LOOKBACK_DAYS,
    as_of: date | None = None,
    regions: Collection[str] | DataFrame = market.HOME_REGION_IDS,
    max_connections: int | None = None,
) -> DataFrame:
    """Download the regions' files for the lookback period, and return the responses to ingest.

    `as_of` defaults to today in UTC. `regions` is a list of IDs or a DataFrame with `region_id`.
    `max_connections` limits the load on the portal and defaults to one per cluster core.
    """
    months = feed.get_lookback_months(
        as_of or datetime.now(timezone.utc).date(), lookback_days
    )
    if not isinstance(regions, DataFrame):
        regions = create_literal_df(
            spark, [(region_id,) for region_id in regions], "region_id string"
        )
    expected_files = feed.list_expected_files(regions, months)
    download_results = download.download(
        expected_files, base_url, landing_folder, connections=max_connections
    )
    return download.to_responses(download_results, base_url)


def ingest(
    responses: DataFrame,
    bronze_folder: str,
    lookback_days: int = LOOKBACK_DAYS,
    as_of: date | None = None,
    by_region: bool = False,
) -> Table:
    """Reload the months in the lookback period, and return the bronze table.

    `as_of` defaults to the date of the latest response. See `load_months` for `by_region`.
    """
    bronze = BronzeTable(responses.sparkSession, bronze_folder)
    load_months(
        responses,
        bronze,
        feed.get_months_to_load(responses, lookback_days, as_of),
        by_region,
    )
    return bronze


def daily_refresh(
    responses: DataFrame,
    bronze_folder: str,
    lookback_days: int = DAILY_LOOKBACK_DAYS,
    as_of: date | None = None,
    by_region: bool = False,
) -> Table:
    """Run the daily `ingest`, with a lookback just long enough to complete the previous month."""
    return ingest(responses, bronze_folder, lookback_days, as_of, by_region)


def import_files(spark: SparkSession, prefix: str, bronze_folder: str) -> Table:
    """Bootstrap bronze from a legacy loader's Parquet files, regardless of their layout.

    A missing `source_month` is extracted from the row's source URL.
    """
    df = scan_prefix(spark, prefix, schemas.PRICE_AND_DEMAND)
    month_from_url = F.regexp_extract("_source_url", feed.SOURCE_URL_PATTERN, 1)
    month = F.coalesce("source_month", month_from_url, F.lit(""))
    return import_archive(df.withColumn("source_month", month), bronze_folder)


def load_months(
    responses: DataFrame,
    bronze: BronzeTable,
    months: Sequence[str],
    by_region: bool = False,
) -> dict[str, Counter]:
    """Load each file's latest response, and return file counts by month and status.

    Unreadable responses are skipped, with no fallback to an older response. A month with no
    readable files is not written. Otherwise the whole month is overwritten, so a skipped region
    loses its rows. With `by_region`, only regions that returned data rows are overwritten, and
    the rest are preserved. All months are updated in a single commit.

    The status of every expected file is recorded in the manifest (see `get_manifest_table`). It is
    committed last, so it never reports a load that did not happen.
    """
    month_responses = responses.filter(F.col("source_month").isin(list(months)))
    latest_responses = feed.with_status(feed.get_latest_responses(month_responses))
    manifest = materialize(
        feed.build_manifest(
            feed.list_expected_files(responses, months), latest_responses
        )
    )
    counts, loaded_partitions = _summarize_manifest(manifest, bronze)

    non_empty_files = manifest.filter(F.col("data_rows") > 0)
    parsed_rows = feed.parse_responses(
        feed.select_responses_by_id(
            month_responses, non_empty_files, bronze.partitioning.label
        )
    )
    if by_region:
        replace_files(bronze, non_empty_files, parsed_rows)
    else:
        bronze.replace_partitions(parsed_rows, bronze.whole_months(loaded_partitions))
    get_manifest_table(bronze).replace_own_partitions(manifest)
    return counts


def get_manifest_table(bronze: Table) -> Table:
    """Return the table recording each expected file's status from its month's latest load."""
    return Table(
        bronze.spark,
        f"{bronze.folder.root}/_manifest",
        _MANIFEST_SCHEMA,
        by_source_month(),
    )


def _summarize_manifest(
    manifest: DataFrame, bronze: Table
) -> tuple[dict[str, Counter], set[str]]:
    """Return file counts by month and status, and the partitions of the loadable files."""
    counts: dict[str, Counter] = {}
    loaded_partitions: set[str] = set()
    summary = manifest.groupBy("source_month", "status").agg(
        F.count("*"), F.min("file_name"), F.collect_set(bronze.partitioning.label)
    )
    for month, status, file_count, example_file, partitions in sorted(
        summary.collect()
    ):
        counts.setdefault(month, Counter())[status] = file_count
        if status == feed.LOADED:
            loaded_partitions.update(partitions)
            log.info("%s: loading %d files", month, file_count)
        else:
            log.warning(
                "%s: skipping %d %s files, such as %s",
                month,
                file_count,
                status,
                example_file,
            )
    return counts, loaded_partitions
