"""Incrementally refresh the daily fact table from new deliveries."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.models import silver
from gridspark.models.fact_table import FactTable
from gridspark.operators.joins import LookupTable, lookup_join
from gridspark.sources import schemas
from gridspark.sources.bronze import DELIVERY_KEY, FILE_KEY
from gridspark.storage.scratch import materialize
from gridspark.storage.table import Table, by_source_month

log = logging.getLogger(__name__)

_REFRESH_KEY = ["region_id", "settlement_month"]
_DELIVERIES_SCHEMA = "source_month string, region_id string, _ingested_at string"


class IncrementalFact:
    """The daily fact table, maintained incrementally from the latest delivery of each file.

    Nearly all rows match their source file's region and month, but most files have a few that do
    not: the month-end midnight interval, a malformed region or a missing timestamp. These
    mismatched rows are stored in a small side table, so a region's month can be recomputed from
    one file plus that table without scanning the archive's other months.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._stored = FactTable(spark, f"{folder}/fact")
        self._applied = Table(spark, f"{folder}/applied", _DELIVERIES_SCHEMA)
        self._strays = Table(
            spark,
            f"{folder}/strays",
            schemas.PRICE_AND_DEMAND,
            by_source_month(gather=True),
        )
        self.fact = self._stored.rows

    def refresh(self, archive: DataFrame, since: str = "") -> set[str]:
        """Apply the deliveries ingested at or after `since`, and return the rewritten months.

        `since` is an ISO date or timestamp; the default covers the whole archive. Deliveries that
        are already applied or superseded are ignored. Deliveries are marked as applied only in
        the final step, so an interrupted run is safe to retry.
        """
        archive = archive.select(*self._strays.schema.names)
        incoming = archive.filter(F.col("_ingested_at") >= since)
        files = materialize(self._known_files(incoming))
        changed_files = files.filter("is_new")
        source_months = self._strays.partitions_of(changed_files)
        if not source_months:
            return set()

        changed_lookup = LookupTable(changed_files, FILE_KEY)
        existing_mismatches = self._strays.read()
        incoming_mismatches = materialize(
            changed_lookup.join(incoming).filter(~_matches_file_key())
        )
        affected_keys = silver.clean_bronze(
            incoming_mismatches.unionByName(changed_lookup.join(existing_mismatches))
        ).select(*_REFRESH_KEY)
        refresh_keys = materialize(
            affected_keys.union(changed_files.select(*_REFRESH_KEY).dropna()).distinct()
        )
        new_mismatches = incoming_mismatches.filter("_ingested_at = newest").select(
            *archive.columns
        )
        mismatches = new_mismatches.unionByName(
            changed_lookup.join(existing_mismatches, "left_anti")
        )

        source_rows = _read_matching_rows(
            archive, files.join(refresh_keys, _REFRESH_KEY, "left_semi")
        ).unionByName(mismatches)
        rewritten_months = self._stored.restate(
            refresh_keys, silver.clean_bronze(source_rows)
        )
        self._strays.replace_partitions(mismatches, source_months)
        self._applied.overwrite(files.withColumnRenamed("newest", "_ingested_at"))
        log.info(
            "rewrote the fact for %s", ", ".join(sorted(rewritten_months)) or "no month"
        )
        return rewritten_months

    def _known_files(self, incoming: DataFrame) -> DataFrame:
        """Return each file's month, `newest` delivery time and an `is_new` flag if unapplied."""
        applied = self._applied.read().withColumn("applied_at", F.col("_ingested_at"))
        # max() on a string uses a sort-based aggregate, so reduce to distinct deliveries first.
        deliveries = incoming.select(*DELIVERY_KEY).distinct()
        all_deliveries = deliveries.unionByName(applied, allowMissingColumns=True)
        year = F.substring("source_month", 1, 4)
        month = F.substring("source_month", 5, 2)
        file_month = F.concat_ws("-", year, month, F.lit("01")).try_cast("date")
        timestamp_prefix = F.format_string(
            "%04d/%02d/", F.year(file_month), F.month(file_month)
        )
        return all_deliveries.groupBy(*FILE_KEY).agg(
            file_month.alias("settlement_month"),
            F.when(file_month.isNotNull(), timestamp_prefix).alias("stamp_start"),
            F.max("_ingested_at").alias("newest"),
            (~F.max("_ingested_at").eqNullSafe(F.max("applied_at"))).alias("is_new"),
        )


def _matches_file_key() -> Column:
    """Return a predicate for rows that match their source file's region and month.

    Requires rows joined to their file metadata. The month is read from the timestamp prefix to
    avoid parsing the full timestamp.
    """
    year = F.substring_index("settlementdate", "/", 1).try_cast("int")
    month = F.substring_index(
        F.substring_index("settlementdate", "/", 2), "/", -1
    ).try_cast("int")
    month_matches = (year == F.year("settlement_month")) & (
        month == F.month("settlement_month")
    )
    # Fast path: nearly all timestamps are zero-padded and do not need to be split.
    prefix_matches = F.col("settlementdate").startswith(F.col("stamp_start"))
    is_match = (F.col("region") == F.col("region_id")) & (
        prefix_matches | month_matches
    )
    return F.coalesce(is_match, F.lit(False))


def _read_matching_rows(archive: DataFrame, files: DataFrame) -> DataFrame:
    """Read the files' latest deliveries without mismatched rows, scanning only their months."""
    files = materialize(files)
    months = [month for (month,) in files.select("source_month").distinct().collect()]
    joined = lookup_join(
        archive.filter(F.col("source_month").isin(months)), files, FILE_KEY
    )
    return (
        joined.filter("_ingested_at = newest")
        .filter(_matches_file_key())
        .select(*archive.columns)
    )
