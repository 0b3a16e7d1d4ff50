"""Production release using write-audit-publish: stage, validate, then publish atomically."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.models import fact, regions, silver
from gridspark.plans.ingest import ingest
from gridspark.quality.checks import Check, CheckResult, run_checks
from gridspark.quality.suite import build_model_checks
from gridspark.storage.release import StagedRelease, read_release
from gridspark.storage.scratch import materialize

QUARANTINE_TABLE = "quarantine"
QUICK_START_LOOKBACK_DAYS = 30


class ReleaseBlockedError(Exception):
    """Raised when data quality checks fail. The previous release remains published."""

    def __init__(self, failed: Sequence[CheckResult]):
        super().__init__(
            ", ".join(f"{r.check.name} has {r.failures} failures" for r in failed)
        )
        self.failed = failed


def release(
    bronze: DataFrame,
    catalog: DataFrame,
    folder: str,
    extra_checks: Sequence[Check] = (),
    schema: str | None = None,
) -> dict[str, DataFrame]:
    """Validate and publish silver, the fact and the dimension, and return the tables by name.

    Invalid rows are quarantined with a rejection reason, so they do not block the release. The
    catalog is both the dimension and the list of accepted regions. If `schema` is given, the
    latest release is registered there for SQL access.
    """
    checks = [*build_model_checks(catalog.select("region_id")), *extra_checks]
    valid_df, rejected_df = silver.split_valid_and_rejected(bronze, catalog)
    staged = StagedRelease(bronze.sparkSession, folder)
    staged.write(QUARANTINE_TABLE, rejected_df)
    silver_df = staged.write(
        silver.NAME, valid_df, "settlement_month", _estimate_max_months(bronze)
    )
    _enforce_checks(checks, {silver.NAME: silver_df})
    fact_df = fact.energy_cost(silver_df).hint("rebalance", "settlement_month")
    gold_tables = {
        fact.NAME: staged.write(fact.NAME, fact_df, partition_by="settlement_month"),
        regions.NAME: staged.write(regions.NAME, catalog),
    }
    _enforce_checks(checks, gold_tables)
    staged.publish(schema)
    return read_release(bronze.sparkSession, folder)


def quick_start(
    responses: DataFrame,
    catalog: DataFrame,
    output_folder: str,
    lookback_days: int = QUICK_START_LOOKBACK_DAYS,
    as_of: date | None = None,
    schema: str | None = None,
) -> dict[str, DataFrame]:
    """Ingest feed files and publish a validated release, in subfolders `bronze` and `release`."""
    bronze = ingest(responses, f"{output_folder}/bronze", lookback_days, as_of)
    return release(bronze.read(), catalog, f"{output_folder}/release", schema=schema)


def count_release_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each release table: by reason for the quarantine, otherwise by region."""
    table_specs = [
        ("quarantine", QUARANTINE_TABLE, "reason"),
        ("silver", silver.NAME, "region_id"),
        ("fact", fact.NAME, "region_id"),
        ("dimension", regions.NAME, "region_id"),
    ]
    labelled_dfs = [
        tables[name].select(F.lit(area).alias("area"), F.col(label_col).alias("label"))
        for area, name, label_col in table_specs
    ]
    combined_df = reduce(DataFrame.unionByName, labelled_dfs)
    return combined_df.groupBy("area", "label").agg(F.count("*").alias("row_count"))


def _estimate_max_months(bronze: DataFrame) -> int:
    """Estimate an upper bound on distinct months from timestamp prefixes, without parsing them."""
    prefixes = bronze.select(
        F.substring("settlementdate", 1, len("yyyy/mm")).alias("start")
    )
    month = F.regexp_replace(F.regexp_substr("start", F.lit(r"\A\d{4}/\d+")), "/0", "/")
    return materialize(prefixes.distinct()).agg(F.count_distinct(month)).first()[0]


def _enforce_checks(checks: Sequence[Check], models: Mapping[str, DataFrame]) -> None:
    failed = [result for result in run_checks(checks, models) if not result.passed]
    if failed:
        raise ReleaseBlockedError(failed)
