"""Build and validate the dimension, silver and fact. A failed silver check skips the fact."""

import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from gridspark import market
from gridspark.models import fact, regions, silver
from gridspark.models.publish import (
    publish_dimension,
    publish_fact,
    publish_rejects,
    publish_silver,
)
from gridspark.plans.ingest import ingest
from gridspark.quality.checks import Check, run_checks
from gridspark.quality.suite import build_model_checks
from gridspark.sources.bronze import read_bronze
from gridspark.sources.literals import create_literal_df
from gridspark.storage.catalog import Target
from gridspark.storage.table import save_table

log = logging.getLogger(__name__)

CI_LOOKBACK_DAYS = 7


class NodeResult(NamedTuple):
    """A run report row: a model with its row count, or a check with its failure count.

    A model's checks run in a single scan, so each reports their combined duration in `seconds`.
    """

    node: str
    status: str
    failures: int | None = None
    row_count: int | None = None
    seconds: float | None = None


@dataclass(frozen=True)
class BuildResult:
    """The overall check status and the persisted run report."""

    passed: bool
    timed_report: DataFrame

    @property
    def report(self) -> DataFrame:
        """The run report without timings, which is deterministic for the same input."""
        return self.timed_report.drop("seconds")


def build(
    target: Target,
    bronze_path: str,
    accepted_regions: Collection[str] | DataFrame = market.HOME_REGION_IDS,
    strict: bool = False,
    catalog: DataFrame | None = None,
) -> BuildResult:
    """Publish and validate the dimension and silver, then the fact if silver passes its checks.

    If a silver check fails, the existing fact is left unchanged and its nodes are skipped. In
    `strict` mode, an invalid timestamp fails the run instead of being filtered out. If `catalog`
    is given, it is used as the dimension, and silver is limited to timestamped rows in its regions.
    """
    checks = build_model_checks(accepted_regions)
    filter_by_catalog = catalog is not None
    _, dimension_nodes = _publish_and_check(
        regions.NAME, checks, lambda: publish_dimension(target, catalog)
    )
    silver_df, silver_nodes = _publish_and_check(
        silver.NAME,
        checks,
        lambda: publish_silver(target, bronze_path, strict, filter_by_catalog),
    )
    if _all_passed(silver_nodes):
        _, fact_nodes = _publish_and_check(
            fact.NAME, checks, lambda: publish_fact(target, silver_df)
        )
    else:
        skipped_names = [
            fact.NAME,
            *(check.name for check in checks if check.model == fact.NAME),
        ]
        fact_nodes = [NodeResult(name, "skipped") for name in skipped_names]

    nodes = [*dimension_nodes, *silver_nodes, *fact_nodes]
    for node in nodes:
        level = logging.WARNING if node.status == "fail" else logging.INFO
        log.log(level, "%s: %s", node.node, node.status)
    report_schema = (
        "node string, status string, failures bigint, row_count bigint, seconds double"
    )
    report = create_literal_df(target.spark, nodes, report_schema)
    return BuildResult(
        _all_passed(nodes), save_table(report, f"{target.root}/run_report").read()
    )


def build_unchecked(target: Target, bronze_path: str, strict: bool = False) -> None:
    """Publish all three models without running checks, and quarantine rows rejected from silver."""
    publish_dimension(target)
    publish_rejects(target, read_bronze(target.spark, bronze_path))
    publish_fact(target, publish_silver(target, bronze_path, strict))


def ci_build(
    responses: DataFrame,
    work_folder: str,
    lookback_days: int = CI_LOOKBACK_DAYS,
    as_of: date | None = None,
    accepted_regions: Collection[str] | DataFrame = market.HOME_REGION_IDS,
) -> BuildResult:
    """Run ingestion and `build` for CI, isolated in a new subfolder and new schemas."""
    run_id = f"ci_{uuid4().hex[:8]}"
    target = Target(
        responses.sparkSession, f"{work_folder}/{run_id}", schema_prefix=f"{run_id}_"
    )
    log.info("building in %s", target.root)
    bronze = ingest(responses, f"{target.root}/bronze", lookback_days, as_of)
    return build(target, bronze.folder.root, accepted_regions)


def _publish_and_check(
    model: str, checks: Sequence[Check], publish: Callable[[], DataFrame]
) -> tuple[DataFrame, list[NodeResult]]:
    """Publish and validate a model. The returned DataFrame is pinned to the validated files."""
    started_at = time.monotonic()
    df = publish()
    published_at = time.monotonic()
    results = run_checks(checks, {model: df})
    check_seconds = time.monotonic() - published_at
    return df, [
        NodeResult(
            model,
            "success",
            row_count=results[0].rows_checked,
            seconds=published_at - started_at,
        ),
        *(
            NodeResult(
                r.check.name,
                "pass" if r.passed else "fail",
                r.failures,
                seconds=check_seconds,
            )
            for r in results
        ),
    ]


def _all_passed(nodes: Sequence[NodeResult]) -> bool:
    return all(node.status != "fail" for node in nodes)
