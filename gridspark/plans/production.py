"""Daily pipeline for an existing lakehouse: refresh bronze, then validate and rebuild gold."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.models import fact, silver
from gridspark.plans.build import BuildResult, build
from gridspark.plans.ingest import DAILY_LOOKBACK_DAYS, daily_refresh
from gridspark.storage.catalog import MARTS, STAGING, Target


@dataclass(frozen=True)
class Lakehouse:
    """A bronze table and its downstream models, published under stable names.

    The region `catalog` is both the dimension and the list of accepted regions.
    """

    target: Target
    bronze_folder: str
    catalog: DataFrame

    def run(
        self,
        responses: DataFrame,
        lookback_days: int = DAILY_LOOKBACK_DAYS,
        as_of: date | None = None,
    ) -> BuildResult:
        """Run `refresh`, then `rebuild`.

        The previous fact table is preserved if the run is interrupted or a silver check fails.
        """
        self.refresh(responses, lookback_days, as_of)
        return self.rebuild()

    def refresh(
        self,
        responses: DataFrame,
        lookback_days: int = DAILY_LOOKBACK_DAYS,
        as_of: date | None = None,
    ) -> None:
        """Reload bronze's latest months. The silver view updates immediately; the fact does not."""
        daily_refresh(responses, self.bronze_folder, lookback_days, as_of)

    def rebuild(self) -> BuildResult:
        """Publish the dimension and the silver view, and the fact if silver passes its checks."""
        accepted_regions = self.catalog.select("region_id")
        return build(
            self.target, self.bronze_folder, accepted_regions, catalog=self.catalog
        )

    def monthly_totals(self) -> DataFrame:
        """Reconcile monthly totals of the registered silver and fact to detect a stale fact."""
        spark = self.target.spark
        keys = ["region_id", "settlement_month"]
        silver_grouped = spark.table(self.target.name(STAGING, silver.NAME)).groupBy(
            *keys
        )
        fact_grouped = spark.table(self.target.name(MARTS, fact.NAME)).groupBy(*keys)
        silver_totals = silver_grouped.agg(
            F.count("*").alias("silver_rows"),
            F.sum(silver.PRICE).alias("silver_price_sum"),
        )
        fact_totals = fact_grouped.agg(
            F.count("*").alias("fact_rows"),
            F.sum("total_intervals").alias("fact_intervals"),
            F.sum("spike_intervals").alias("fact_spikes"),
        )
        joined = silver_totals.join(fact_totals, keys, "full")
        return joined.withColumns(
            {name: F.zeroifnull(name) for name in joined.columns[len(keys) :]}
        )
