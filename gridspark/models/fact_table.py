"""The persisted daily fact table, updated incrementally when its inputs change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.numbers import round_half_away
from gridspark.models import fact
from gridspark.operators.joins import LookupTable, null_safe_join
from gridspark.storage.scratch import materialize
from gridspark.storage.table import Partitioning, Table, by_month

_DAILY_KEY = [*fact.SERIES_KEY, "settlement_date"]
_MEAN_COLUMN = "avg_price_aud_mwh"
_CHANGE_COLUMN = "price_change_dod"
_MONTH_SUMMARY_SCHEMA = (
    "region_id string, time_of_use_band string, settlement_month date, settlement_date date, "
    f"{_MEAN_COLUMN} double, stored_change double, closing_mean double"
)


class FactTable:
    """The daily fact table, partitioned by settlement month, or by day if it is updated often.

    The day-over-day change depends on the previous available date, which may be many months
    earlier. A summary table therefore stores one row per series and month: the first date's price
    and change, and the last date's price. Restatements read it instead of scanning the other months.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partitioning: Partitioning | None = None
    ):
        self.rows = Table(
            spark, folder, fact.SCHEMA, partitioning or by_month("settlement_month")
        )
        self._outlines = Table(
            spark,
            f"{folder}/_outlines",
            _MONTH_SUMMARY_SCHEMA,
            by_month("settlement_month"),
        )

    def restate(self, scope_df: DataFrame, silver_df: DataFrame) -> set[str]:
        """Recompute the rows covered by `scope_df`, and return the rewritten partitions.

        `scope_df` is a materialized table of distinct `region_id` and `settlement_month`, optionally
        narrowed by `settlement_date`. `silver_df` must contain every current row in that scope.
        Groups with no remaining rows are deleted, and the day-over-day change is corrected for the
        date after each changed one. An interrupted restatement must be rerun before any other.
        """
        months = self._outlines.partitions_of(scope_df)
        if not months:
            return set()
        scope_lookup = LookupTable(scope_df, scope_df.columns)
        regions = LookupTable(
            materialize(scope_df.select("region_id").distinct()), ["region_id"]
        )
        recomputed_df = fact.energy_cost(scope_lookup.join(silver_df, "left_semi"))
        daily_df = scope_lookup.join(
            self._stored(regions, months), "left_anti"
        ).unionByName(recomputed_df)
        summary_df = self._outlines.read(self._outlines.partitions - months)
        series_df = materialize(
            _recompute_price_changes(daily_df, regions.join(summary_df, "left_semi"))
        )

        corrections_df = series_df.filter(
            f"is_day IS NULL AND {_CHANGE_COLUMN} IS DISTINCT FROM stored_change"
        )
        dependent_months = self._outlines.partitions_of(corrections_df)
        corrected_df = _corrected(
            self._stored(regions, dependent_months), corrections_df
        )
        restated_df = series_df.filter("is_day").select(*daily_df.columns)
        return self._store(
            restated_df.unionByName(corrected_df), regions, months | dependent_months
        )

    def _stored(self, regions: LookupTable, months: set[str]) -> DataFrame:
        partitions = {
            partition
            for partition in self.rows.partitions
            if partition.startswith(tuple(months))
        }
        return regions.join(self.rows.read(partitions), "left_semi")

    def _store(
        self, daily_df: DataFrame, regions: LookupTable, months: set[str]
    ) -> set[str]:
        """Replace these regions and months with `daily_df`, rewriting only changed fact partitions."""
        union_df = self._stored(regions, months).unionByName(daily_df)
        changed_partitions = self.rows.partitions_of(
            union_df.groupBy(*union_df.columns).count().filter("count = 1")
        )
        for table, new_df, partitions in [
            (self.rows, daily_df, changed_partitions),
            (self._outlines, _summarize_months(daily_df), months),
        ]:
            other_regions_df = regions.join(table.read(partitions), "left_anti")
            table.replace_partitions(
                other_regions_df.union(new_df.select(*other_regions_df.columns)),
                partitions,
            )
        return changed_partitions


def _summarize_months(daily_df: DataFrame) -> DataFrame:
    first_day = F.min(
        F.struct(
            "settlement_date",
            _MEAN_COLUMN,
            F.col(_CHANGE_COLUMN).alias("stored_change"),
        )
    )
    last_day = F.max(F.struct("settlement_date", _MEAN_COLUMN))
    return (
        daily_df.groupBy(*fact.SERIES_KEY, "settlement_month")
        .agg(first_day.alias("first"), last_day[_MEAN_COLUMN].alias("closing_mean"))
        .select("*", "first.*")
    )


def _recompute_price_changes(daily_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Compute the day-over-day change for each daily row and each summarized month's first date."""
    daily_df = daily_df.withColumns(
        {"closing_mean": F.col(_MEAN_COLUMN), "is_day": F.lit(True)}
    )
    series_df = daily_df.unionByName(summary_df, allowMissingColumns=True)
    change = F.col(_MEAN_COLUMN) - fact.lag_by_date(F.col("closing_mean"))
    return series_df.withColumn(_CHANGE_COLUMN, round_half_away(change))


def _corrected(daily_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    # The corrected value may be null, so wrap it in a struct to distinguish it from an unmatched row.
    updates_df = corrections_df.select(
        *_DAILY_KEY, F.struct(_CHANGE_COLUMN).alias("fix")
    )
    change = F.coalesce("fix", F.struct(_CHANGE_COLUMN))[_CHANGE_COLUMN]
    return (
        null_safe_join(daily_df, updates_df, _DAILY_KEY, "left")
        .withColumn(_CHANGE_COLUMN, change)
        .drop("fix")
    )
