"""Refresh the extracts for the dashboard's four pages."""

from pyspark.sql import DataFrame

from gridspark.models.regions import with_region_attributes
from gridspark.reports import daily, procurement
from gridspark.storage.release import StagedRelease, read_release
from gridspark.storage.scratch import materialize


def refresh_extracts(
    intervals: DataFrame,
    plans: DataFrame,
    catalog: DataFrame,
    folder: str,
    schema: str | None = None,
) -> dict[str, DataFrame]:
    """Write one extract per page plus regional headline metrics, and return them by name.

    The valid silver `intervals` are read once, so all pages reflect the same snapshot. The extracts
    are published atomically as one release. If `schema` is given, they are registered there for
    the dashboard to query by name.
    """
    daily_totals = materialize(daily.aggregate_daily_totals(intervals))
    region_names = catalog.select("region_id", "region_name")
    headlines = daily.headlines(daily_totals)
    staged = StagedRelease(intervals.sparkSession, folder)
    staged.write("price_overview", daily.price_overview(daily_totals))
    staged.write("peak_offpeak_spread", daily.peak_offpeak_spread(daily_totals))
    staged.write("spike_risk_ranking", daily.spike_risk_ranking(daily_totals))
    staged.write(
        "procurement_cost", procurement.estimate_current_cost(plans, daily_totals)
    )
    staged.write(
        "headlines",
        with_region_attributes(headlines, region_names).select(
            "region_id", "region_name", *headlines.columns[1:]
        ),
    )
    staged.publish(schema)
    return read_release(intervals.sparkSession, folder)
