import re
from datetime import date, datetime

import pytest

from gridspark.models import fact, regions, silver
from gridspark.models.inputs import read_silver
from gridspark.operators.ranks import SMALL_GROUP_ROWS
from gridspark.registry import discover_queries
from gridspark.sources.tables import read_table
from tests.rows import bronze, line, plan_of, values

WORKED_EXAMPLE_LINES = [
    line("NSW1", "2024/01/30 06:55:00", -12.0),
    line("NSW1", "2024/01/30 07:00:00", 100.0),
    line("NSW1", "2024/01/30 12:00:00", 300.0, 2400.0),
    line("NSW1", "2024/01/30 21:55:00", 500.0, 3600.0),
    line("NSW1", "2024/01/30 22:00:00", 36.0, 2400.0),
    line("NSW1", "2024/01/31 12:00:00", None),
    line("NSW1", "2024/01/31 12:05:00", 50.0, None),
    line("NSW1", "2024/02/01 00:00:00", 24.0),
    line("NSW1", "2024/02/01 08:00:00", 300.01),
    line("VIC1", "2024/01/30 08:00:00", 0.125),
    line("VIC1", "2024/01/30 08:00:00", 0.125),
    line("SA1", "2024/01/30 08:00:00", 10.004),
    line("SA1", "2024/1/31 8:00:00", 10.016),
    line("TAS1", "2024/01/30 08:00:00", 1.005, 2400.0),
]
JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
FACT_KEY = ["region_id", "settlement_date", "time_of_use_band"]


def test_energy_cost_matches_worked_example(spark):
    fact_df = fact.energy_cost(
        silver.clean_bronze(bronze(spark, WORKED_EXAMPLE_LINES))
    ).drop("settlement_month")
    assert values(fact_df) == [
        ("NSW1", JAN_30, "off_peak", 12, -12, 36, 12, 1800, 2400, 0, 2, 6000, 0, None),
        (
            "NSW1",
            JAN_30,
            "peak",
            300,
            100,
            500,
            300,
            2400,
            3600,
            1,
            3,
            220000,
            33.33,
            None,
        ),
        ("NSW1", FEB_1, "off_peak", 24, 24, 24, 24, 1200, 1200, 0, 1, 2400, 0, 12),
        ("NSW1", FEB_1, "peak", *[300.01] * 4, 1200, 1200, 1, 1, 30001, 100, 0.01),
        ("SA1", JAN_30, "peak", 10, 10, 10, 10, 1200, 1200, 0, 1, 1000, 0, None),
        ("SA1", JAN_31, "peak", *[10.02] * 4, 1200, 1200, 0, 1, 1002, 0, 0.02),
        ("TAS1", JAN_30, "peak", 1, 1, 1, 1, 2400, 2400, 0, 1, 201, 0, None),
        ("VIC1", JAN_30, "peak", *[0.13] * 4, 1200, 1200, 0, 2, 25, 0, None),
    ]


def test_interval_mean_cost_matches_worked_example(spark):
    fact_df = fact.interval_mean_cost(
        silver.clean_bronze(bronze(spark, WORKED_EXAMPLE_LINES))
    )
    measures = ["avg_price_aud_mwh", "est_market_cost_aud", "price_change_dod"]
    assert [row[3:] for row in values(fact_df, *FACT_KEY, *measures)] == [
        (12, 1800, None),
        (300, 60000, None),
        (24, 2400, 12),
        (300.01, 30001, 0.01),
        (10, 1000.4, None),
        (10.02, 1001.6, 0.01),
        (1, 201, None),
        (0.12, 12.5, None),
    ]


def test_large_null_date_group_has_exact_median_and_sorts_last(spark):
    group_size = SMALL_GROUP_ROWS + 2
    lines = [line(None, None, float(price)) for price in range(group_size)]
    silver_df = silver.clean_bronze(
        bronze(spark, [*lines, line(None, "2024/01/30 01:00:00", 0.5)])
    )
    expected_median = (group_size - 1) / 2
    columns = ["settlement_date", "median_price_aud_mwh", "price_change_dod"]
    assert values(fact.energy_cost(silver_df), *columns) == [
        (JAN_30, 0.5, None),
        (None, expected_median, expected_median - 0.5),
    ]


def test_silver_derives_region_id_from_region_column(spark):
    bronze_df = bronze(spark, [line("VIC1", datetime(2024, 1, 30), 5.0)])
    assert values(
        silver.clean_bronze(bronze_df.replace("VIC1", "SA1", "region")), "region_id"
    ) == ["SA1"]


def test_strict_mode_raises_on_invalid_timestamp_but_allows_null(spark):
    assert (
        silver.clean_bronze(
            bronze(spark, [line("NSW1", None, 5.0)]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="invalid settlement stamp: 2024-01-30"):
        silver.clean_bronze(
            bronze(spark, [line("NSW1", "2024-01-30 08:00:00", 5.0)]), strict=True
        ).count()


def test_valid_and_rejected_counts_reconcile_with_bronze(spark, awkward_dir):
    bronze_df = read_table(spark, awkward_dir, "price_and_demand")
    valid_df, rejected_df = silver.split_valid_and_rejected(
        bronze_df, read_table(spark, awkward_dir, "region_catalog")
    )
    assert (
        silver.clean_bronze(bronze_df).count()
        + silver.get_rejected_rows(bronze_df).count()
        == bronze_df.count()
    )
    assert valid_df.count() + rejected_df.count() == bronze_df.count()


def test_silver_uses_single_pruned_scan_and_parses_timestamps_once(
    spark, awkward_dir, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    silver_df = silver.drop_null_keys(read_silver(spark, awkward_dir))
    plan = plan_of(silver_df.select("region_id", "settlement_date", "time_of_use_band"))
    assert "Exchange" not in plan and "Python" not in plan and "periodtype" not in plan
    assert "GreaterThan(rrp,-Infinity)" in plan
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "name", ["live_archive_reconciliation", "zone_coincident_peak"]
)
def test_archive_is_filtered_before_deduplication(spark, awkward_dir, name):
    plan = plan_of(discover_queries()[name](spark, awkward_dir))
    dedup_input_plan = plan.split(", Partial")[1].split("settlementdate")[0]
    assert (
        "BroadcastHashJoin" in dedup_input_plan
        and "Exchange hash" not in dedup_input_plan
    )


def test_unselected_fact_columns_are_not_computed(spark):
    silver_df = silver.clean_bronze(bronze(spark, WORKED_EXAMPLE_LINES))
    for columns in ([fact.MEDIAN_COLUMN], ["settlement_date", "avg_price_aud_mwh"]):
        projected_df = fact.energy_cost_columns(silver_df, columns)
        assert values(projected_df) == values(
            fact.energy_cost(silver_df).select(columns)
        )
    assert not re.search("percentile|Window|FileScan|max\\(", plan_of(projected_df))


def test_region_dimension_contains_five_default_regions(spark):
    regions_df = regions.build_default_regions(spark)
    assert values(regions_df, "region_id") == ["NSW1", "QLD1", "SA1", "TAS1", "VIC1"]
    assert ("SA1", "South Australia", "East Coast", "NEM") in values(regions_df)
