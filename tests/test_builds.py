from datetime import date

import pyarrow.parquet as pq
import pytest

from gridspark.models import fact, silver
from gridspark.models.regions import build_default_regions
from gridspark.plans import billing, dashboard, export
from gridspark.plans.build import build
from gridspark.plans.ingest import daily_refresh
from gridspark.plans.release import QUARANTINE_TABLE, ReleaseBlockedError, release
from gridspark.quality.checks import UNIQUE, Check
from gridspark.reports.daily import aggregate_daily_totals
from gridspark.sources import schemas
from gridspark.storage import files
from gridspark.storage.release import read_release
from tests.rows import (
    bronze,
    catalog,
    create_dataframe,
    line,
    responses,
    create_usable_silver_df,
    values,
)

SETTLEMENT_TIMESTAMP = "2024/01/30 08:00:00"


def test_export_writes_plain_parquet_and_is_ready_only_when_complete(
    spark, folder, monkeypatch
):
    regions_df = catalog(spark, {"A": "East"})
    original_move = files.move
    export.export(
        bronze(spark, [line("A", SETTLEMENT_TIMESTAMP, 1.0, month="202312")]),
        regions_df,
        folder,
    )

    def fail_on_fact_move(spark, source, destination):
        if destination == f"{folder}/fact":
            raise InterruptedError
        original_move(spark, source, destination)

    second_batch_df = bronze(
        spark, [line("A", SETTLEMENT_TIMESTAMP, 2.0), line("A", None, 3.0, month="odd")]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", fail_on_fact_move)
        export.export(second_batch_df, regions_df, folder)
    with pytest.raises(FileNotFoundError, match="no finished export"):
        export.compute_export_totals(spark, folder)

    export.export(second_batch_df, regions_df, folder)
    months = pq.read_table(f"{folder}/bronze")["source_month"].to_pylist()
    assert sorted(months) == ["202401", "odd"]
    assert sorted(pq.read_table(f"{folder}/fact")["avg_price_aud_mwh"].to_pylist()) == [
        2,
        3,
    ]
    assert pq.read_table(f"{folder}/dimension")["region_id"].to_pylist() == ["A"]


def test_billing_rerun_overwrites_statements_and_records_quarantine_reasons(
    spark, folder
):
    start_date = date(2024, 1, 30)
    rows = [
        (1, "A", start_date, 1.0, 1),
        (None, "A", start_date, 1.0, 1),
        (1, None, start_date, 1.0, 1),
    ]
    rows += [
        (1, "A", None, 1.0, 1),
        (1, "A", start_date, None, 1),
        (1, "A", start_date, 1.0, None),
    ]
    plans_df = create_dataframe(
        spark, [(n, *row, None, None) for n, row in enumerate(rows)], schemas.LOAD_PLANS
    )
    for price in (10.0, 20.0):
        billing.bill(
            plans_df,
            aggregate_daily_totals(
                create_usable_silver_df(spark, [line("A", SETTLEMENT_TIMESTAMP, price)])
            ),
            folder,
            "bills",
        )
    assert values(spark.table("bills.statements"), "payable_aud") == [480]
    reasons = [
        reason
        for _, reason in values(spark.table("bills.quarantine"), "plan_id", "reason")
    ]
    assert reasons == ["no_buyer", "no_region", "no_start", "bad_load", "bad_horizon"]


def test_failed_check_or_interruption_preserves_previous_release(
    spark, folder, stopping
):
    regions_df = catalog(spark, {"NSW1": "East"})
    release(
        bronze(
            spark,
            [
                line("NSW1", SETTLEMENT_TIMESTAMP, 10.0),
                line("WA1", SETTLEMENT_TIMESTAMP, 1.0),
            ],
        ),
        regions_df,
        folder,
    )

    duplicates_df = bronze(spark, [line("NSW1", SETTLEMENT_TIMESTAMP, 20.0)] * 2)
    with pytest.raises(
        ReleaseBlockedError, match="unique_stg_price_and_demand_settlement_ts"
    ):
        release(
            duplicates_df,
            regions_df,
            folder,
            [Check(silver.NAME, UNIQUE, "settlement_ts")],
        )
    with stopping():
        release(duplicates_df, regions_df, folder)

    tables = read_release(spark, folder)
    assert values(tables[silver.NAME], silver.PRICE) == [10.0]
    assert values(tables[fact.NAME], "avg_price_aud_mwh") == [10.0]
    assert values(tables[QUARANTINE_TABLE], "region", "reason") == [
        ("WA1", "bad_region")
    ]


def test_dashboard_extracts_are_published_in_one_release(spark, folder):
    bronze_rows = [
        line("NSW1", SETTLEMENT_TIMESTAMP, 400.0),
        line("NSW1", "2024/01/30 01:00:00", 100.0),
    ]
    plans_df = create_dataframe(
        spark, [(1, 1, "NSW1", None, 2.0, 10, 7, None)], schemas.LOAD_PLANS
    )
    dashboard.refresh_extracts(
        create_usable_silver_df(spark, bronze_rows),
        plans_df,
        catalog(spark, {}),
        folder,
    )
    extracts = read_release(spark, folder)
    assert values(extracts["price_overview"], "avg_price_aud_mwh") == [250.0]
    assert values(extracts["peak_offpeak_spread"], "spread") == [300.0]
    assert values(extracts["spike_risk_ranking"], "spike_pct", "spike_rank") == [
        (50.0, 1)
    ]
    assert values(extracts["procurement_cost"], "est_cost_aud") == [
        (15 * 400 + 9 * 100) * 2 * 10
    ]
