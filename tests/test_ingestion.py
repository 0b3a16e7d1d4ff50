from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridspark.plans.backfill import Backfill
from gridspark.plans.compaction import compact
from gridspark.plans.ingest import (
    daily_refresh,
    import_files,
    ingest,
    get_manifest_table,
)
from gridspark.sources.bronze import (
    BUCKETS_SETTING,
    BronzeTable,
    import_archive,
    read_bronze,
)
from tests.rows import HEADER, bronze, build_feed_csv, line, responses, values

SETTLEMENT_TIMESTAMP = "2024/01/30 08:00:00"


def good(region, month, *prices):
    return region, month, 200, build_feed_csv(region, month, *prices)


def read_bronze_rows(spark, folder):
    return values(read_bronze(spark, folder), "source_month", "region_id", "rrp")


def get_december_files(bronze_table):
    (file_path,) = bronze_table.read(bronze_table.whole_months({"202312"})).inputFiles()
    return file_path


@pytest.fixture
def archive(spark, folder):
    lines = [
        line(region, SETTLEMENT_TIMESTAMP, 1.0, month=month)
        for region, month in [
            ("NSW1", "202312"),
            ("NSW1", "202401"),
            ("VIC1", "202401"),
            ("NSW1", "202402"),
        ]
    ]
    return import_archive(bronze(spark, lines), folder)


@pytest.fixture
def log(spark):
    return responses(
        spark,
        good("NSW1", "202312", 9),
        good("NSW1", "202401", 2, 3),
        good("VIC1", "202401", 9),
        ("VIC1", "202401", 503, "Try again later"),
        ("NSW1", "202402", 200, HEADER),
    )


def test_daily_refresh_overwrites_whole_months(spark, folder, archive, log, caplog):
    december_file = get_december_files(archive)
    refreshed = daily_refresh(log, folder)
    assert read_bronze_rows(spark, folder) == [
        ("202312", "NSW1", 1.0),
        ("202401", "NSW1", 2.0),
        ("202401", "NSW1", 3.0),
    ]
    assert get_december_files(refreshed) == december_file
    assert (
        "1 unavailable files, such as PRICE_AND_DEMAND_202401_VIC1.csv" in caplog.text
    )


def test_refresh_by_region_preserves_rows_for_failed_or_empty_downloads(
    spark, folder, archive, log, stopping
):
    before = read_bronze_rows(spark, folder)
    with stopping():
        daily_refresh(log, folder, by_region=True)
    assert read_bronze_rows(spark, folder) == before

    daily_refresh(log, folder, by_region=True)
    assert read_bronze_rows(spark, folder) == [
        ("202312", "NSW1", 1.0),
        ("202401", "NSW1", 2.0),
        ("202401", "NSW1", 3.0),
        ("202401", "VIC1", 1.0),
        ("202402", "NSW1", 1.0),
    ]


@pytest.mark.parametrize("commits", [0, 1])
def test_interrupted_refresh_never_commits_manifest_before_data(
    spark, folder, log, stopping, commits
):
    with stopping(after_commits=commits):
        daily_refresh(log, folder)
    bronze_table = BronzeTable(spark, folder)
    assert bronze_table.read().count() == 2 * commits
    assert get_manifest_table(bronze_table).read().isEmpty()


def test_ingest_does_not_checkpoint_response_bodies(spark, folder, log):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("gridspark-step-*"))
    ingest(log, folder)
    new_dirs = set(checkpoint_dir.glob("gridspark-step-*")) - existing_dirs
    columns_per_file = [
        pq.read_schema(file).names
        for step_dir in new_dirs
        for file in step_dir.rglob("*.parquet")
    ]
    assert columns_per_file and not any(
        "body" in columns for columns in columns_per_file
    )


def test_replacing_one_file_rewrites_only_its_bucket(spark, folder, setting):
    setting(BUCKETS_SETTING, "4")
    archive = import_archive(
        bronze(spark, [line(f"R{n}", SETTLEMENT_TIMESTAMP, 1.0) for n in range(40)]),
        folder,
    )
    setting(BUCKETS_SETTING, "7")
    refreshed = daily_refresh(
        responses(spark, good("R5", "202401", 2)), folder, by_region=True
    )
    before = archive.folder.current.parts
    after = refreshed.folder.current.parts
    assert len(before) == len(after) == 4
    assert sum(before[partition] != after[partition] for partition in before) == 1
    assert values(refreshed.read(), "rrp") == [1.0] * 39 + [2.0]


def test_ingest_skips_month_without_readable_files(spark, folder, archive):
    responses_df = responses(
        spark, ("NSW1", "202401", 200, "<html>"), good("NSW1", "202402", 9)
    )
    ingest(responses_df, folder, lookback_days=5, as_of=date(2024, 1, 20))
    assert BronzeTable(spark, folder).folder.current == archive.folder.current


def test_imported_monthly_files_can_be_refreshed(spark, tmp_path, folder, log):
    (tmp_path / "old").mkdir()
    for month, price in (("202312", 7), ("202401", 7.5)):
        # Dummy URL used only for this test.
        source_url = f"https://feed.example/PRICE_AND_DEMAND_{month}_NSW1.csv"
        columns = {"RRP": [price], "region_id": ["NSW1"], "_source_url": [source_url]}
        pq.write_table(pa.table(columns), tmp_path / "old" / f"{month}.parquet")
    import_files(spark, str(tmp_path / "old"), folder)
    daily_refresh(log, folder)
    assert read_bronze_rows(spark, folder) == [
        ("202312", "NSW1", 7.0),
        ("202401", "NSW1", 2.0),
        ("202401", "NSW1", 3.0),
    ]


def test_backfill_resumes_without_rewriting_completed_months(
    spark, folder, log, stopping
):
    with stopping(after_commits=6):
        Backfill(log, folder).run(months_per_step=1)
    december_file = get_december_files(BronzeTable(spark, folder))

    resumed = Backfill(log, folder)
    assert resumed.pending_months() == ["202401", "202402"]
    resumed.run()
    assert get_december_files(resumed.bronze) == december_file
    assert values(resumed.report()) == [
        ("202312", "written", 1, 0, 1, 1),
        ("202401", "written", 1, 1, 2, 2),
        ("202402", "written", 1, 0, 0, 2),
    ]
    skipped_df = get_manifest_table(resumed.bronze).read().filter("status <> 'loaded'")
    assert values(skipped_df, "source_month", "region_id", "status") == [
        ("202312", "VIC1", "missing"),
        ("202401", "VIC1", "unavailable"),
        ("202402", "VIC1", "missing"),
    ]


def test_in_place_compaction_is_atomic_and_idempotent(spark, folder, stopping):
    lines = [
        line("NSW1", SETTLEMENT_TIMESTAMP, 1.0, downloaded="2024-02-01T20:00:00")
    ] * 3
    lines += [
        line("NSW1", "not a stamp", 2.0, downloaded="2024-02-01T20:00:00.500000")
    ] * 2
    import_archive(bronze(spark, lines), folder)
    with stopping():
        compact(read_bronze(spark, folder), folder)
    count_columns = ["rows_kept", "rows_removed", "deliveries_removed"]
    assert values(compact(read_bronze(spark, folder), folder), *count_columns) == [
        (2, 3, 1)
    ]
    assert values(compact(read_bronze(spark, folder), folder), *count_columns) == [
        (2, 0, 0)
    ]
