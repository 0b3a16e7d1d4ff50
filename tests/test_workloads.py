"""Verify that jobs avoid unnecessary sorts and shuffles, so tasks stay small as tables grow."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from threading import Event

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridspark.models import fact, silver
from gridspark.operators.ranks import aggregate_with_median
from gridspark.operators.timeseries import with_rolling_aggregates
from gridspark.plans import build, compaction, export, ingest, release
from gridspark.plans.backfill import Backfill
from gridspark.plans.fact_refresh import IncrementalFact
from gridspark.plans.upsert import CurrentIntervals
from gridspark.quality.series import find_duplicate_intervals
from gridspark.sources import feed
from gridspark.sources.bronze import BronzeTable, to_bronze, import_archive
from gridspark.storage.partitioned import OPEN_FILES_SETTING, write_unsorted
from gridspark.streaming.bronze import FeedToBronze
from gridspark.streaming.replay import replay
from tests.compare import assert_same_rows
from tests.rows import (
    bronze,
    catalog,
    build_feed_csv,
    create_dataframe,
    line,
    responses,
    create_usable_silver_df,
    values,
)
from tests.workload import measure_workload

START = datetime(2024, 1, 1)
LINES = [
    line("NSW1", datetime(2024, m, 15, 8), 10.0 * m, month=f"20240{m}") for m in (1, 2)
]
FILES = [
    ("NSW1", month, 200, build_feed_csv("NSW1", month, 1.0, 2.0))
    for month in ("202401", "202402")
]


def assert_bronze_is_not_sorted(spark, action):
    assert measure_workload(spark, action).sorts_before_writing("_source_url") == []


def test_archive_import_does_not_sort_bronze(spark, folder):
    assert_bronze_is_not_sorted(
        spark, lambda: import_archive(bronze(spark, LINES), folder)
    )
    assert values(BronzeTable(spark, folder).read(), "rrp") == [10.0, 20.0]


def test_write_unsorted_restores_open_file_limit(spark, folder, setting):
    df = spark.range(50, numPartitions=1).withColumn("part", F.col("id") % 5)
    with pytest.raises(Exception, match="no such column"):
        write_unsorted(df, f"{folder}/failed", "no such column")
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None

    setting(OPEN_FILES_SETTING, "2")
    write_unsorted(df, f"{folder}/rows", "part")
    assert spark.conf.get(OPEN_FILES_SETTING) == "2"
    assert values(spark.read.parquet(f"{folder}/rows")) == values(df)


def test_daily_refresh_does_not_sort_bronze(spark, folder):
    import_archive(bronze(spark, LINES), folder)
    responses_df = responses(spark, *FILES)
    assert_bronze_is_not_sorted(
        spark, lambda: ingest.daily_refresh(responses_df, folder)
    )
    assert values(BronzeTable(spark, folder).read(), "rrp") == [1.0, 1.0, 2.0, 2.0]


def test_refresh_by_region_does_not_sort_bronze(spark, folder):
    import_archive(bronze(spark, [*LINES, line("VIC1", START, 5.0)]), folder)
    responses_df = responses(spark, *FILES)
    assert_bronze_is_not_sorted(
        spark, lambda: ingest.daily_refresh(responses_df, folder, by_region=True)
    )
    assert values(BronzeTable(spark, folder).read(), "rrp") == [1.0, 1.0, 2.0, 2.0, 5.0]


def test_feed_replay_does_not_sort_response_bodies_or_parsed_rows(spark, folder):
    tables = {"feed_responses": responses(spark, *FILES)}
    workload = measure_workload(
        spark, lambda: replay(lambda: FeedToBronze(spark, folder), tables)
    )
    assert workload.sorts_before_writing("/waiting", "body") == []
    assert workload.sorts_before_writing("/bronze", "_source_url") == []
    assert values(FeedToBronze(spark, folder).result(), "rrp_sum") == [3.0, 3.0]


def test_backfill_does_not_sort_bronze(spark, folder):
    backfill = Backfill(responses(spark, *FILES), folder)
    assert_bronze_is_not_sorted(spark, backfill.run)
    assert values(backfill.report(), "row_count") == [2, 2]


def test_compaction_does_not_sort_retained_rows(spark, folder):
    archive_df = bronze(
        spark, [*LINES, line("NSW1", START, 5.0, downloaded="2024-01-02T20:00:00")]
    )
    assert_bronze_is_not_sorted(spark, lambda: compaction.compact(archive_df, folder))
    assert values(BronzeTable(spark, folder).read(), "rrp") == [10.0, 20.0]


def test_export_does_not_sort_bronze(spark, folder):
    archive_df = bronze(spark, LINES)
    regions_df = catalog(spark, {"NSW1": "East"})
    assert_bronze_is_not_sorted(
        spark, lambda: export.export(archive_df, regions_df, folder)
    )
    assert values(spark.read.parquet(f"{folder}/bronze"), "rrp") == [10.0, 20.0]


def test_get_latest_deliveries_does_not_sort_archive_rows(spark, folder, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")
    stale_line = line("NSW1", START, 5.0, downloaded="2024-01-02T20:00:00")
    bronze(spark, [*LINES, stale_line]).write.parquet(folder)
    archive_df = spark.read.parquet(folder)
    sort_inputs = measure_workload(
        spark, lambda: compaction.get_latest_deliveries(archive_df)
    ).sorted_inputs()
    assert [node for node in sort_inputs if folder in node] == []
    assert values(compaction.get_latest_deliveries(archive_df), "rrp") == [10.0, 20.0]


def test_ingesting_downloaded_files_does_not_sort_bronze(spark, folder, tmp_path):
    for region, month, _, body in FILES:
        (tmp_path / (feed.FILE_NAME_TEMPLATE % (month, region))).write_text(body)
    as_of = datetime(2024, 2, 1).date()
    downloads_df = ingest.download_recent_files(
        spark, tmp_path.as_uri(), str(tmp_path / "landing"), 2, as_of, ["NSW1"]
    )
    assert_bronze_is_not_sorted(
        spark, lambda: ingest.ingest(downloads_df, folder, as_of=as_of)
    )
    assert values(BronzeTable(spark, folder).read(), "rrp") == [1.0, 1.0, 2.0, 2.0]


def test_ci_build_does_not_sort_bronze(spark, folder):
    assert_bronze_is_not_sorted(
        spark, lambda: build.ci_build(responses(spark, *FILES), folder)
    )


def test_quick_start_does_not_sort_bronze_or_silver(spark, folder):
    responses_df = responses(spark, *FILES)
    regions_df = catalog(spark, {"NSW1": "East"})
    workload = measure_workload(
        spark, lambda: release.quick_start(responses_df, regions_df, folder)
    )
    assert workload.sorts_before_writing("/bronze", "_source_url") == []
    assert workload.sorts_before_writing(f"/{silver.NAME}") == []


def test_ingestion_does_not_sort_parsed_rows(spark, folder):
    assert_bronze_is_not_sorted(
        spark, lambda: ingest.ingest(responses(spark, *FILES), folder)
    )
    assert values(BronzeTable(spark, folder).read(), "rrp") == [1.0, 1.0, 2.0, 2.0]


def test_release_does_not_sort_silver(spark, folder):
    archive_df = bronze(spark, LINES)
    regions_df = catalog(spark, {"NSW1": "East"})
    workload = measure_workload(
        spark, lambda: release.release(archive_df, regions_df, folder)
    )
    assert workload.sorts_before_writing(f"/{silver.NAME}") == []


def test_fact_refresh_finds_latest_deliveries_without_sorting_archive_rows(
    spark, folder, setting
):
    setting("spark.sql.maxMetadataStringLength", "2000")
    timestamps = [
        "2024/01/16 08:00:00",
        "2024/1/17 8:00:00",
        "2024/10/01 08:00:00",
        "2024/01/",
        None,
    ]
    bronze(spark, [line("NSW1", ts, 7.0) for ts in timestamps]).write.parquet(
        f"{folder}/archive"
    )
    archive_df = spark.read.parquet(f"{folder}/archive")
    gold = IncrementalFact(spark, folder)
    sort_inputs = measure_workload(
        spark, lambda: gold.refresh(archive_df)
    ).sorted_inputs()
    assert [node for node in sort_inputs if f"{folder}/archive" in node] == []
    assert_same_rows(
        gold.fact.read(), fact.energy_cost(silver.clean_bronze(archive_df))
    )


def build_hourly_lines(count):
    return [line("NSW1", START + timedelta(hours=hour), 1.0) for hour in range(count)]


def build_interval_revisions(count):
    return [
        line("VIC1", START, float(n), downloaded=f"2024-02-0{n % 3 + 1}")
        for n in range(count)
    ]


def test_duplicate_detection_uses_one_shuffle(spark):
    df = create_usable_silver_df(spark, build_hourly_lines(480) + build_hourly_lines(1))
    results = []
    workload = measure_workload(
        spark, lambda: results.extend(values(find_duplicate_intervals(df)))
    )
    assert results == [("NSW1", START, 2, 1, False)]
    assert workload.shuffled_rows < 1.25 * 480


def test_duplicates_on_skewed_day_are_aggregated_before_shuffle(spark):
    df = create_usable_silver_df(
        spark, build_hourly_lines(1) * 2 + build_interval_revisions(3000)
    )
    results = []
    workload = measure_workload(
        spark, lambda: results.extend(values(find_duplicate_intervals(df, 100)))
    )
    assert results == [("NSW1", START, 2, 1, False), ("VIC1", START, 3000, 3, True)]
    assert workload.shuffled_rows < 1000


def test_current_intervals_rebuild_uses_one_shuffle(spark, folder):
    lines = [
        *build_hourly_lines(480),
        line("NSW1", START, 0.5, downloaded="2024-02-03T20:00:00"),
    ]
    intervals = CurrentIntervals(spark, folder)
    workload = measure_workload(
        spark, lambda: intervals.rebuild(create_usable_silver_df(spark, lines))
    )
    assert values(intervals.read(), silver.PRICE) == [0.5] + [1.0] * 479
    assert len(intervals.table.partitions) == 20
    assert workload.shuffled_rows < 1.25 * 480


def test_revisions_on_skewed_day_are_deduplicated_before_shuffle(spark):
    df = create_usable_silver_df(
        spark, build_hourly_lines(30) + build_interval_revisions(3000)
    )
    results = []
    workload = measure_workload(
        spark, lambda: results.extend(values(silver.deduplicate_and_sort(df, 100)))
    )
    assert results == values(silver.current(df))
    assert workload.shuffled_rows < 1000


def test_rolling_aggregates_span_time_buckets_with_low_shuffle_overhead(spark):
    epoch = datetime(1970, 1, 1)
    hours = [hour for hour in range(-500, 700) if not 150 < hour < 230]
    series = {
        h: None if h % 7 == 0 or 300 < h < 340 else h * 37 % 101 - 90.0 for h in hours
    }
    df = create_dataframe(
        spark,
        [
            ("NSW1", epoch + timedelta(hours=hour), value)
            for hour, value in series.items()
        ],
        "region_id string, settlement_ts timestamp_ntz, value double",
    )
    rolling_df = with_rolling_aggregates(
        df, 1, {"sum": F.col("value")}, {"max": F.col("value")}
    )
    results = []
    workload = measure_workload(spark, lambda: results.extend(values(rolling_df)))
    windows = (
        [series[h] for h in range(hour - 23, hour + 1) if series.get(h) is not None]
        for hour in hours
    )
    assert [row[3:] for row in results] == [
        (max(w), sum(w)) if w else (None, None) for w in windows
    ]
    assert workload.shuffled_rows < 1.25 * len(series)


@pytest.fixture
def few_open_files(setting):
    """Limit each task to eight open files and disable post-shuffle partition coalescing."""
    setting(OPEN_FILES_SETTING, "8")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def create_single_partition_year_df(spark):
    lines = [
        line("NSW1", datetime(2023, m, 15), 1.0, month=f"2023{m:02d}")
        for m in range(1, 13)
    ]
    return bronze(spark, lines).coalesce(1)


def test_import_does_not_sort_when_partitions_exceed_open_file_limit(
    spark, folder, few_open_files
):
    workload = measure_workload(
        spark, lambda: import_archive(create_single_partition_year_df(spark), folder)
    )
    assert workload.memory_while_writing("_source_url") == 0
    assert values(BronzeTable(spark, folder).read()) == values(
        to_bronze(create_single_partition_year_df(spark))
    )


def test_import_with_few_output_partitions_does_not_shuffle(spark, folder):
    workload = measure_workload(
        spark, lambda: import_archive(bronze(spark, build_hourly_lines(480)), folder)
    )
    tasks = workload.tasks_of("InsertInto", "_source_url")
    assert {
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    } == {0}


def test_refresh_does_not_sort_when_buckets_exceed_open_file_limit(
    spark, folder, setting, few_open_files
):
    setting("spark.sql.files.minPartitionNum", "1")
    files = [
        (f"R{number}", month) for number in range(60) for month in ("202401", "202402")
    ]
    import_archive(
        bronze(spark, [line(r, START, 5.0, month=m) for r, m in files]), folder
    )
    responses_df = responses(
        spark, *((r, m, 200, build_feed_csv(r, m, 1.0)) for r, m in files[:60])
    )
    workload = measure_workload(
        spark, lambda: ingest.daily_refresh(responses_df, folder, by_region=True)
    )
    assert workload.memory_while_writing("_source_url") == 0
    assert values(BronzeTable(spark, folder).read(), "rrp") == [1.0] * 60 + [5.0] * 60


def test_compaction_of_many_months_uses_two_scans_and_no_sort(
    spark, tmp_path, setting, few_open_files
):
    setting("spark.sql.maxMetadataStringLength", "2000")
    create_single_partition_year_df(spark).write.parquet(str(tmp_path / "archive"))
    archive_df = spark.read.parquet(str(tmp_path / "archive"))
    bronze_dir = str(tmp_path / "bronze")
    workload = measure_workload(
        spark, lambda: compaction.compact(archive_df, bronze_dir)
    )
    assert workload.memory_while_writing("_source_url") == 0
    assert sum(str(tmp_path / "archive") in str(plan) for plan in workload.plans) == 2
    assert values(BronzeTable(spark, bronze_dir).read()) == values(
        to_bronze(archive_df)
    )


def test_concurrent_write_keeps_open_file_limit_after_first_write_ends(
    spark, folder, monkeypatch
):
    df = spark.range(50, numPartitions=1).withColumn("part", F.col("id") % 5)
    original_parquet = DataFrameWriter.parquet
    first_started = Event()
    second_started = Event()
    limits = []

    def write_with_overlap(writer, path, **options):
        if path.endswith("first"):
            first_started.set()
            assert second_started.wait(60)
        else:
            second_started.set()
            first_future.result()
        limits.append(spark.conf.get(OPEN_FILES_SETTING))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_overlap)
    with ThreadPoolExecutor() as pool:
        first_future = pool.submit(write_unsorted, df, f"{folder}/first", "part")
        assert first_started.wait(60)
        write_unsorted(df, f"{folder}/second", "part")
    assert limits == ["256", "256"]
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    assert values(spark.read.parquet(f"{folder}/second")) == values(df)


def test_release_does_not_sort_when_months_exceed_open_file_limit(
    spark, folder, few_open_files
):
    archive_df = create_single_partition_year_df(spark)
    regions_df = catalog(spark, {"NSW1": "East"})
    workload = measure_workload(
        spark, lambda: release.release(archive_df, regions_df, folder)
    )
    assert workload.memory_while_writing(f"/{silver.NAME}") == 0
    assert (
        values(release.read_release(spark, folder)[silver.NAME], silver.PRICE)
        == [1.0] * 12
    )


def test_median_aggregation_reads_large_file_in_small_splits(spark, folder, setting):
    setting("spark.sql.files.minPartitionNum", "1")
    df = spark.range(40_000, numPartitions=1).select(
        (F.col("id") % 200).alias("key"),
        F.col("id").cast("double").alias("value"),
        F.lpad(F.col("id").cast("string"), 1000, "0").alias("padding"),
    )
    df.write.option("parquet.block.size", 1024 * 1024).parquet(
        folder, compression="none"
    )
    parquet_df = spark.read.parquet(folder)
    results = []
    workload = measure_workload(
        spark,
        lambda: results.extend(
            values(aggregate_with_median(parquet_df, ["key"], "value", []))
        ),
    )
    tasks = workload.tasks_of("percentile_approx")
    assert max(task["Input Metrics"]["Records Read"] for task in tasks) < 20_000
    assert results == [(key, 200, key + 19_900.0) for key in range(200)]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
