from datetime import datetime

from gridspark.models import fact, silver
from gridspark.models.inputs import CURRENT_SETTING, read_current_intervals
from gridspark.plans.fact_refresh import IncrementalFact
from gridspark.plans.upsert import CurrentIntervals
from gridspark.reports import prices
from gridspark.sources import schemas
from tests.compare import assert_same_rows
from tests.rows import bronze, create_dataframe, line, create_usable_silver_df, values


def messages(spark, *rows):
    """Build NSW1 dispatch messages from (id, January settlement day, price, February publish day) tuples."""
    return create_dataframe(
        spark,
        [
            (
                message_id,
                "NSW1",
                f"2024/01/{day} 08:00:00",
                1.0,
                price,
                "TRADE",
                datetime(2024, 2, publish_day, 20),
            )
            for message_id, day, price, publish_day in rows
        ],
        schemas.DISPATCH_PRICES,
    )


def test_upsert_never_overwrites_newer_value_with_older(spark, folder, setting):
    intervals = CurrentIntervals(spark, folder)
    archive_lines = [
        line("NSW1", datetime(2024, 1, day, 8), 1.0) for day in (10, 11, 12)
    ]
    intervals.rebuild(create_usable_silver_df(spark, archive_lines))

    first_batch_df = messages(
        spark, (1, 10, 2.0, 1), (2, 11, 2.0, 2), (3, 12, 2.0, 4), (4, 13, 2.0, 1)
    )
    assert intervals.merge(first_batch_df) == {"2024-01-12", "2024-01-13"}
    assert intervals.merge(first_batch_df) == set()
    assert intervals.merge(messages(spark, (5, 12, 3.0, 3), (6, 13, 3.0, 1))) == {
        "2024-01-13"
    }
    columns = ["settlement_ts", silver.PRICE, "merge_action", "message_id"]
    assert [row[1:] for row in values(intervals.read(), *columns)] == [
        (1.0, "kept", None),
        (1.0, "kept", None),
        (2.0, "updated", 3),
        (3.0, "updated", 6),
    ]
    top_price_df = prices.get_top_price_intervals(intervals.intervals(), count=1)
    assert values(top_price_df, "settlement_ts") == [datetime(2024, 1, 13, 8)]
    setting(CURRENT_SETTING, folder)
    assert_same_rows(
        read_current_intervals(spark, "no archive is read"), intervals.intervals()
    )


def build_monthly_line(month, price, downloaded_at, region="NSW1"):
    return line(
        region,
        datetime(2024, month, 15, 8),
        price,
        1200.0,
        downloaded_at,
        f"2024{month:02d}",
    )


def test_refresh_rewrites_only_changed_month_partitions(spark, folder, stopping):
    history = [
        build_monthly_line(month, 10.0 * month, "2024-08-01T20:00:00")
        for month in (1, 2, 4, 5, 7)
    ]
    null_price_line = build_monthly_line(2, None, "2024-08-02T20:00:00")
    unchanged_line = build_monthly_line(7, 70.0, "2024-08-02T20:00:00")
    archive_df = bronze(spark, [*history, null_price_line, unchanged_line])
    IncrementalFact(spark, folder).refresh(bronze(spark, history))

    gold = IncrementalFact(spark, folder)
    unchanged_files = gold.fact.read({"2024-01", "2024-05", "2024-07"}).inputFiles()
    with stopping(after_commits=1):
        gold.refresh(archive_df, since="2024-08-02")
    gold = IncrementalFact(spark, folder)
    assert gold.refresh(archive_df, since="2024-08-02") == set()

    assert gold.fact.partitions == {"2024-01", "2024-04", "2024-05", "2024-07"}
    assert (
        gold.fact.read({"2024-01", "2024-05", "2024-07"}).inputFiles()
        == unchanged_files
    )
    latest_df = bronze(spark, [history[0], *history[2:]])
    assert_same_rows(gold.fact.read(), fact.energy_cost(silver.clean_bronze(latest_df)))


def test_refresh_ignores_stale_download(spark, folder):
    newer = build_monthly_line(1, 10.0, "2024-08-02T20:00:00")
    older = build_monthly_line(1, 99.0, "2024-08-01")
    gold = IncrementalFact(spark, folder)
    assert gold.refresh(bronze(spark, [newer])) == {"2024-01"}
    assert gold.refresh(bronze(spark, [newer, older])) == set()
    assert values(gold.fact.read(), "avg_price_aud_mwh") == [10.0]


def test_refresh_maintains_out_of_month_rows_without_rereading_source_files(
    spark, folder
):
    def build_file_lines(month, price, downloaded_at, *out_of_month_rows):
        lines = [
            line(*row, 1200.0, downloaded_at, f"2024{month:02d}")
            for row in out_of_month_rows
        ]
        return [build_monthly_line(month, price, downloaded_at), *lines]

    first_download = "2024-08-01T20:00:00"
    second_download = "2024-08-02T20:00:00"
    january = build_file_lines(
        1,
        10.0,
        first_download,
        ("NSW1", None, 1.0),
        ("NSW1", "2024/05/15 09:00:00", 2.0),
    )
    old_may = build_file_lines(
        5, 50.0, first_download, ("NSW1", None, 3.0), (None, "2024/03/01 00:00:00", 4.0)
    )
    new_may = build_file_lines(
        5,
        55.0,
        second_download,
        ("NSW1", None, 5.0),
        ("NSW1", "2024/06/01 00:00:00", 6.0),
    )
    gold = IncrementalFact(spark, folder)
    gold.refresh(bronze(spark, january + old_may))

    # Omit January's file even though it contributes rows to the May and undated partitions.
    rewritten_partitions = gold.refresh(
        bronze(spark, old_may + new_may), since="2024-08-02"
    )
    assert rewritten_partitions == {"2024-03", "2024-05", "2024-06", "undated"}
    expected_df = fact.energy_cost(
        silver.clean_bronze(bronze(spark, january + new_may))
    )
    assert_same_rows(gold.fact.read(), expected_df)
