from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridspark.plain_sql import load_plain_sql
from gridspark.sources import schemas
from gridspark.sources.tables import read_table
from gridspark.streaming.alerts import SpikeAlerts
from gridspark.streaming.bronze import FeedToBronze
from gridspark.streaming.job import read_feed_stream
from gridspark.streaming.pairing import DispatchTradingPairs
from gridspark.streaming.prices import HalfHourBars, LiveFact, PriceBoard
from gridspark.streaming.silver import QualityMonitor, SilverMessages
from tests.compare import assert_same_rows, run_sql
from tests.rows import build_feed_csv, create_dataframe, responses

JOBS = {
    "stream_feed_to_bronze": FeedToBronze,
    "stream_silver_dedup": SilverMessages,
    "stream_latest_price": PriceBoard,
    "stream_gold_energy_cost": LiveFact,
    "stream_trading_price_30min": HalfHourBars,
    "stream_spike_alerts": SpikeAlerts,
    "stream_dispatch_trading_join": DispatchTradingPairs,
    "stream_quality_monitor": QualityMonitor,
}


def select_alternate_rows(spark, source_dir, table, parity):
    """Select every other row, so duplicates, revisions and adjacent rows span batches out of order."""
    return read_table(spark, source_dir, table).filter(
        F.col("_metadata.row_index") % 2 == parity
    )


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_out_of_order_data_and_mid_batch_crash(
    spark, awkward_dir, folder, stopping, name
):
    job_cls = JOBS[name]
    args = (
        [read_table(spark, awkward_dir, "region_catalog")]
        if job_cls is QualityMonitor
        else []
    )

    def run_batch(batch_id):
        job = job_cls(spark, folder, *args)
        inputs = [
            select_alternate_rows(spark, awkward_dir, table, batch_id)
            for table in job.inputs
        ]
        job.apply(job.prepare(*inputs), batch_id)
        return job

    run_batch(0)
    if job_cls is PriceBoard:
        run_batch(1)
    else:
        with stopping(after_commits=1):
            run_batch(1)
    assert_same_rows(run_batch(1).result(), run_sql(load_plain_sql(name), awkward_dir))


def get_rewritten_partitions(job, table, first_batch, second_batch):
    """Apply two batches and return the table partitions that the second replaces or adds."""
    job.apply(job.prepare(*first_batch), 0)
    before = table.folder.current.parts
    job.apply(job.prepare(*second_batch), 1)
    assert len(before) > 2
    return {
        key
        for key, entry in table.folder.current.parts.items()
        if before.get(key) != entry
    }


@pytest.mark.parametrize(
    ("kind", "table", "expected"),
    [
        (HalfHourBars, lambda job: job.bars, {"2024-01-11-08"}),
        (DispatchTradingPairs, lambda job: job.pairs, {"2024-01-11-08"}),
        (LiveFact, lambda job: job.fact.rows, {"2024-01-11", "2024-01-12"}),
    ],
)
def test_single_message_rewrites_only_affected_partitions(
    spark, folder, kind, table, expected
):
    def build_batch(price, *day_hours):
        sent_at = datetime(2024, 2, price)
        rows = [
            (
                100 * price + n,
                "NSW1",
                f"2024/01/{day} {hour}:05:00",
                1.0,
                price,
                "TRADE",
                sent_at,
            )
            for n, (day, hour) in enumerate(day_hours)
        ]
        rows_by_table = {"dispatch_prices": rows, "trading_prices": []}
        return [
            create_dataframe(spark, rows_by_table[name], schemas.TABLE_SCHEMAS[name])
            for name in kind.inputs
        ]

    job = kind(spark, folder)
    history = build_batch(1, *((day, hour) for day in range(10, 14) for hour in (8, 9)))
    assert (
        get_rewritten_partitions(job, table(job), history, build_batch(2, (11, 8)))
        == expected
    )


def test_single_file_rewrites_only_its_bronze_bucket(spark, folder):
    files = [
        (f"R{n}", "202401", 200, build_feed_csv(f"R{n}", "202401", 1))
        for n in range(30)
    ]
    updates_df = responses(spark, *[("R0", "202312", 404, None)] * 30, files[0])
    job = FeedToBronze(spark, folder)
    assert (
        len(
            get_rewritten_partitions(
                job, job.bronze, [responses(spark, *files)], [updates_df]
            )
        )
        == 1
    )


def test_crashed_query_resumes_from_checkpoint(spark, awkward_dir, folder, stopping):
    messages_df = read_table(spark, awkward_dir, "dispatch_prices")
    messages_df.repartition(3).write.parquet(f"{folder}/inbox")

    def run_available_batches():
        job = SilverMessages(spark, f"{folder}/job")
        stream_df = read_feed_stream(
            spark, "dispatch_prices", f"{folder}/inbox", maxFilesPerTrigger=1
        )
        query = job.start(stream_df, availableNow=True)
        query.awaitTermination()
        return job, [progress["batchId"] for progress in query.recentProgress]

    with stopping(after_commits=3):
        run_available_batches()
    job, batch_ids = run_available_batches()
    assert batch_ids == [1, 2]
    valid_df, quarantined_df = (
        table.read().select("message_id") for table in (job.silver, job.quarantine)
    )
    assert_same_rows(
        valid_df.union(quarantined_df), messages_df.select("message_id").distinct()
    )
    assert not quarantined_df.isEmpty()
