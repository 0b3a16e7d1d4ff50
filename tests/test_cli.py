"""Test the CLI commands as a scheduler would invoke them, using a fake portal with synthetic files."""

import json
from datetime import datetime

import pytest

from gridspark.cli import main
from gridspark.models import fact
from gridspark.plans.fact_refresh import IncrementalFact
from gridspark.plans.upsert import CurrentIntervals
from gridspark.sources.tables import read_table
from gridspark.storage.release import read_release
from gridspark.streaming.prices import PriceBoard
from tests.awkward import write_tables
from tests.rows import build_feed_csv, line, values


@pytest.fixture
def run(spark, tmp_path):
    """Create a fake portal under `tmp_path` and return a CLI runner that expands `@` to `tmp_path`."""
    (tmp_path / "portal").mkdir()
    prices = {("NSW1", "202312"): 1, ("NSW1", "202401"): 2, ("SA1", "202401"): 3}
    for (region, month), price in prices.items():
        filename = f"PRICE_AND_DEMAND_{month}_{region}.csv"
        (tmp_path / "portal" / filename).write_text(
            build_feed_csv(region, month, price)
        )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


INGEST_ARGS = "--base-url @/portal --landing @/landing --as-of 2024-01-20"


def test_daily_builds_fact_table(spark, run):
    assert (
        run(
            f"daily {INGEST_ARGS} --bronze @/bronze --target @/models --schema-prefix daily_"
        )
        == 0
    )
    assert values(spark.table(f"daily_marts.{fact.NAME}"), "avg_price_aud_mwh") == [
        2,
        3,
    ]


def test_ci_exits_nonzero_on_failed_check(tmp_path, run):
    (tmp_path / "portal/PRICE_AND_DEMAND_202401_SA1.csv").write_text(
        build_feed_csv("sa1", "202401", 3)
    )
    assert run(f"ci {INGEST_ARGS} --output @/ci") == 1


def test_quick_start_builds_release_from_landing_files(spark, tmp_path, run):
    assert (
        run("quick-start --landing @/portal --as-of 2024-02-05 --output @/start") == 0
    )
    released_tables = read_release(spark, f"{tmp_path}/start/release")
    assert values(released_tables[fact.NAME], "avg_price_aud_mwh") == [2, 3]


def test_batch_jobs_process_archive_end_to_end(spark, tmp_path, run, capsys):
    timestamp = "2024/01/30 08:00:00"
    published_at = datetime(2024, 3, 1)
    superseded = line("SA1", timestamp, 1.0, downloaded="2024-02-01T20:00:00")
    write_tables(
        tmp_path,
        price_and_demand=[superseded, line("SA1", timestamp, 2.0)],
        dispatch_prices=[(1, "SA1", timestamp, 1200.0, 3.0, "TRADE", published_at)],
    )
    for command in [
        "backfill --landing @/portal --bronze @/bronze",
        "import --prefix @/price_and_demand.parquet --bronze @/archive",
        "compact --archive @/archive --bronze @/bronze",
        "release --bronze @/bronze --output @/release",
        "refresh-fact --archive @/bronze --output @/gold",
        "upsert --rebuild-from @/bronze --messages @/dispatch_prices.parquet --output @/current",
        "dashboard --bronze @/bronze --plans @/load_plans.parquet --output @/pages",
        "export --bronze @/bronze --output @/export",
        "bill --bronze @/bronze --plans @/load_plans.parquet --output @/bills",
        "superseded --table @/bronze",
    ]:
        assert run(command) == 0

    for df in (
        read_release(spark, f"{tmp_path}/release")[fact.NAME],
        read_release(spark, f"{tmp_path}/pages")["headlines"],
        IncrementalFact(spark, f"{tmp_path}/gold").fact.read(),
        spark.table(f"released.{fact.NAME}"),
        spark.table("dashboard.headlines"),
        spark.read.parquet(f"{tmp_path}/export/fact"),
    ):
        assert values(df, "avg_price_aud_mwh") == [2]
    assert values(
        CurrentIntervals(spark, f"{tmp_path}/current").read(), "rrp_aud_mwh"
    ) == [3]
    assert capsys.readouterr().out.startswith(f"{tmp_path}/bronze/_versions/00000001-")


def test_stream_processes_available_data_and_exits(spark, tmp_path, run, awkward_dir):
    read_table(spark, awkward_dir, "dispatch_prices").write.parquet(f"{tmp_path}/inbox")
    assert run("stream board --inbox @/inbox --output @/board") == 0
    assert "NSW1" in values(
        PriceBoard(spark, f"{tmp_path}/board").result(), "region_id"
    )


def test_query_writes_parquet_output(spark, tmp_path, run, awkward_dir):
    assert run(f"query price_overview --source {awkward_dir} --output @/overview") == 0
    assert not spark.read.parquet(f"{tmp_path}/overview").isEmpty()


def test_download_requires_landing_directory(run):
    with pytest.raises(SystemExit):
        run("ingest --base-url @/portal --responses @/log --bronze @/bronze")
