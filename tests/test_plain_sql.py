"""Verify that every query with an exact result matches its plain SQL equivalent."""

import pytest

from gridspark.operators.joins import BROADCAST_LIMIT_SETTING
from gridspark.plain_sql import has_plain_sql, load_plain_sql
from gridspark.registry import discover_queries
from tests.awkward import write_tables
from tests.compare import assert_same_rows, run_sql

EXACT_QUERIES = [name for name in discover_queries() if has_plain_sql(name)]


def check(spark, query_name, source_dir):
    expected = run_sql(load_plain_sql(query_name), source_dir)
    assert_same_rows(discover_queries()[query_name](spark, source_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert check(spark, name, awkward_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "ingest_bronze",
        "gold_energy_cost_interval_mean",
        "daily_completeness",
        "rolling_price_stats",
        "underlying_price",
        "price_coupling_groups",
    ],
)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert check(spark, name, f"{data_dir}/sf0.01") > 0


@pytest.mark.parametrize(
    "name", ["fact_with_region", "bronze_compaction", "procurement_backtest"]
)
def test_matches_sql_with_broadcast_disabled(spark, awkward_dir, setting, name):
    setting(BROADCAST_LIMIT_SETTING, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "feed_to_gold",
        "ci_build",
        "stream_gold_energy_cost",
        "buyer_monthly_statement",
        "lakehouse_export",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    check(spark, name, write_tables(tmp_path))
