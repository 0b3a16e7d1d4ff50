import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridspark.models.inputs import read_valid_intervals
from gridspark.operators.components import connected_components
from gridspark.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from gridspark.operators.latest import top_n_per_key
from gridspark.operators.periods import to_epoch_day, with_period_totals
from gridspark.operators.ranks import (
    SMALL_GROUP_ROWS,
    aggregate_with_median,
    rank_values,
)
from gridspark.operators.timeseries import (
    with_bounded_window,
    with_next_timestamp,
    with_rolling_aggregates,
)
from gridspark.plain_sql import load_plain_sql
from gridspark.reports import zones
from gridspark.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.rows import create_dataframe, plan_of, values


def test_top_n_per_key_drops_duplicates_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_key(df, ["key"], ["id"])
    assert "Partial" in plan_of(top_df).split("Exchange")[1]
    assert values(top_df, "id") == [998, 999]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys = ["hot"] * 300 + [None] * 50 + [str(number) for number in range(100)]
    df = create_dataframe(
        spark, list(enumerate(keys)), "id int, key string"
    ).repartition(6, "id")
    lookup_df = create_dataframe(
        spark, [("hot", 1), (None, 2), ("7", 3), ("unused", 4)], "key string, value int"
    )
    broadcast_df = lookup_join(df, lookup_df, ["key"], how)
    setting(BROADCAST_LIMIT_SETTING, "0")
    salted_df = lookup_join(df, lookup_df, ["key"], how)

    assert "Broadcast" in plan_of(broadcast_df) and "Broadcast" not in plan_of(
        salted_df
    )
    assert_same_rows(salted_df, broadcast_df)
    assert salted_df.count() == {"left": 450, "left_anti": 99}.get(how, 351)


def test_salted_join_distributes_skewed_key_across_partitions(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(6400, numPartitions=64).select(
        (F.col("id") % 100 == 0).alias("key")
    )
    joined_df = lookup_join(
        skewed_df, create_dataframe(spark, [(False,), (True,)], "key boolean"), ["key"]
    )
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 6400 / 3
    )


def test_ranks_match_brute_force_counts(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), rng.randrange(80)) for _ in range(600)
    ]
    group_sizes = Counter(key for key, _ in rows)
    expected = {
        (
            key,
            value,
            ties,
            sum(k == key and v < value for k, v in rows),
            group_sizes[key],
        )
        for (key, value), ties in Counter(rows).items()
    }
    ranked_df = rank_values(
        create_dataframe(spark, rows, "key string, value int"), ["key"], "value"
    )
    assert set(values(ranked_df)) == expected


@pytest.mark.parametrize("limit", [4, SMALL_GROUP_ROWS])
def test_median_is_exact_above_and_below_group_size_threshold(spark, setting, limit):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)
    group_sizes = [1, 2, limit - 1, limit, limit + 1, limit + 2]
    groups = {size: [rng.random() for _ in range(size)] for size in group_sizes}
    groups[None] = [1.0] * limit + [2.0] * limit
    groups[-1] = [1.0] + [2.0] * 3 * limit
    rows = [(key, value) for key, group in groups.items() for value in group]
    rng.shuffle(rows)
    result_df = aggregate_with_median(
        create_dataframe(spark, rows, "key int, value double"),
        ["key"],
        "value",
        [],
        small_group_rows=limit,
    )
    assert {key: (count, median) for key, count, median in result_df.collect()} == {
        key: (len(group), statistics.median(group)) for key, group in groups.items()
    }


def test_median_is_exact_for_group_spanning_many_partitions(spark):
    size = 400_000
    df = spark.range(size, numPartitions=40).select(
        F.lit("hot").alias("key"),
        (F.col("id") * 7919 % size).cast("double").alias("value"),
    )
    assert values(aggregate_with_median(df, ["key"], "value", []), "median") == [
        (size - 1) / 2
    ]


@pytest.fixture(scope="module")
def series():
    """Return an irregular three-week time series with many timestamps a whole number of hours apart."""
    rng = random.Random(5)
    offsets = {
        rng.randrange(500) * 3600 + rng.choice([0, 0, 0, 1, -1]) for _ in range(500)
    }
    return {
        datetime(1969, 12, 20) + timedelta(seconds=s): rng.randrange(99)
        for s in offsets
    }


def create_time_series_df(spark, series):
    rows = [(region, *point) for point in series.items() for region in "ab"]
    return create_dataframe(
        spark, rows, "region_id string, settlement_ts timestamp_ntz, value int"
    )


def get_values_in_window(series, current_ts, start_offset, end_offset):
    return [
        v
        for ts, v in series.items()
        if start_offset <= (ts - current_ts).total_seconds() <= end_offset
    ]


def test_rolling_aggregates_match_brute_force(spark, series):
    value = F.col("value")
    rows = with_rolling_aggregates(
        create_time_series_df(spark, series), 2, {"sum": value}, {"max": value}
    ).collect()
    assert len(rows) == 2 * len(series)
    for row in rows:
        window_values = get_values_in_window(
            series, row.settlement_ts, 1 - 48 * 3600, 0
        )
        assert (row.sum, row.max) == (sum(window_values), max(window_values))


def test_bounded_window_spans_day_boundaries(spark, series):
    def build_counts(window, epoch_seconds):
        return {
            "before": F.count("value").over(
                window.orderBy(epoch_seconds).rangeBetween(-7200, -1)
            ),
            "after": F.count("value").over(
                window.orderBy(epoch_seconds).rangeBetween(1, 3600)
            ),
        }

    rows = with_bounded_window(
        create_time_series_df(spark, series), 7200, 3600, build_counts
    ).collect()
    assert len(rows) == 2 * len(series)
    for row in rows:
        assert row.before == len(
            get_values_in_window(series, row.settlement_ts, -7200, -1)
        )
        assert row.after == len(
            get_values_in_window(series, row.settlement_ts, 1, 3600)
        )


def test_next_timestamp_is_found_across_any_gap(spark):
    timestamps = [
        datetime(2020, 1, 1, 5),
        datetime(2020, 1, 1, 6),
        datetime(2024, 5, 5),
    ]
    df = create_time_series_df(spark, dict.fromkeys(timestamps, 0))
    result_df = with_next_timestamp(df, df.union(df), "next").filter("region_id = 'a'")
    assert values(result_df, "settlement_ts", "next") == list(
        zip(timestamps, [*timestamps[1:], None])
    )


def test_period_totals_are_unaffected_by_earlier_extreme_values(spark):
    amounts = [1e300, 1e14, 0.1, 0.2]
    daily_df = create_dataframe(
        spark,
        [
            ("a", date(2024, 1, day), amount)
            for day, amount in enumerate(amounts, start=1)
        ],
        "region_id string, settlement_date date, amount double",
    )
    lengths = (None, 0, 1, 2**31 - 1)
    periods_df = create_dataframe(
        spark,
        [(region, date(2024, 1, 3), length) for region in "ab" for length in lengths],
        "region_id string, start date, length int",
    )
    period_bounds = (to_epoch_day("start"), to_epoch_day("start") + F.col("length"))
    totals_df = with_period_totals(periods_df, daily_df, {"period": period_bounds})
    assert [
        amount
        for *_, amount in values(totals_df, "region_id", "length", "period.amount")
    ] == [
        *(None, 0.1, 0.3, None),
        *(None, 0.0, 0.0, None),
    ]


def test_connected_components_resolves_long_chains_per_graph(spark):
    chain = random.Random(6).sample(range(40), 40)
    edges = [("whole", a, b) for a, b in zip(chain, chain[1:])] + [
        ("cut", 1, 2),
        ("cut", 3, 4),
    ]
    symmetric_edges = [
        (graph, *endpoints) for graph, a, b in edges for endpoints in ((a, b), (b, a))
    ]
    components_df = connected_components(
        create_dataframe(
            spark, symmetric_edges, "graph string, node int, neighbour int"
        ),
        ["graph"],
    )
    assert values(components_df) == [
        *[("cut", 1, 1), ("cut", 2, 1), ("cut", 3, 3), ("cut", 4, 3)],
        *[("whole", node, 0) for node in range(40)],
    ]


@pytest.mark.parametrize("tile_regions", [1, 3])
def test_zone_tiling_preserves_all_region_pairs(spark, awkward_dir, tile_regions):
    catalog_df = read_table(spark, awkward_dir, "region_catalog")
    spreads_df = zones.compute_price_spreads(
        read_valid_intervals(spark, awkward_dir), catalog_df, tile_regions
    )
    assert_same_rows(
        spreads_df, run_sql(load_plain_sql("region_price_spread"), awkward_dir)
    )
