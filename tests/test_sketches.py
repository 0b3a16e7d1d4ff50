"""Validate sketch estimates against exact results, on small edge-case groups and large groups."""

import pandas as pd
import pytest

from gridspark.plain_sql import load_plain_sql, expand_fragments
from gridspark.reports import queries
from gridspark.reports.sketches import QUANTILE_PERCENTS
from tests.compare import run_sql


@pytest.fixture(params=["awkward", "sample"])
def source(request, awkward_dir, data_dir):
    return awkward_dir if request.param == "awkward" else f"{data_dir}/sf0.01"


def test_quantile_rank_error_is_within_half_a_percent(spark, source):
    usable_pdf = run_sql(load_plain_sql("usable_rows"), source).to_pandas()
    groups = {(None, None): usable_pdf.price}
    groups |= {
        (region, None): prices
        for region, prices in usable_pdf.groupby("region_id").price
    }
    groups |= dict(iter(usable_pdf.groupby(["region_id", "settlement_month"]).price))

    estimates = queries.approx_price_quantiles(spark, source).collect()
    assert len(estimates) == len(groups) * len(QUANTILE_PERCENTS)
    for region, month, percent, count, estimate in estimates:
        prices, quantile = groups[region, month], percent / 100
        assert count == len(prices)
        assert prices.min() <= estimate <= prices.max()
        assert (prices < estimate).sum() <= (quantile + 0.005) * count + 1
        assert (prices <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_distinct_interval_counts_are_within_five_percent(spark, source):
    sql = """
        SELECT source_month, count(*) AS n, count(DISTINCT (region, ${stamp})) AS intervals
        FROM price_and_demand
        WHERE region IS NOT NULL AND ${stamp} IS NOT NULL AND isfinite(rrp + totaldemand)
        GROUP BY ROLLUP (source_month)
    """
    exact = {
        row["source_month"]: row
        for row in run_sql(expand_fragments(sql), source).to_pylist()
    }
    estimates = queries.approx_distinct_intervals(spark, source).collect()
    assert len(estimates) == len(exact)
    for month, count, estimate in estimates:
        assert count == exact[month]["n"]
        assert estimate == pytest.approx(exact[month]["intervals"], rel=0.05, abs=2)


def test_frequent_prices_include_common_and_exclude_rare_prices(spark, source):
    usable_pdf = run_sql(load_plain_sql("usable_rows"), source).to_pandas()
    region_counts = usable_pdf.groupby("region_id").size()
    exact_freqs = usable_pdf.groupby(["region_id", "price"]).size() / region_counts

    results = queries.approx_frequent_prices(spark, source).collect()
    approx_freqs = pd.Series(
        {(region, price): n / total for region, price, total, n in results}
    )
    assert len(approx_freqs) == len(results) > 0
    assert all(total == region_counts[region] for region, _, total, _ in results)
    assert set(exact_freqs[exact_freqs >= 0.01].index) <= set(approx_freqs.index)
    assert set(approx_freqs.index) <= set(exact_freqs[exact_freqs >= 0.005].index)
    assert all(
        abs(freq - exact_freqs[key]) <= 0.005 for key, freq in approx_freqs.items()
    )
