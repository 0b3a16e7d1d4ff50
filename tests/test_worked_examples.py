"""Test reports on small inputs against hand-calculated results. The feed files are synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from gridspark.registry import discover_queries
from tests.awkward import write_tables
from tests.rows import HEADER, line, values

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
EARLY = "2024-02-01T20:00:00"
USUAL = "2024-02-02T20:00:00"
LATE = "2024-02-02T20:00:00.500000"
# Invalid rows that every report must exclude.
UNUSABLE_LINES = [
    line(None, "2024/01/31 23:55:00", 999.0),
    line("A", None, 999.0),
    line("A", "2024/02/30 00:00:00", 999.0),
    line("A", "2024/02/01 00:00:00", math.nan, downloaded="2025"),
    line("A", "2024/02/01 00:10:00", 999.0, None, downloaded="2025"),
]


def at(minutes):
    """Return 2024-02-01 00:00 offset by the given number of minutes."""
    return datetime(2024, 2, 1) + timedelta(minutes=minutes)


def build_plan_row(
    plan_id, region="A", start=FEB, load=1.0, horizon=1, trailing=1, offer=None, buyer=1
):
    return plan_id, buyer, region, start, load, horizon, trailing, offer


def build_response_row(fetch_id, region, minutes, status, body=None):
    return (
        fetch_id,
        region,
        "202401",
        "https://feed.example/file.csv",
        at(minutes),
        status,
        body,
    )


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, lines, expected, **tables):
        source_dir = write_tables(
            tmp_path, price_and_demand=lines + UNUSABLE_LINES, **tables
        )
        assert values(discover_queries()[query_name](spark, source_dir)) == [
            tuple(
                pytest.approx(value) if type(value) in (int, float) else value
                for value in row
            )
            for row in expected
        ]

    return assert_query_result


def test_price_volatility(check):
    lines = [
        line("A", at(m), price)
        for m, price in [(-5, 10.0), (0, 16.0), (5, 12.0), (15, 20.0)]
    ]
    lines += [line("A", at(0), 99.0, downloaded=EARLY), line("A", at(5), 11.0)]
    check(
        "price_volatility",
        lines,
        [("A", JAN, 1, 0, None, None, None, None), ("A", FEB, 3, 2, 4, 5, 6, -4)],
    )


def test_demand_summary(check):
    rows = [(-60, 1.0, -12.0), (0, 2.0, 120.0), (60, 3.0, 120.0), (65, 4.0, 60.0)]
    check(
        "demand_summary",
        [line("A", at(m), price, demand) for m, price, demand in rows],
        [
            ("A", JAN, -1, -12, -12, at(-60), 1, None, None),
            ("A", FEB, 25, 60, 120, at(0), 2, 100 / 120, 132),
        ],
    )


def test_price_duration_curve(check):
    rows = [
        ("A", 0, 5.0, 1.0),
        ("A", 5, 5.0, 2.0),
        ("A", 10, -1.0, 3.0),
        ("B", 0, 7.0, 0.0),
    ]
    steps = [
        *[
            ("A", 1, 33, 5, 3),
            ("A", 34, 66, 5, 2),
            ("A", 67, 100, -1, 1),
            ("B", 1, 100, 7, 0),
        ],
        *[
            (None, 1, 25, 7, 3),
            (None, 26, 50, 5, 2),
            (None, 51, 75, 5, 1),
            (None, 76, 100, -1, 0),
        ],
    ]
    check(
        "price_duration_curve",
        [line(region, at(m), price, demand) for region, m, price, demand in rows] * 2,
        [
            (r, pct, *levels)
            for r, first, last, *levels in steps
            for pct in range(first, last + 1)
        ],
    )


def test_spike_episodes(check):
    prices = [(-5, 301.0), (0, 310.0), (2, 302.0), (5, 300.0), (10, 400.0), (16, 500.0)]
    check(
        "spike_episodes",
        [line("A", at(m), price) for m, price in prices]
        + [line("A", at(5), 900.0, 1.0, EARLY)],
        [
            ("A", at(-5), at(2), 3, 310, 1300),
            ("A", at(10), at(10), 1, 400, 10_000),
            ("A", at(16), at(16), 1, 500, 20_000),
        ],
    )


def test_interval_fill(check):
    check(
        "interval_fill",
        [
            line("A", at(m), price)
            for m, price in [(-17, 1.0), (-10, 2.0), (40, 3.0), (44, 4.0)]
        ],
        [
            ("A", at(-15), at(-17), 1, 1200, True),
            *(("A", at(m), at(-10), 2, 1200, m != -10) for m in range(-10, 21, 5)),
            ("A", at(40), at(40), 3, 1200, False),
        ],
    )


def test_interval_gaps(check):
    check(
        "interval_gaps",
        [line("A", at(m), 1.0) for m in (-10, 5, 5, 11, 16)] + [line("B", at(0), 1.0)],
        [("A", at(-10), at(5), 2), ("A", at(5), at(11), 1)],
    )


def test_buyer_cost_at_risk(check):
    lines = [line("A", datetime(2024, 1, day), float(day)) for day in range(1, 21)]
    lines += [line("B", at(0), 10.0), line("B", at(5), 32.0)]
    plans = [
        build_plan_row(1, load=3.0),
        build_plan_row(2, load=-2.0, start=None),
        build_plan_row(3, "B"),
        build_plan_row(4, "C"),
    ]
    plans += [
        build_plan_row(5, load=math.nan),
        build_plan_row(6, buyer=None),
        build_plan_row(7, "a", buyer=2),
    ]
    check(
        "buyer_cost_at_risk",
        lines,
        [(1, 3, 21, 11 * 24, 20 * 24, 21 * 24)],
        load_plans=plans,
    )


def test_procurement_backtest(check):
    prices = [
        (-1500, 777.0),
        (-125, 40.0),
        (-120, 8.0),
        (0, 10.0),
        (1435, 20.0),
        (1440, 777.0),
    ]
    plans = [
        build_plan_row(1, load=6.0, offer=50.0),
        build_plan_row(2, load=None, trailing=0),
        build_plan_row(3, start=None),
    ]
    check(
        "procurement_backtest",
        [line("A", at(m), price) for m, price in prices],
        [
            (1, 28, 2, 15, 15, 50),
            (2, None, 2, 15, None, None),
            (3, None, 0, None, None, None),
        ],
        load_plans=plans,
    )


def test_prices_outside_plan_period_do_not_affect_results(check):
    year_before = datetime(2023, 1, 31, 12)
    peak = at(-720)
    off_peak = at(-60)
    lines = [
        line("A", year_before, 1e40),
        line("A", peak, 2e15),
        line("A", off_peak, 2e15),
    ]
    lines += [line("B", year_before + timedelta(minutes=m), 1e308) for m in (0, 5)]
    lines += [line("B", peak, 50.0), line("B", off_peak, 50.0)]
    plans = [build_plan_row(1), build_plan_row(2, "B")]
    expected_costs = [(1, JAN_31, 2e15, 2e15, 48e15), (2, JAN_31, 50, 50, 1200)]
    check("procurement_cost", lines, expected_costs, load_plans=plans)
    expected_backtests = [(1, 2e15, 0, None, None, None), (2, 50, 0, None, None, None)]
    check("procurement_backtest", lines, expected_backtests, load_plans=plans)


def test_buyer_monthly_statement(check):
    lines = [line("A", at(-10), 10.0), line("A", at(-5), 30.0), line("A", at(0), -5.0)]
    lines += [line("B", at(1440), 1.0)]
    plans = [
        build_plan_row(1, start=JAN_30, load=2.0, horizon=2**31 - 1),
        build_plan_row(2, start=JAN_31, load=-1.0, horizon=2, offer=100.0),
        build_plan_row(3, "C", load=-3.0, offer=math.inf),
        build_plan_row(4, start=date(2024, 2, 3)),
        build_plan_row(5, horizon=0),
    ]
    check(
        "buyer_monthly_statement",
        lines,
        [
            (1, "A", JAN, 2, 2, 1, 24, 24 * 20, 48 * 20 - 2400),
            (1, "A", FEB, 2, 2, 1, 24, 24 * -5, 48 * -5 - 2400),
            (1, "C", FEB, 1, -3, 1, 0, 0, 0),
        ],
        load_plans=plans,
    )


def test_price_revision_history(check):
    versions = [(EARLY, 5.0), (USUAL, 7.0), (USUAL, 6.0), (LATE, 5.0), ("2024-03", 5.0)]
    lines = [line("A", at(0), price, downloaded=time) for time, price in versions]
    lines += [
        line("A", at(5), 1.0, demand, time)
        for demand, time in [(1.0, EARLY), (2.0, LATE)]
    ]
    check(
        "price_revision_history",
        lines,
        [
            ("A", at(0), 1, 5, EARLY, USUAL),
            ("A", at(0), 2, 7, USUAL, LATE),
            ("A", at(0), 3, 5, LATE, None),
        ],
    )


def test_fact_restatement(check):
    lines = [line("A", at(0), price, downloaded=EARLY) for price in (400.0, 1.0)]
    lines += [line("A", at(0), 300.0), line("A", at(5), 10.0), line("A", at(5), 20.0)]
    reverted_prices = [(1.0, EARLY), (2.0, USUAL), (1.0, LATE)]
    lines += [
        line("A", at(-5), price, downloaded=time) for price, time in reverted_prices
    ]
    check("fact_restatement", lines, [("A", FEB, 2, 1, 42_000, 32_000, 1, 0)])


def test_zone_coincident_peak(check):
    demands = [
        ("A", 0, 0.3),
        ("A", 5, 0.1),
        ("B", 5, 0.2),
        ("A", -5, 5.0),
        ("B", -5, -5.0),
    ]
    lines = [
        line(region, at(m), 7.0, demand)
        for region, m, demand in [*demands, ("C", 5, 9.0)]
    ]
    check(
        "zone_coincident_peak",
        [*lines, line("A", at(0), 8.0, 99.0, EARLY)],
        [
            ("East", JAN, "A", at(-5), 0, 5, 7, None),
            ("East", JAN, "B", at(-5), 0, -5, 7, None),
            ("East", FEB, "A", at(0), 0.3, 0.3, 7, 100),
        ],
        region_catalog=[
            ("A", "", "East", None),
            ("B", "", "East", None),
            ("C", "", None, None),
        ],
    )


def test_market_cost_rollup(check):
    lines = [
        line(region, at(0), price) for region, price in zip("ABC", [300.0, 301.0, -1.0])
    ]
    matched_totals = (2, 200, 60_100, 30_100)
    unmatched_totals = (1, 100, -100, 0)
    check(
        "market_cost_rollup",
        lines,
        [
            ("market", FEB, "Pool", None, None, *matched_totals),
            ("market", FEB, None, None, None, *unmatched_totals),
            ("region", FEB, "Pool", "East", "A", 1, 100, 30_000, 0),
            ("region", FEB, "Pool", "East", "B", 1, 100, 30_100, 30_100),
            ("region", FEB, None, None, "C", *unmatched_totals),
            ("total", FEB, None, None, None, 3, 300, 60_000, 30_100),
            ("zone", FEB, "Pool", "East", None, *matched_totals),
            ("zone", FEB, None, None, None, *unmatched_totals),
        ],
        region_catalog=[("A", "", "East", "Pool"), ("B", "", "East", "Pool")],
    )


def test_underlying_price(check):
    prices = [9.0, 11.0] * 10 + [100.0, 10_000.0]
    check(
        "underlying_price",
        [line("A", at(5 * n), price) for n, price in enumerate(prices)]
        + [line("A", at(-5), 4.0)],
        [("A", JAN, 0, 1, 0, 4, 4, 4), ("A", FEB, 2, 20, 2, 10, 9, 11)],
    )


def test_smoothed_price(check):
    prices = [(-120, 5.0), (-5, 15.0), (415, 20.0), (420, 7.0), (9 * 1440, 62.0)]
    check(
        "smoothed_price",
        [line("A", at(m), price) for m, price in prices],
        [
            ("A", "off_peak", JAN_31, 10, 10),
            ("A", "off_peak", FEB, 20, 12),
            ("A", "off_peak", date(2024, 2, 10), 62, 22),
            ("A", "peak", FEB, 7, 7),
        ],
    )


def test_seasonal_price_decomposition(check):
    days = [datetime(2020, 1, 1) + timedelta(days=n) for n in range(730)]
    timestamps = [f"{day:%Y/%m/%d} 0:0:0" for day in days]
    history = [
        (region, ts, 1.0, n, EARLY)
        for n, ts in enumerate(timestamps)
        for region in "AB"
    ]
    # A linear series equals its trend wherever there is half a year of data on both sides.
    check(
        "seasonal_price_decomposition",
        [],
        [
            *(
                (
                    "A",
                    day.date(),
                    n,
                    *((n, 0, 0, 0) if 182 <= n <= 547 else (None, 0, 0, None)),
                )
                for n, day in enumerate(days)
            ),
            *(
                ("B", day.date(), n, None, None, None, None)
                for n, day in enumerate(days[:-1])
            ),
        ],
        price_history=history[:-1],
    )


def test_feed_freshness(check):
    lines = [
        line("A", at(-1440.5), 1.0),
        line("B", at(-1441), 1.0),
        line("NSW1", at(0), 1.0),
    ]
    fetch_log = [
        (1, "A", 0, 503),
        (2, "A", 1, 200),
        (3, "A", 1, 404),
        (4, "A", 2, None),
    ]
    fetch_log += [(5, "C", 0, 500)]
    check(
        "feed_freshness",
        lines,
        [
            ("A", at(-1440.5), 1440, False, 4, 3, at(1), 1),
            ("B", at(-1441), 1441, True, 0, 0, None, 0),
            ("C", None, None, True, 1, 1, None, 1),
            ("NSW1", at(0), 0, False, 0, 0, None, 0),
        ],
        feed_responses=[build_response_row(*row) for row in fetch_log],
    )


def test_feed_schema_drift(check):
    drifted_header = '"RRP",REGION,,"a,b",rrp'
    fetch_log = [
        build_response_row(1, "A", 5, 200, f"\ufeff{HEADER}\r\nline"),
        build_response_row(2, "B", 0, 200, HEADER),
        build_response_row(3, "B", 1, 200, f"{HEADER}\n"),
        build_response_row(4, "A", 2, 200, f"{drifted_header}\n"),
        build_response_row(5, "A", 3, 200, ""),
        build_response_row(6, "A", 9, 503, HEADER),
        build_response_row(7, "A", 9, 200),
    ]
    check(
        "feed_schema_drift",
        [],
        [
            ("", HEADER, "", False, 1, 1, at(3), at(3)),
            (
                drifted_header,
                "SETTLEMENTDATE,TOTALDEMAND,PERIODTYPE",
                "a,b,rrp",
                True,
                1,
                1,
                at(2),
                at(2),
            ),
            (HEADER, "", "", False, 3, 2, at(0), at(5)),
        ],
        feed_responses=fetch_log,
    )


def test_dispatch_trading_basis(check):
    trades = [(-60, 1.0, USUAL), (0, 99.0, EARLY), (0, 10.0, USUAL), (5, 1.0, USUAL)]
    trades += [(30, 51.0, USUAL), (60, 1.0, USUAL)]
    check(
        "dispatch_trading_basis",
        [
            line("A", at(m), price)
            for m, price in [(-30, 777.0), (-25, 10.0), (0, 20.0), (5, 50.0)]
        ],
        [("A", JAN_31, 1, 0, None, None, None), ("A", FEB, 3, 2, -2, 3, 5)],
        trading_prices=[
            ("A", f"{at(m):%Y/%m/%d %H:%M:%S}", *rest) for m, *rest in trades
        ],
    )


def test_hedge_settlement_prices(check):
    friday = datetime(2024, 3, 29, 7)
    saturday = datetime(2024, 3, 30, 12)
    prices = [
        (friday, 420.0),
        (saturday, 300.0),
        (friday - timedelta(minutes=5), -120.0),
    ]
    check(
        "hedge_settlement_prices",
        [line("A", *row) for row in [*prices, (datetime(2024, 4, 1), 5.0)]],
        [("A", JAN, 3, 200, 420, 40, 10), ("A", date(2024, 4, 1), 1, 5, None, 0, 0)],
    )


def test_storage_arbitrage_value(check):
    jan_prices = [(-120, 100.0), (-60, 110.0)]
    feb_prices = [
        (0, 500.0),
        (60, 0.0),
        (65, 20.0),
        (120, 10.0),
        (180, 100.0),
        (240, 100.0),
    ]
    check(
        "storage_arbitrage_value",
        [line("A", at(m), price) for m, price in jan_prices + feb_prices],
        [("A", FEB, 1, 10, 3, 100, 75)],
    )


def test_live_archive_reconciliation(check):
    messages = [
        (1, "A", 0, 99.0),
        (2, "A", 0, 12.0),
        (3, "A", 5, 10.0),
        (4, "A", 20, 1.0),
    ]
    messages += [(5, "B", 0, 1.0)]
    check(
        "live_archive_reconciliation",
        [line("A", at(m), 10.0) for m in (-5, 0, 5, 15)] + [line("C", at(0), 1.0)],
        [("A", FEB, 3, 1, 1, 1, 200), ("B", FEB, 1, 1, 0, 0, None)],
        dispatch_prices=[
            (
                message_id,
                region,
                f"{at(m):%Y/%m/%d %H:%M:%S}",
                1200.0,
                price,
                "TRADE",
                at(0),
            )
            for message_id, region, m, price in messages
        ],
    )
