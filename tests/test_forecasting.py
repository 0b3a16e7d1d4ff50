import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.forecasting import day_ahead, load_shapes, outlook, queries, spikes
from gridspark.plain_sql import load_plain_sql, expand_fragments
from gridspark.sources import schemas
from gridspark.storage.table import Table
from tests.compare import assert_same_rows, run_sql
from tests.rows import current, create_dataframe, line, values

START = datetime(2024, 1, 1)


@pytest.fixture
def sample(data_dir):
    return f"{data_dir}/sf0.01"


def history(
    days, interval_minutes, price_fn, demand_fn=lambda ts: 1200.0, region="NSW1"
):
    timestamps = (
        START + timedelta(minutes=offset)
        for offset in range(0, days * 24 * 60, interval_minutes)
    )
    return [line(region, ts, price_fn(ts), demand_fn(ts)) for ts in timestamps]


@pytest.mark.parametrize(
    ("name", "unit"), [("demand_forecast", "mw"), ("price_forecast", "price")]
)
def test_day_ahead_forecasts_beat_naive_baseline(spark, sample, name, unit):
    predictions = getattr(queries, name)(spark, sample).toArrow()
    comparison_columns = ["region_id", "hour_start", f"actual_{unit}", f"naive_{unit}"]
    expected = run_sql(load_plain_sql("held_out_hours"), sample)
    assert_same_rows(
        predictions.select(comparison_columns), expected.select(comparison_columns)
    )
    actual, naive, forecast = (column.to_numpy() for column in predictions.columns[2:])
    assert np.abs(forecast - actual).sum() <= 0.9 * np.abs(naive - actual).sum()


def test_forecast_learns_weekend_pattern_from_dirty_data(spark):
    def demand_at(ts):
        base_demand = (1000 + 20 * ts.hour) * (0.7 if ts.weekday() >= 5 else 1)
        return base_demand + random.Random(str(ts)).uniform(-20, 20)

    lines = history(28, 60, lambda ts: 50.0, demand_at)
    del lines[100:130]
    lines += lines[:50] + [
        line("NSW1", START + timedelta(days=2, minutes=5), 50.0, -9000.0)
    ]
    lines += [
        line(None, START, 50.0),
        line("NSW1", "soon", 50.0),
        line("NSW1", START, math.nan),
    ]
    predictions = day_ahead.demand_forecast(current(spark, lines)).toArrow().to_pandas()
    errors = (
        predictions[["forecast_mw", "naive_mw"]]
        .sub(predictions.actual_mw, axis=0)
        .abs()
        .sum()
    )
    assert len(predictions) == 7 * 24
    assert errors.forecast_mw < 0.5 * errors.naive_mw


def test_forecast_has_no_leakage_from_target_date(spark):
    def run_forecast(last_day_factor):
        def demand_at(ts):
            base_demand = 1000 + 20 * ts.hour + random.Random(str(ts)).uniform(0, 100)
            return base_demand * (last_day_factor if ts.day == 8 else 1)

        lines = history(8, 60, lambda ts: 50.0, demand_at)
        lines += history(8, 720, lambda ts: 50.0, lambda ts: 0.0, region="IDLE1")
        return (
            day_ahead.demand_forecast(current(spark, lines)).drop("actual_mw").toArrow()
        )

    baseline = run_forecast(1)
    assert baseline.num_rows == 2 * 24 + 2 * 2
    assert np.isfinite(baseline["forecast_mw"].to_numpy()).all()
    assert_same_rows(run_forecast(5), baseline)


def test_forecast_falls_back_to_baseline_without_training_data(spark):
    forecast_df = day_ahead.price_forecast(
        current(spark, history(2, 720, lambda ts: 400.0 / ts.day))
    )
    assert (
        values(forecast_df, "actual_price", "naive_price", "forecast_price")
        == [(200, 300, 300)] * 2
    )


def test_spike_probabilities_meet_auc_and_brier_score_thresholds(spark, sample):
    predictions = queries.spike_probability(spark, sample).toArrow()
    outcomes = run_sql(load_plain_sql("held_out_spike_outcomes"), sample)
    assert_same_rows(predictions.drop_columns("probability"), outcomes)

    pdf = predictions.to_pandas()
    labels = pdf.spike_follows
    base_rate = pdf.spike_follows.mean()
    auc = (pdf.probability.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert pdf.probability.between(0, 1).all()
    assert auc >= 0.72
    assert ((pdf.probability - labels) ** 2).mean() <= 0.85 * base_rate * (
        1 - base_rate
    )


def test_spike_outcomes_match_sql_on_edge_case_data(spark, awkward_dir):
    predictions_df = queries.spike_probability(spark, awkward_dir)
    outcomes = run_sql(load_plain_sql("held_out_spike_outcomes"), awkward_dir)
    assert_same_rows(
        predictions_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        outcomes,
    )


def test_spike_probability_has_no_leakage_from_future_rows(spark):
    noon = START + timedelta(days=3, hours=12)

    def predict_until_noon(afternoon_price):
        lines = history(4, 15, lambda ts: afternoon_price if ts > noon else 50.0)
        rows = spikes.predict_spike_probability(current(spark, lines)).collect()
        return {
            row.settlement_ts: row.probability
            for row in rows
            if row.settlement_ts <= noon
        }

    baseline = predict_until_noon(50.0)
    assert len(baseline) == 49 and max(baseline.values()) < 0.05
    assert predict_until_noon(900.0) == pytest.approx(baseline)


def test_load_shapes_form_tight_clusters_around_centroids(spark, sample):
    days = queries.load_shape_clusters(spark, sample).toArrow().to_pandas()
    expected = run_sql(load_plain_sql("daily_shapes"), sample).to_pandas()
    days = days.merge(
        expected, "outer", ["region_id", "settlement_date"], validate="1:1"
    )
    assert days.notna().all(axis=None)

    shapes = np.stack(days["shape"])
    labels = days.cluster_id.to_numpy()
    centroids = np.stack(
        [shapes[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    np.testing.assert_allclose(days.distance, distances[np.arange(len(labels)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (days.distance**2).sum() <= 0.3 * ((shapes - shapes.mean(axis=0)) ** 2).sum()


def test_clustering_recovers_synthetic_shapes_regardless_of_demand_scale(spark, folder):
    lines = [line(None, START, 50.0), line("R1", START, 50.0, math.inf)]
    for scale in (1, 1000):

        def demand_at(ts, scale=scale):
            return scale * (5.0 if ts.hour // 6 == ts.day % 4 else 1.0) + ts.day / 100

        lines += history(8, 60, lambda ts: 50.0, demand_at, region=f"R{scale}") * 2
    days = load_shapes.cluster_days(current(spark, lines), folder).collect()
    assert len(days) == 16
    assert len({(day.settlement_date.day % 4, day.cluster_id) for day in days}) == 4
    assert {day.cluster_id for day in days} == {0, 1, 2, 3}


def test_single_valid_shape_is_saved_as_centroid(spark, folder):
    def demand_at(ts):
        return -5.0 if (ts.day, ts.hour) == (2, 3) else 800.0

    lines = history(3, 60, lambda ts: 50.0, demand_at)[:-1]
    clustered_df = load_shapes.cluster_days(current(spark, lines), folder)
    assert values(clustered_df, "settlement_date", "distance") == [(START.date(), 0.0)]
    (centroid,) = values(Table(spark, folder, "centre array<double>").read(), "centre")
    assert centroid == pytest.approx([1.0] * 24)


def test_cost_forecast_meets_backtest_coverage_and_accuracy(spark, data_dir):
    source_dir = f"{data_dir}/sf0.1"
    completed_plans_sql = """
        SELECT plan_id, realised_price, expected_price AS trailing_price
        FROM (${procurement_backtest}) JOIN load_plans USING (plan_id)
        WHERE horizon_days >= 1 AND priced_intervals >= 0.9 * 288 * horizon_days AND load_mw <> 0
    """
    outcomes = run_sql(expand_fragments(completed_plans_sql), source_dir).to_pandas()
    forecasts = (
        queries.procurement_cost_forecast(spark, source_dir).toArrow().to_pandas()
    )
    plans = forecasts.merge(outcomes, on="plan_id").dropna()
    realised_cost = plans.realised_price * plans.energy_mwh
    errors = (
        plans[["expected_price", "trailing_price"]]
        .sub(plans.realised_price, axis=0)
        .abs()
    )
    assert len(plans) > 1000
    assert (
        0.7
        <= realised_cost.between(plans.low_cost_aud, plans.high_cost_aud).mean()
        <= 0.92
    )
    assert errors.expected_price.mean() < errors.trailing_price.mean()


def test_cost_forecast_handles_seasonality_spikes_and_edge_case_plans(spark):
    def price_at(ts):
        is_spike = ts.day == 15 and ts.hour == 12
        return 1500.0 if is_spike else 150.0 if ts.month in (6, 7, 8) else 50.0

    winter = date(2025, 6, 5)
    spring = date(2025, 9, 5)
    plans = [
        (0, 1, "NSW1", winter, 2.0, 80, 7, None),
        (1, 1, "NSW1", spring, 2.0, 80, None, None),
        (2, 1, "NSW1", winter, -2.0, 80, 7, None),
        (3, 1, "NSW1", START.date(), 2.0, 80, 7, None),
        (4, 1, "nsw1", winter, 2.0, 80, 7, None),
        (5, 1, "NSW1", winter, math.nan, 80, 7, None),
        (6, 1, "NSW1", winter, 2.0, 0, 7, None),
        (7, 1, "NSW1", None, 2.0, 80, 7, None),
    ]
    intervals_df = current(spark, history(730, 360, price_at))
    plans = create_dataframe(spark, plans, schemas.LOAD_PLANS)
    winter_plan, spring_plan, sell_plan, *others = (
        outlook.forecast_plan_costs(plans, intervals_df).sort("plan_id").collect()
    )

    assert (
        winter_plan.seasonal_adjustment > 40 and spring_plan.seasonal_adjustment < -10
    )
    assert winter_plan.spike_premium == pytest.approx(1200 / 4 / 30.4, rel=0.05)
    assert winter_plan.energy_mwh == 2 * 24 * 80
    expected_cost = winter_plan.expected_cost_aud
    assert (
        winter_plan.high_cost_aud - expected_cost
        >= expected_cost - winter_plan.low_cost_aud
        > 0
    )
    assert (sell_plan.low_cost_aud, sell_plan.high_cost_aud) == (
        -winter_plan.high_cost_aud,
        -winter_plan.low_cost_aud,
    )
    assert [plan.status for plan in others] == ["no_history"] * 2 + ["invalid_plan"] * 3
    assert {plan.expected_cost_aud for plan in others} == {None}

    prior_intervals_df = intervals_df.where(F.col("settlement_date") < winter)
    (point_in_time_plan,) = outlook.forecast_plan_costs(
        plans.where("plan_id = 0"), prior_intervals_df
    ).collect()
    assert point_in_time_plan == winter_plan


def test_cost_forecast_uses_history_of_any_age(spark):
    intervals_df = current(
        spark, [line("NSW1", datetime(2011, 1, day), 50.0) for day in range(1, 32)]
    )
    plan = (0, 1, "NSW1", date(2024, 2, 1), 1.0, 10, 9000, None)
    plans_df = create_dataframe(spark, [plan], schemas.LOAD_PLANS)
    (forecast,) = outlook.forecast_plan_costs(plans_df, intervals_df).collect()
    assert (forecast.status, forecast.history_days) == ("forecast", 31)
    assert forecast.expected_price == pytest.approx(50)
