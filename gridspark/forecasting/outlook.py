"""Forecast each load plan's spot cost over its full horizon, as of its quote date.

The daily price is split into a base, capped at the spike threshold, and the excess above it. The
base is modeled as the regional mean plus a seasonal adjustment for the horizon and a decaying
adjustment for the plan's trailing period. Spikes are too rare to model this way, so the excess is
priced at its long-run mean. The forecast uses all dates strictly before the quote date and no
others, so past plans can be backtested.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.numbers import is_finite
from gridspark.market import SPIKE_PRICE
from gridspark.models.silver import PRICE
from gridspark.operators.periods import FIRST_DAY, to_epoch_day, with_period_totals

_SEASONS = range(4)
_YEAR_DAYS = 365.2425
# A season's own mean gets 50% weight once there are this many days of history for that season.
_SEASON_CREDIBILITY_DAYS = 30
# Decay time constant, in days, for the trailing period's deviation from the long-run mean.
_DECAY_DAYS = 7
# Weather makes daily prices autocorrelated: about this many days count as one independent sample.
_SPELL_DAYS = 3
# Prior seasonal and daily standard deviations, as fractions of the price level, for when history
# is limited. The daily prior is weighted as `_PRIOR_DAYS` days of observations.
_PRIOR_SEASON_DEVIATION = 0.15
_PRIOR_DAY_DEVIATION, _PRIOR_DAYS = 0.25, 3


def forecast_plan_costs(
    plans: DataFrame, intervals: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Return each plan's expected cost and a prediction interval with the given coverage.

    Plans without a forecast have a `status` of `invalid_plan` or `no_history`. A seller's negative
    load gives negative costs.
    """
    quote_day = to_epoch_day("quoted_on")
    periods = {
        "history": (F.lit(FIRST_DAY), quote_day),
        "trailing": (quote_day - F.col("trailing_days"), quote_day),
    }
    is_valid = (
        is_finite(F.col("load_mw"))
        & quote_day.isNotNull()
        & (F.col("horizon_days") >= 1)
    )
    status = (
        F.when(is_valid & (F.col("history.days") > 0), "forecast")
        .when(is_valid, "no_history")
        .otherwise("invalid_plan")
    )
    plan_totals = with_period_totals(plans, _compute_daily_metrics(intervals), periods)
    plan_totals = plan_totals.withColumn("status", status).withColumns(
        {
            name: F.when(F.col("status") == "forecast", F.col(name))
            for name in ("history", "horizon_days")
        }
    )
    forecasts = _with_prediction_interval(
        _with_expected_price(plan_totals), NormalDist().inv_cdf((1 + coverage) / 2)
    )

    energy = F.col("load_mw") * 24 * F.col("horizon_days")
    cost_bounds = [F.col("low_price") * energy, F.col("high_price") * energy]
    return forecasts.select(
        "plan_id",
        "status",
        F.col("history.days").alias("history_days"),
        energy.alias("energy_mwh"),
        "expected_price",
        "seasonal_adjustment",
        "spike_premium",
        (F.col("expected_price") * energy).alias("expected_cost_aud"),
        F.least(*cost_bounds).alias("low_cost_aud"),
        F.greatest(*cost_bounds).alias("high_cost_aud"),
    )


def _compute_daily_metrics(intervals: DataFrame) -> DataFrame:
    capped_price = F.least(PRICE, F.lit(float(SPIKE_PRICE)))
    daily_df = intervals.groupBy("region_id", "settlement_date").agg(
        F.avg(capped_price).alias("base"),
        F.avg(F.col(PRICE) - capped_price).alias("excess"),
    )
    metrics = {"days": F.lit(1).cast("long")}
    metrics |= {
        f"{name}_squared": F.col(name) * F.col(name) for name in ("base", "excess")
    }
    season = F.pmod(
        F.floor(_seasons_since_epoch(to_epoch_day("settlement_date"))), len(_SEASONS)
    )
    for season_id in _SEASONS:
        metrics[f"days_{season_id}"] = (season == season_id).cast("long")
        metrics[f"base_{season_id}"] = F.when(season == season_id, F.col("base"))
    return daily_df.withColumns(metrics)


def _seasons_since_epoch(epoch_day: Column) -> Column:
    """Return the fractional number of seasons (quarter years) since 1969-12-01."""
    return (epoch_day + 31) / _YEAR_DAYS * len(_SEASONS)


def _season_share(season_id: int) -> Column:
    """Return the fraction of the horizon in the given season. Supports multi-year horizons."""

    def time_in_season(elapsed_seasons: Column) -> Column:
        this_year = F.least(
            F.greatest(F.pmod(elapsed_seasons, len(_SEASONS)) - season_id, F.lit(0)),
            F.lit(1),
        )
        return F.floor(elapsed_seasons / len(_SEASONS)) + this_year

    start = _seasons_since_epoch(to_epoch_day("quoted_on"))
    end = _seasons_since_epoch(to_epoch_day("quoted_on") + F.col("horizon_days"))
    return (time_in_season(end) - time_in_season(start)) / (end - start)


def _with_expected_price(plans: DataFrame) -> DataFrame:
    history = F.col("history")
    trailing = F.col("trailing")
    level = F.col("level")
    plans = plans.withColumns(
        {
            "level": history["base"] / history["days"],
            "spike_premium": history["excess"] / history["days"],
            **{
                f"share_{season_id}": _season_share(season_id) for season_id in _SEASONS
            },
        }
    )
    seasonal_adjustment = variance_factor = F.lit(0.0)
    for season_id in _SEASONS:
        share = F.col(f"share_{season_id}")
        days = history[f"days_{season_id}"]
        weight = days + _SEASON_CREDIBILITY_DAYS
        seasonal_adjustment += (
            share * (history[f"base_{season_id}"] - days * level) / weight
        )
        variance_factor += share * share * _SEASON_CREDIBILITY_DAYS / weight

    deviation = (trailing["base"] - trailing["days"] * level) / (
        trailing["days"] + _SPELL_DAYS
    )
    decay_periods = F.col("horizon_days") / _DECAY_DAYS
    trailing_adjustment = (
        F.coalesce(deviation, F.lit(0.0)) * -F.expm1(-decay_periods) / decay_periods
    )
    return plans.withColumns(
        {
            "seasonal_adjustment": seasonal_adjustment,
            "season_variance": variance_factor
            * F.pow(_PRIOR_SEASON_DEVIATION * level, 2),
            "expected_price": level
            + seasonal_adjustment
            + trailing_adjustment
            + F.col("spike_premium"),
        }
    )


def _with_prediction_interval(plans: DataFrame, z_score: float) -> DataFrame:
    """Add price bounds combining symmetric daily and seasonal errors with right-skewed spike costs."""
    history = F.col("history")
    days = history["days"]

    def sum_squared_deviations(name: str) -> Column:
        return F.greatest(
            history[f"{name}_squared"] - F.pow(history[name], 2) / days, F.lit(0.0)
        )

    def variance_factor(days_per_sample: int) -> Column:
        # Both the horizon mean and the historical estimate of the true level have sampling error.
        return sum(
            F.least(days_per_sample / n, F.lit(1.0))
            for n in (F.col("horizon_days"), days)
        )

    prior = _PRIOR_DAYS * F.pow(_PRIOR_DAY_DEVIATION * F.col("level"), 2)
    base_variance = (
        (sum_squared_deviations("base") + prior)
        / (days - 1 + _PRIOR_DAYS)
        * variance_factor(_SPELL_DAYS)
    )
    base_margin = z_score * F.sqrt(base_variance + F.col("season_variance"))
    premium = F.col("spike_premium")
    expected = F.col("expected_price")
    spike_variance = sum_squared_deviations("excess") / days * variance_factor(1)
    skew = F.coalesce(F.try_divide(spike_variance, 9 * premium * premium), F.lit(0.0))

    def premium_quantile(z: float) -> Column:
        # The Wilson-Hilferty approximation to a quantile of the gamma distribution.
        cube_root = 1 - F.col("skew") + z * F.sqrt("skew")
        return premium * F.pow(F.greatest(cube_root, F.lit(0.0)), 3)

    downside = premium - premium_quantile(-z_score)
    upside = F.greatest(premium_quantile(z_score) - premium, F.lit(0.0))
    return plans.withColumns({"skew": skew, "ordinary": base_margin}).withColumns(
        {
            "low_price": expected - F.hypot("ordinary", downside),
            "high_price": expected + F.hypot("ordinary", upside),
        }
    )
