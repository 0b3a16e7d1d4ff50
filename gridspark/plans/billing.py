"""Monthly billing of load plans by buyer and region."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.numbers import is_finite
from gridspark.operators.joins import lookup_join
from gridspark.storage.release import StagedRelease, read_release
from gridspark.storage.scratch import materialize

STATEMENTS = "statements"
QUARANTINE = "quarantine"

_MONTH_KEY = ["region_id", "settlement_month"]
_DAYS_OF_MONTH = range(1, 32)


def bill(
    plans: DataFrame, daily_totals: DataFrame, folder: str, schema: str | None = None
) -> dict[str, DataFrame]:
    """Publish the `statements` and quarantine unbillable plans with a `reason`.

    `daily_totals` is the output of `daily.aggregate_daily_totals`. Both tables atomically replace
    those of the previous run, so nothing is billed twice. If `schema` is given, they are
    registered there for SQL access.
    """
    validated_plans = plans.withColumn("reason", _unbillable_reason())
    staged = StagedRelease(plans.sparkSession, folder)
    staged.write(QUARANTINE, validated_plans.filter("reason IS NOT NULL"))
    statements_df = statements(
        validated_plans.filter("reason IS NULL"), daily_totals
    ).hint("rebalance", "settlement_month")
    staged.write(STATEMENTS, statements_df, partition_by="settlement_month")
    staged.publish(schema)
    return read_release(plans.sparkSession, folder)


def statements(billable_plans: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Compute energy, peak combined load, spot cost and amount payable by buyer, region and month.

    Plans are billed up to the latest priced date across all regions. Dates with no price in the
    plan's region are counted but not billed. Plans with a finite offer pay the offer price; the
    rest pay the daily mean price. Plans are exploded by month rather than by day, and are
    partially aggregated per buyer before the shuffle.
    """
    day = F.dayofmonth("settlement_date").alias("day")
    price = (F.col("price_sum") / F.col("intervals")).alias("price")
    month = F.trunc("settlement_date", "month").alias("settlement_month")
    prices_by_month = materialize(
        daily_totals.groupBy("region_id", month).agg(
            F.sort_array(F.collect_list(F.struct(day, price))).alias("prices"),
            F.max("settlement_date").alias("latest"),
        )
    )
    plan_months = _explode_plan_months(
        billable_plans, closing=prices_by_month.agg(F.max("latest")).first()[0]
    )

    def is_active_on(day_of_month: Column) -> Column:
        return day_of_month.between(F.col("first_day"), F.col("last_day"))

    active_prices = F.coalesce(
        F.filter("prices", lambda x: is_active_on(x["day"]))["price"], F.array()
    )
    load = F.col("load_mw")
    offer = F.col("offer_aud_mwh")
    energy = load * 24 * F.size("priced")
    spot_cost = load * 24 * F.aggregate("priced", F.lit(0.0), lambda acc, x: acc + x)
    payable = F.when(is_finite(offer), energy * offer).otherwise(spot_cost)
    daily_loads = (
        F.sum(F.when(is_active_on(F.lit(day_number)), load))
        for day_number in _DAYS_OF_MONTH
    )
    return (
        lookup_join(plan_months, prices_by_month, _MONTH_KEY, "left")
        .withColumn("priced", active_prices)
        .groupBy("buyer_id", *_MONTH_KEY)
        .agg(
            F.count("*").alias("plans"),
            F.greatest(*daily_loads).alias("peak_load_mw"),
            F.sum(F.expr("last_day - first_day + 1 - size(priced)")).alias(
                "unpriced_plan_days"
            ),
            F.sum(energy).alias("energy_mwh"),
            F.sum(spot_cost).alias("spot_cost_aud"),
            F.sum(payable).alias("payable_aud"),
        )
    )


def _unbillable_reason() -> Column:
    return (
        F.when(F.col("buyer_id").isNull(), "no_buyer")
        .when(F.col("region_id").isNull(), "no_region")
        .when(F.col("quoted_on").isNull(), "no_start")
        .when(~is_finite(F.col("load_mw")), "bad_load")
        .when(F.zeroifnull("horizon_days") < 1, "bad_horizon")
    )


def _explode_plan_months(plans: DataFrame, closing: date | None) -> DataFrame:
    """Return one row per plan and active month, with its `first_day` and `last_day` that month."""
    days_to_closing = F.datediff(F.lit(closing).cast("date"), "quoted_on")
    end_date = F.date_add(
        "quoted_on", F.least(F.col("horizon_days") - 1, days_to_closing)
    )
    first_month = F.trunc("quoted_on", "month")
    max_month_offset = F.months_between(F.trunc(end_date, "month"), first_month).cast(
        "int"
    )
    month = F.add_months(first_month, "month_number")
    return (
        plans.filter(days_to_closing >= 0)
        .withColumn("month_number", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn("settlement_month", month)
        .withColumn(
            "first_day", F.dayofmonth(F.greatest("quoted_on", "settlement_month"))
        )
        .withColumn(
            "last_day", F.dayofmonth(F.least(end_date, F.last_day("settlement_month")))
        )
    )
