"""Forecasts of daily sales lines per product, used as a baseline for validating loads."""

from collections import Counter
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, greatest, lit

from ordermart.functions.times import date_of
from ordermart.period import Period
from ordermart.plans.mart import MartPlan
from ordermart.storage.scratch import materialize

TRAINING_PERIOD = Period.of_days(date(2024, 1, 1), date(2024, 3, 17))

# At this line count, a product's own trend and the global trend are weighted equally.
_MIN_LINES_FOR_PRODUCT_TREND = 500


def _weekday_factors(counts: DataFrame, days: list[date]) -> list[float]:
    """Return weekday seasonality factors, Monday first, scaled to average 1 over ``days``."""
    lines_by_weekday = dict(counts.groupBy(F.weekday("day")).sum("lines").collect())
    occurrences = Counter(day.weekday() for day in days)
    daily_mean = sum(lines_by_weekday.values()) / len(days)
    return [
        (
            lines_by_weekday.get(weekday, 0) / occurrences[weekday] / daily_mean
            if occurrences[weekday] and daily_mean
            else 1.0
        )
        for weekday in range(7)
    ]


def forecast_counts(counts: DataFrame, training: Period, horizon: Period) -> DataFrame:
    """Compute ``forecast_lines`` per ``product_sk`` and horizon ``day`` from daily ``lines``.

    The model is level x weekday factor x linear growth. Weekday factors are shared by all
    products. Growth is fitted per product by weighted least squares and then shrunk towards the
    global growth, more strongly for products with fewer lines. Missing days count as 0.
    """
    days = training.days()
    train_df = counts.filter(col("day").between(days[0], days[-1]))
    factors = _weekday_factors(train_df, days)
    day_index_mean = fmean(factors[day.weekday()] * n for n, day in enumerate(days))
    day_index_variance = fmean(
        factors[day.weekday()] * (n - day_index_mean) ** 2 for n, day in enumerate(days)
    )

    offset = datediff("day", lit(days[0])) - day_index_mean
    product_stats = train_df.groupBy("product_sk").agg(
        F.sum("lines").alias("total"), F.sum(col("lines") * offset).alias("moment")
    )
    global_moment = train_df.agg(F.sum(col("lines") * offset) / F.sum("lines")).scalar()
    growth = (col("moment") + _MIN_LINES_FOR_PRODUCT_TREND * global_moment) / (
        (col("total") + _MIN_LINES_FOR_PRODUCT_TREND) * (day_index_variance or 1.0)
    )
    expected = (
        col("total")
        / len(days)
        * lit(factors)[F.weekday("day")]
        * (1 + growth * offset)
    )
    return product_stats.withColumn("day", horizon.each_day()).select(
        "product_sk", "day", greatest(expected, lit(0.0)).alias("forecast_lines")
    )


def daily_lines_forecast(
    spark: SparkSession,
    location: str,
    training: Period = TRAINING_PERIOD,
    horizon_days: int = 14,
) -> DataFrame:
    """Return forecast and actual sales lines per product for the days after the training period."""
    train_start = training.lower.date()
    train_end = training.upper.date()
    horizon = Period.of_days(
        train_end + timedelta(days=1), train_end + timedelta(days=horizon_days)
    )
    counts = materialize(
        MartPlan.over(
            spark, location, Period.of_days(train_start, horizon.upper.date())
        )
        .valid_lines()
        .groupBy("product_sk", date_of("ol_created").alias("day"))
        .agg(count_distinct("order_line_id").alias("lines")),
        "daily_lines",
    )
    return (
        forecast_counts(counts, training, horizon)
        .join(counts, ["product_sk", "day"], "left")
        .selectExpr(
            "product_sk",
            "day AS forecast_date",
            "coalesce(lines, 0) AS actual_lines",
            "forecast_lines",
        )
    )
