"""Weekly GMV forecasts per store: a robust level multiplied by chain-wide seasonality.

Receipts are aggregated by store and day in one pass, so the size of every later window is bounded
by the date range.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import week_start_sequence, week_start
from tillroll.functions.exact import amount, amount_or_zero, sum_or_zero
from tillroll.sources.scratch import materialize

FORECAST_START = date(2025, 6, 2)

# Candidate lookbacks for a store's level, and the number of weeks used to validate them. With
# 4k + 1 weeks each quartile is an observed value, and is never interpolated with the min or max.
LOOKBACK_WEEK_CANDIDATES = (5, 9, 17, 33, 65)
VALIDATION_WEEKS = 12

# A store is considered closed once both its days without sales and the receipts expected over
# those days reach these thresholds.
CLOSED_AFTER_DAYS = 14
CLOSED_AFTER_RECEIPTS = 10


def _compute_calendar_weights(daily_history: DataFrame, end_date: date) -> DataFrame:
    """Compute each week's weight relative to an average week, from weekday and payday effects.

    Seasonality is estimated from chain-wide receipt counts, so outlier amounts cannot distort it.
    """
    day = F.col("transaction_date")
    traffic = daily_history.groupBy(day).agg(F.sum("receipts").alias("receipts"))
    calendar = (
        daily_history.agg(week_start(F.min(day)).alias("first"))
        .select(
            "first",
            F.explode(F.sequence(F.lit(0), F.datediff(F.lit(end_date), "first"))),
        )
        .select(F.date_add("first", "col").alias("transaction_date"))
    )

    def seasonal_index(value: Column, partition_key: Column) -> Column:
        # Add one pseudo-observation to shrink the index towards 1 for rare or unseen keys.
        season_window = (
            Window.partitionBy(partition_key)
            .orderBy(day)
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        observed_sum = F.coalesce(F.sum(value).over(season_window), F.lit(0))
        return (observed_sum + 1) / (F.count(value).over(season_window) + 1)

    moving_avg = F.avg("receipts").over(Window.orderBy(day).rowsBetween(-14, 13))
    return (
        calendar.join(traffic, "transaction_date", "left")
        .withColumn("relative", F.col("receipts") / moving_avg)
        .withColumn("of_weekday", seasonal_index(F.col("relative"), F.weekday(day)))
        .withColumn("unexplained", F.col("relative") / F.col("of_weekday"))
        .withColumn(
            "of_payday", seasonal_index(F.col("unexplained"), F.dayofmonth(day))
        )
        .groupBy(week_start(day).alias("week_start"))
        .agg(
            F.round(F.avg(F.col("of_weekday") * F.col("of_payday")), 6).alias("weight")
        )
    )


def _trimean_level(lookback_weeks: int) -> Column:
    """Return the trimean of a store's past deseasonalised GMV, robust to outages and outliers."""
    lookback_window = (
        Window.partitionBy("store_id")
        .orderBy("week_start")
        .rowsBetween(-lookback_weeks, -1)
    )
    quartiles = F.percentile(F.col("gmv") / F.col("weight"), [0.25, 0.5, 0.75]).over(
        lookback_window
    )
    return (quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4


def _select_best_lookback(validation_df: DataFrame) -> int:
    """Return the lookback, in weeks, with the lowest total absolute error on the validation set."""
    abs_errors = [
        F.abs(F.col(f"level_{lookback}") * F.col("weight") - F.col("gmv"))
        for lookback in LOOKBACK_WEEK_CANDIDATES
    ]
    total_errors = validation_df.agg(
        *(sum_or_zero(amount(error)) for error in abs_errors)
    ).first()
    return min(zip(total_errors, LOOKBACK_WEEK_CANDIDATES, strict=True))[1]


def weekly_forecast(
    sales: DataFrame, start: date = FORECAST_START, horizon_weeks: int = 4
) -> DataFrame:
    """Forecast each store's GMV for ``horizon_weeks`` weeks from ``start``, which must be a Monday.

    The forecast uses only sales before ``start``, with the lookback that performed best on the
    preceding validation weeks. Each row also includes the actual GMV observed so far and a naive
    forecast that repeats the last week before ``start``.
    """
    if start.weekday() != 0:
        raise ValueError(f"{start} is not a Monday")
    day = F.col("transaction_date")
    week = F.col("week_start")
    last_week = start + timedelta(weeks=horizon_weeks - 1)
    store_days = materialize(
        sales.groupBy("store_id", day).agg(
            F.count("*").alias("receipts"), F.sum("total_amount").alias("gmv")
        ),
        "store_days",
    )
    daily_history = store_days.where(day < start)
    inactive_days = F.datediff(F.lit(start), F.max(day)) - 1
    missed_receipts = (
        inactive_days * F.sum("receipts") / (F.datediff(F.max(day), F.min(day)) + 1)
    )
    is_closed = (inactive_days >= CLOSED_AFTER_DAYS) & (
        missed_receipts >= CLOSED_AFTER_RECEIPTS
    )
    weekly_gmv = store_days.groupBy(
        "store_id", week_start(day).alias("week_start")
    ).agg(F.sum("gmv").alias("gmv"))
    store_weeks = materialize(
        daily_history.groupBy("store_id")
        .agg(week_start(F.min(day)).alias("first_week"), is_closed.alias("closed"))
        .withColumn(
            "week_start", F.explode(week_start_sequence("first_week", F.lit(last_week)))
        )
        .join(weekly_gmv, ["store_id", "week_start"], "left")
        .join(
            _compute_calendar_weights(daily_history, last_week + timedelta(days=6)),
            "week_start",
        )
        .withColumn("gmv", amount_or_zero("gmv"))
        .withColumns(
            {
                f"level_{lookback}": _trimean_level(lookback)
                for lookback in LOOKBACK_WEEK_CANDIDATES
            }
        )
        .where(week >= start - timedelta(weeks=VALIDATION_WEEKS)),
        "store_weeks",
    )
    lookback = _select_best_lookback(store_weeks.where(week < start))

    def value_at_week(target_week: date, col_name: str) -> Column:
        return F.max(F.when(week == target_week, F.col(col_name))).over(
            Window.partitionBy("store_id")
        )

    level = F.when(F.col("closed"), 0.0).otherwise(
        value_at_week(start, f"level_{lookback}")
    )
    return store_weeks.select(
        "store_id",
        week,
        F.col("gmv").alias("actual_gmv"),
        value_at_week(start - timedelta(weeks=1), "gmv").alias("naive_gmv"),
        (level * F.col("weight")).alias("forecast_gmv"),
    ).where(week >= start)


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the model and naive forecasts' total absolute errors and their ratio."""
    model_error, naive_error = (
        F.sum(F.abs(F.col(col_name) - F.col("actual_gmv"))).cast("double")
        for col_name in ("forecast_gmv", "naive_gmv")
    )
    return forecast.agg(
        model_error.alias("forecast_error"),
        naive_error.alias("naive_error"),
        F.try_divide(model_error, naive_error).alias("relative_error"),
    )
