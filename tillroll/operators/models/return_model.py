"""Propensity model for whether a loyalty customer buys again in the coming month."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.operators.star.privacy import pseudonymize
from tillroll.sources.scratch import cached, materialize

SCORED_MONTH = date(2025, 6, 1)


def _build_customer_snapshots(
    purchases: DataFrame, month: date, training_months: int
) -> DataFrame:
    """Build labelled customer snapshots as of the start of ``month`` and of each training month."""
    cutoffs = [
        F.add_months(F.lit(month), -offset) for offset in range(training_months + 1)
    ]
    is_before_cutoff = F.col("month") < F.col("cutoff")

    def count_recent_receipts(lookback_months: int) -> Column:
        is_recent = is_before_cutoff & (
            F.col("month") >= F.add_months("cutoff", -lookback_months)
        )
        return F.sum(F.when(is_recent, F.col("receipts")).otherwise(0))

    return (
        purchases.groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(
            F.count("*").alias("receipts"),
            F.min("transaction_date").alias("first_day"),
            F.max("transaction_date").alias("last_day"),
        )
        # Repartition before the explode, so only one row per customer and month is shuffled.
        .repartition("customer_id")
        .withColumn("cutoff", F.explode(F.array(*cutoffs)))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.sum(F.when(is_before_cutoff, F.col("receipts"))).alias("receipts"),
            F.min(F.when(is_before_cutoff, F.col("first_day"))).alias("first_purchase"),
            F.max(F.when(is_before_cutoff, F.col("last_day"))).alias("last_purchase"),
            F.count_if(is_before_cutoff).alias("active_months"),
            count_recent_receipts(1).alias("month_receipts"),
            count_recent_receipts(3).alias("quarter_receipts"),
            F.bool_or(F.col("month") == F.col("cutoff")).alias("came_back"),
        )
        .where(F.col("active_months") > 0)
    )


def _feature_columns() -> dict[str, Column]:
    recency_months = F.datediff("cutoff", "last_purchase") / 30
    return {
        "absence": F.log1p(recency_months),
        "absence_squared": F.log1p(recency_months) ** 2,
        "tenure": F.log1p(F.datediff("cutoff", "first_purchase") / 30),
        "frequency": F.log("receipts"),
        "regularity": F.log("active_months"),
        "last_month": F.log1p("month_receipts"),
        "last_quarter": F.log1p("quarter_receipts"),
    }


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    features = _feature_columns()
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(
        training_df.withColumns(
            {**features, "label": F.col("came_back").cast("double")}
        )
    )
    with cached(assembled_df.select("features", "label")) as labelled_df:
        row_count, positive_count = labelled_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positive_count in (0, row_count):
            return F.lit((positive_count + 1) / (row_count + 2))
        # Iteratively reweighted least squares needs a few passes; gradient methods need dozens.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, tol=1e-3
        )
        model = regression.fit(labelled_df)
    terms = zip(model.coefficients, features.values(), strict=True)
    log_odds = sum(
        (float(weight) * value for weight, value in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))


def return_scores(
    purchases: DataFrame,
    month: date = SCORED_MONTH,
    training_months: int = 3,
    salt: str = "",
) -> DataFrame:
    """Score customers who bought before ``month``, and include the actual ``came_back`` label.

    The model is trained on the preceding ``training_months`` months using point-in-time features,
    so no data from ``month`` onwards leaks into a score. Scores are rounded to six decimal places
    to mask floating-point differences from nondeterministic summation order across tasks.
    """
    if month.day != 1:
        raise ValueError(f"{month} is not the first day of a month")
    snapshots = pseudonymize(
        _build_customer_snapshots(purchases, month, training_months), salt
    )
    customers = materialize(snapshots, "customer_pasts")
    probability = _fit_logistic_regression(customers.where(F.col("cutoff") < month))
    return customers.where(F.col("cutoff") == month).select(
        "customer_hash",
        "receipts",
        "last_purchase",
        "came_back",
        F.round(probability, 6).alias("return_probability"),
    )


def score_quality(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, mean predicted probability and actual return rate.

    Scores are binned in steps of 0.0001, so the window spans at most 10,001 rows.
    """
    positives = F.col("back")
    negatives = F.col("gone")
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    customer_count = F.sum(positives + negatives)
    return (
        scores.groupBy(F.round("return_probability", 4).alias("step"))
        .agg(
            F.count_if("came_back").alias("back"),
            F.count_if(~F.col("came_back")).alias("gone"),
            F.sum("return_probability").alias("expected"),
        )
        .withColumn("ordered_right", positives * negatives_below)
        .agg(
            F.coalesce(customer_count, F.lit(0)).alias("customers"),
            F.try_divide(
                F.sum("ordered_right"), F.sum(positives) * 1.0 * F.sum(negatives)
            ).alias("roc_auc"),
            F.try_divide(F.sum("expected"), customer_count).alias("mean_probability"),
            F.try_divide(F.sum(positives), customer_count).alias("return_rate"),
        )
    )
