"""Experiment reports over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.experiments import assignments, effects
from tillroll.sources.tables import load_parquet_sources


def ab_assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores assigned to multiple variants, which must be excluded from comparisons."""
    return assignments.find_assignment_conflicts(
        load_parquet_sources(spark, data_dir).promotions
    )


def ab_conflict_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales excluded from experiments because of conflicting assignments."""
    sources = load_parquet_sources(spark, data_dir)
    return assignments.conflict_exposure(sources.receipts, sources.promotions)


def assign_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each receipt to a promotion if exactly one assignment applies."""
    sources = load_parquet_sources(spark, data_dir)
    return assignments.assign_promotion(sources.receipts, sources.promotions)


def ab_test_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's treatment effect on sales, with its t-statistic."""
    sources = load_parquet_sources(spark, data_dir)
    return effects.experiment_effect(sources.receipts, sources.promotions)


def ab_test_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pre-period balance between each experiment's control and treatment groups."""
    sources = load_parquet_sources(spark, data_dir)
    return effects.experiment_balance(
        sources.receipts, sources.stores, sources.promotions
    )
