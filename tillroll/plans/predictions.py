"""Publish predictions together with their evaluation metrics on held-out data."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tillroll.operators.loyalty.cohorts import loyalty_sales
from tillroll.operators.models.forecast import (
    FORECAST_START,
    forecast_errors,
    weekly_forecast,
)
from tillroll.operators.models.return_model import (
    SCORED_MONTH,
    return_scores,
    score_quality,
)
from tillroll.operators.sales.valid import valid_sales
from tillroll.sources.warehouse import Warehouse

RETURN_SCORES_TABLE = "return_scores"
FORECAST_TABLE = "weekly_gmv_forecast"

log = logging.getLogger(__name__)


def _publish(
    warehouse: Warehouse,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    with warehouse.publish() as release:
        release.replace(name, predictions)
        release.replace(f"{name}_quality", evaluate(release.read(name)))
    log.info("%s: %s", name, release.read(f"{name}_quality").first().asDict())
    return release.read(name)


def publish_return_scores(
    receipts: DataFrame,
    warehouse: Warehouse,
    month: date = SCORED_MONTH,
    salt: str = "",
) -> DataFrame:
    """Publish and return each loyalty customer's purchase probability for ``month``."""
    scores = return_scores(loyalty_sales(receipts), month, salt=salt)
    return _publish(warehouse, RETURN_SCORES_TABLE, scores, score_quality)


def publish_forecast(
    receipts: DataFrame,
    warehouse: Warehouse,
    start: date = FORECAST_START,
    weeks: int = 4,
) -> DataFrame:
    """Publish and return each store's weekly GMV forecast, beginning at ``start``."""
    forecast = weekly_forecast(valid_sales(receipts), start, weeks)
    return _publish(warehouse, FORECAST_TABLE, forecast, forecast_errors)
