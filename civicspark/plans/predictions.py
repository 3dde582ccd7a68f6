"""Publish a model's predictions together with its accuracy metrics."""

import logging

from civicspark.operators.classification import Predictions
from civicspark.sinks.warehouse import Replace, Warehouse

logger = logging.getLogger(__name__)


def publish_predictions(
    predictions: Predictions, warehouse: Warehouse, table: str
) -> None:
    """Overwrite ``table`` with the predictions and ``<table>_accuracy`` with model and baseline holdout accuracy."""
    warehouse.publish(
        [
            Replace(table, predictions.rows),
            Replace(f"{table}_accuracy", predictions.report),
        ]
    )
    report = warehouse.read(f"{table}_accuracy").first()
    logger.info(
        "%s: on %s held-out rows the accuracy is %s and the baseline's %s",
        table,
        *report,
    )
