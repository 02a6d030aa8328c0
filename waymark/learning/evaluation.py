"""Train/test splitting and holdout evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.sources.tables import Lake

log = logging.getLogger(__name__)

LAYER = "predictions"
HOLDOUT_MODULUS = 5


def split_by_id(id_col: str) -> Column:
    """Deterministically assign one in five ids to 'test' and the rest to 'train'."""
    return F.expr(f"IF({id_col} % {HOLDOUT_MODULUS} = 0, 'test', 'train')")


def compute_holdout_errors(
    predictions: DataFrame, metric: str, model: Column, baseline: Column
) -> DataFrame:
    """Return a single row with the mean error of the model and of its baseline on the 'test' split."""
    return predictions.filter("split = 'test'").agg(
        F.lit(metric).alias("metric"),
        F.count("*").alias("test_rows"),
        F.avg(model).alias("model_error"),
        F.avg(baseline).alias("baseline_error"),
    )


def save_evaluation(lake: Lake, model: str, metrics: DataFrame) -> None:
    """Write a model's holdout metrics to `<model>_evaluation` in the predictions layer and log them."""
    evaluation_table = lake.table(LAYER, f"{model}_evaluation").overwrite(metrics)
    log.info("%s: %s", model, evaluation_table.read().first().asDict())
