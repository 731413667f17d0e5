"""Shared model utilities: holdout cutoff, evaluation metrics and publishing."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import day_of
from playmart.operators.sequences import with_running_totals
from playmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelOutput:
    """A model's output rows and a function that computes a small metrics DataFrame from them."""

    rows: DataFrame
    evaluate: Callable[[DataFrame], DataFrame]

    def publish(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Publish the rows as ``name`` and metrics as ``<name>_quality``, and return the rows."""
        published = warehouse.publish(name, self.rows)
        metrics = warehouse.publish(f"{name}_quality", self.evaluate(published))
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %s", name, [row.asDict() for row in metrics.collect()])
        return published


def get_holdout_start(rows: DataFrame, time_col: str, days: int) -> date:
    """Return the start of the ``days``-day period that ends on the latest date in ``rows``."""
    last_day = rows.agg(day_of(F.max(time_col))).first()[0] or date.today()
    return last_day - timedelta(days=days - 1)


def area_under_roc(rows: DataFrame, label: str, scores: Sequence[str]) -> DataFrame:
    """Return one row per score column with its ``auc`` for a boolean label. Ties count as half."""
    counts_by_score = (
        rows.select(label, *[F.col(name).cast("double") for name in scores])
        .unpivot(label, list(scores), "method", "score")
        .groupBy("method", "score")
        .agg(
            F.count_if(label).alias("positives"),
            F.count_if(~F.col(label)).alias("negatives"),
        )
    )
    score_bucket = F.round("score", 4)
    return (
        with_running_totals(
            counts_by_score, ["method"], ["score"], score_bucket, {"up_to": "negatives"}
        )
        .withColumn("outranked", F.col("up_to") - F.col("negatives") / 2)
        .groupBy("method")
        .agg(
            F.expr(
                "try_divide(sum(positives * outranked), 1D * sum(positives) * sum(negatives))"
            )
        )
        .toDF("method", "auc")
    )
