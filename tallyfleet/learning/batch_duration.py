"""Batch duration prediction, used to estimate remaining time and detect slow batches."""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.times import hours_before, seconds_between
from tallyfleet.operators.runs import deduplicate_batches
from tallyfleet.schemas import BATCH_RESULTS

# A failed fetch takes far longer than a successful one, so both counts matter.
FEATURES = ("token_count", "fetched_count")


@dataclass(frozen=True)
class DurationModel:
    """Linear regression of batch duration in seconds on `FEATURES`."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        """Predict batch duration in seconds, clamped to a minimum of 0."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return F.greatest(sum(terms, F.lit(self.intercept)), F.lit(0.0))


def fit_duration(batches: DataFrame) -> DurationModel:
    """Fit a least-squares model in one pass, using sums of products of features and durations.

    The sums are exact integers, so the model does not depend on how the rows are partitioned.
    Constant or collinear features get the minimum-norm solution.
    """
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    terms = [
        term.cast("decimal(19, 0)")
        for term in (F.lit(1), *map(F.col, FEATURES), micros)
    ]
    products = batches.agg(
        *(F.sum(left * right) for left in terms[:-1] for right in terms)
    ).first()
    if products[0] is None:
        return DurationModel(0.0, {})
    sums = np.array([int(value) for value in products], dtype=object).reshape(
        -1, len(terms)
    )
    count, totals = sums[0, 0], sums[0, 1:]
    scatter = (sums[1:, 1:] * count - np.outer(totals[:-1], totals)).astype(float)
    weights = np.linalg.lstsq(scatter[:, :-1], scatter[:, -1] / 1e6, rcond=1e-12)[0]
    means = totals.astype(float) / count
    intercept = means[-1] / 1e6 - means[:-1] @ weights
    return DurationModel(float(intercept), dict(zip(FEATURES, weights.tolist())))


def predict_recent_batches(
    batch_results: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Train on older batches and return actual and predicted durations for recent ones."""
    is_training = F.col("started_at") < hours_before(as_of, hours)
    model = fit_duration(deduplicate_batches(batch_results.filter(is_training)))
    return deduplicate_batches(batch_results.filter(~is_training)).select(
        *BATCH_RESULTS.key,
        seconds_between("started_at", "finished_at").alias("actual_seconds"),
        model.predict().alias("predicted_seconds"),
    )
