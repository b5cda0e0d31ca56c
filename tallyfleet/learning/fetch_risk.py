"""Fetch failure probability model, used to prioritise retries and store repairs.

Risk is the store's failure rate, shrunk toward the fleet rate for stores with few records, plus
a token effect: the token's mean residual against its stores' rates. Both shrinkage strengths are
chosen by leave-one-out cross-validation, which may effectively disable either adjustment.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import zero_if_null, total
from tallyfleet.functions.times import hours_before
from tallyfleet.operators.joins import lookup
from tallyfleet.sources.scratch import Scratch

# Candidate pseudo-counts for the fleet rate in a store's rate; fitting selects the best one.
STORE_PRIORS = (1e-6, 0.1, 0.3, 1, 2, 4, 8)
# Candidate record counts at which a token's history gets half weight. Infinity disables the effect.
TOKEN_PRIORS = (math.inf, 100, 30, 10, 3)
# Decimal sums are order-independent, which keeps the model deterministic.
EXACT_DECIMAL_TYPE = "decimal(28, 9)"


@dataclass(frozen=True)
class RiskModel:
    """The fleet-wide failure rate, a `store_rate` per store and a `token_effect` per token."""

    fleet_rate: float
    stores: DataFrame
    tokens: DataFrame

    def with_risk(self, records: DataFrame) -> DataFrame:
        """Add `risk`, from 0 to 1, using only each record's `ipfs_path` and `token_id`."""
        risk = F.coalesce("store_rate", F.lit(self.fleet_rate)) + zero_if_null(
            "token_effect"
        )
        enriched = lookup(
            lookup(records, self.stores, ["ipfs_path"]), self.tokens, ["token_id"]
        )
        clamped_risk = F.least(F.greatest(risk, F.lit(0.0)), F.lit(1.0))
        return enriched.select(*records.columns, clamped_risk.alias("risk"))


def fit_risk(history: DataFrame) -> RiskModel:
    """Fit a risk model on rows of `ipfs_path`, `token_id` and `failed`."""
    records = F.col("records")
    failures = F.col("failures")
    store_counts, fleet_totals = Scratch(history.sparkSession).keep_and_measure(
        history.groupBy("ipfs_path").agg(
            F.count("*").alias("records"), F.count_if("failed").alias("failures")
        ),
        records=total(records),
        failures=total(failures),
    )
    fleet_rate = fleet_totals["failures"] / max(fleet_totals["records"], 1)

    def smooth_rate(prior: float, failures: Column, records: Column) -> Column:
        return (failures + prior * fleet_rate) / (records + prior)

    def leave_one_out_error(prior: float) -> Column:
        failure_loss = (
            failures * (1 - smooth_rate(prior, failures - 1, records - 1)) ** 2
        )
        success_loss = (records - failures) * smooth_rate(
            prior, failures, records - 1
        ) ** 2
        return failure_loss + success_loss

    prior = _select_best_prior(store_counts, leave_one_out_error, STORE_PRIORS)
    store_rates = store_counts.select(
        "ipfs_path", smooth_rate(prior, failures, records).alias("store_rate")
    )
    return RiskModel(
        fleet_rate,
        store_rates,
        _estimate_token_effects(lookup(history, store_rates, ["ipfs_path"])),
    )


def rate_recent_records(
    token_records: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Train on older fetches and return the `failed` label and predicted `risk` for recent ones."""
    fetches = token_records.dropna(
        subset=["ipfs_fetched", "ipfs_path", "token_id"]
    ).select(
        "id",
        "ipfs_path",
        "token_id",
        "synced_at",
        (~F.col("ipfs_fetched")).alias("failed"),
    )
    is_recent = F.col("synced_at") > hours_before(as_of, hours)
    model = fit_risk(fetches.filter(~is_recent))
    return model.with_risk(fetches.filter(is_recent)).select("id", "failed", "risk")


def _estimate_token_effects(history: DataFrame) -> DataFrame:
    """Estimate each token's mean residual against its stores' rates, shrunk toward zero."""
    residual = F.col("failed").cast("double") - F.col("store_rate")
    token_stats = Scratch(history.sparkSession).keep(
        history.groupBy("token_id").agg(
            F.count("*").alias("records"),
            F.sum(residual.cast(EXACT_DECIMAL_TYPE)).cast("double").alias("surprises"),
            F.sum((residual**2).cast(EXACT_DECIMAL_TYPE))
            .cast("double")
            .alias("squares"),
        )
    )
    records, residual_sum, sum_squares = map(F.col, ("records", "surprises", "squares"))

    def leave_one_out_error(prior: float) -> Column:
        weight = 1 / (records - 1 + prior)
        cross_term = 2 * weight * (residual_sum**2 - sum_squares)
        return (
            sum_squares
            - cross_term
            + weight**2 * ((records - 2) * residual_sum**2 + sum_squares)
        )

    prior = _select_best_prior(token_stats, leave_one_out_error, TOKEN_PRIORS)
    return token_stats.select(
        "token_id", (residual_sum / (records + prior)).alias("token_effect")
    )


def _select_best_prior(
    groups: DataFrame, error_fn: Callable[[float], Column], priors: tuple
) -> float:
    """Return the prior with the lowest total error over all groups, taking the first on ties."""
    errors = groups.agg(
        *(total(error_fn(prior).cast(EXACT_DECIMAL_TYPE)) for prior in priors)
    ).first()
    return priors[errors.index(min(errors))]
