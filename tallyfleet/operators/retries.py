"""Retry logic for fetches that failed with a transient lock error or timeout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.errors import is_lock_error
from tallyfleet.operators.enrichment import (
    CONTENT_KEY,
    MAX_ATTEMPTS,
    TIMEOUT_ERROR,
    resolve_attempts,
)
from tallyfleet.operators.fetching import MAX_LOCK_ATTEMPTS
from tallyfleet.operators.joins import lookup
from tallyfleet.operators.ordered import collect_sorted_list, top_n_per_group
from tallyfleet.schemas import FETCH_ATTEMPTS

RESPONSE_COLUMNS = ("exit_code", "stdout_text", "stderr_text", "duration_ms")


def find_transient_failures(fetch_attempts: DataFrame) -> DataFrame:
    """Return the (store, token) pairs ending in a lock error or timeout, with `attempts_used`."""
    # Content does not affect the result, so blank it to keep it out of the shuffle.
    outcomes_df = resolve_attempts(fetch_attempts.withColumn("stdout_text", F.lit("")))
    error = F.col("ipfs_error")
    transient_df = outcomes_df.filter((error == TIMEOUT_ERROR) | is_lock_error(error))
    return transient_df.select(*CONTENT_KEY, "attempts_used")


def replay_retry_attempts(failures: DataFrame, fetch_attempts: DataFrame) -> DataFrame:
    """Simulate retry attempts by replaying the responses recorded after each failure.

    Responses are replayed in order, and the last one repeats. As with a live store, an attempt
    makes up to `MAX_LOCK_ATTEMPTS` `calls` while the store is locked, and only a timeout triggers
    another attempt. Only the first twenty calls per (store, token) pair are therefore collected.
    """
    max_calls = MAX_ATTEMPTS * MAX_LOCK_ATTEMPTS
    matched_df = lookup(fetch_attempts, failures, CONTENT_KEY, "inner")
    matched_df = matched_df.dropDuplicates(list(FETCH_ATTEMPTS.key))
    call = F.struct(*RESPONSE_COLUMNS, F.lit(1).alias("calls"))
    history_df = (
        top_n_per_group(
            matched_df, CONTENT_KEY, ["attempt_no"], MAX_ATTEMPTS + max_calls
        )
        .groupBy(*CONTENT_KEY, "attempts_used")
        .agg(collect_sorted_list(call, "attempt_no").alias("recorded"))
    )

    def build_state(attempts: Column, lock_count: Column) -> Column:
        return F.struct(attempts.alias("attempts"), lock_count.alias("locks"))

    def replay_call(acc: Column, i: Column) -> Column:
        attempts, calls = acc.attempts, acc.locks + 1
        has_response = F.try_element_at(attempts, F.lit(-1)).exit_code.isNotNull()
        response = F.get(
            "recorded", F.least(F.col("attempts_used") + i, F.size("recorded") - 1)
        )
        is_locked = (response.exit_code != 0) & is_lock_error(response.stderr_text)
        updated_attempts = F.array_append(attempts, response.withField("calls", calls))
        return (
            F.when(has_response | (F.size(attempts) == MAX_ATTEMPTS), acc)
            .when(is_locked & (calls < MAX_LOCK_ATTEMPTS), build_state(attempts, calls))
            .otherwise(build_state(updated_attempts, F.lit(0)))
        )

    initial = build_state(F.slice("recorded", 1, 0), F.lit(0))
    retries = F.aggregate(
        F.sequence(F.lit(0), F.lit(max_calls - 1)), initial, replay_call
    ).attempts
    return history_df.select(
        *CONTENT_KEY, F.posexplode(retries).alias("index", "attempt")
    ).select(*CONTENT_KEY, (F.col("index") + 1).alias("attempt_no"), "attempt.*")


def renumber_to_supersede(
    new_attempts: DataFrame, recorded_attempts: DataFrame
) -> DataFrame:
    """Renumber new attempts to sort before those recorded for the same store and token.

    The lowest attempt numbers determine the outcome, so appending these rows overrides it
    without deleting history.
    """
    lowest_df = recorded_attempts.groupBy(*CONTENT_KEY).agg(
        F.min("attempt_no").alias("lowest_no")
    )
    offset = F.coalesce(F.col("lowest_no") - MAX_ATTEMPTS - 1, F.lit(0))
    joined_df = new_attempts.join(lowest_df, list(CONTENT_KEY), "left")
    return joined_df.withColumn("attempt_no", F.col("attempt_no") + offset).drop(
        "lowest_no"
    )
