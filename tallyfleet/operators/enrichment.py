"""Enrich token rows with content from recorded fetch attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import zero_if_null
from tallyfleet.functions.text import clean_text, strip
from tallyfleet.operators.joins import lookup, lookup_in_place
from tallyfleet.operators.ordered import top_n_per_group
from tallyfleet.schemas import NODE_TOKENS

# Content is fetched per token and store; a response from another store is never used.
CONTENT_KEY = ("token_id", "ipfs_path")
CONTENT_COLUMNS = ("ipfs_data", "ipfs_fetched", "ipfs_error")

# Retry limit, maximum stored error length, and messages used when the store provides none.
MAX_ATTEMPTS = 5
MAX_ERROR_LENGTH = 500
TIMEOUT_ERROR = "IPFS timeout"
UNKNOWN_ERROR = "Unknown error"
NO_STORE_ERROR = "No IPFS path found"


def resolve_attempts(
    fetch_attempts: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    tasks: int | None = None,
) -> DataFrame:
    """Return one outcome per store and token, from the first attempt that did not time out.

    Only timeouts are retried, and only the first `max_attempts` attempts count. Each key
    therefore needs just its first response and the attempt numbers of its first few timeouts.
    Both are selected map-side, regardless of repeated requests or duplicate attempt records.

    This sorts all the responses read by each task. For input without a hot key, set `tasks` to
    shuffle the responses into that many partitions without pre-aggregating them.
    """
    timed_out = F.col("exit_code").isNull()
    timeouts = (
        fetch_attempts.filter(timed_out).select(*CONTENT_KEY, "attempt_no").distinct()
    )
    first_timeouts = top_n_per_group(
        timeouts, CONTENT_KEY, ["attempt_no"], max_attempts
    ).select(*CONTENT_KEY, F.col("attempt_no").alias("timeout"))
    attempt = F.struct("attempt_no", "exit_code", "stdout_text", "stderr_text")
    responses = fetch_attempts.filter(~timed_out).select(
        *CONTENT_KEY, attempt.alias("call")
    )
    attempts = responses.unionByName(first_timeouts, allowMissingColumns=True)
    if tasks:
        attempts = attempts.repartition(tasks, "ipfs_path", "token_id")

    response = F.col("answer")
    timeout_count = F.col("waited")
    earlier_timeouts = F.filter(
        "timeouts",
        lambda attempt_no: response.isNull() | (attempt_no < response.attempt_no),
    )
    has_response = response.isNotNull() & (timeout_count < max_attempts)
    is_fetched = has_response & (response.exit_code == 0)
    error = (
        F.when(is_fetched, None)
        .when(~has_response, TIMEOUT_ERROR)
        .when(
            response.stderr_text != "",
            F.substring(strip(response.stderr_text), 1, MAX_ERROR_LENGTH),
        )
        .otherwise(UNKNOWN_ERROR)
    )
    return (
        attempts.groupBy("ipfs_path", "token_id")
        .agg(F.min("call").alias("answer"), F.collect_list("timeout").alias("timeouts"))
        .withColumn("waited", zero_if_null(F.array_size(earlier_timeouts)))
        .select(
            "ipfs_path",
            "token_id",
            (timeout_count + has_response.cast("int")).alias("attempts_used"),
            is_fetched.alias("ipfs_fetched"),
            F.when(is_fetched, clean_text(response.stdout_text)).alias("ipfs_data"),
            error.alias("ipfs_error"),
        )
    )


def enrich_with_content(
    df: DataFrame, outcomes: DataFrame, skewed: bool = True
) -> DataFrame:
    """Add each row's content from the store at its `ipfs_path`, or the reason it is missing.

    Pass `skewed=False` if the input is known to have no hot token. The join then reuses the
    partitioning from `resolve_attempts`, which avoids shuffling the content a second time.
    """
    is_fetched = F.col("ipfs_fetched")
    error = (
        F.when(F.col("ipfs_path").isNull(), NO_STORE_ERROR)
        .when(is_fetched.isNotNull(), F.col("ipfs_error"))
        .when(F.col("token_id").isNotNull(), UNKNOWN_ERROR)
    )
    join_fn = lookup if skewed else lookup_in_place
    return join_fn(df, outcomes, CONTENT_KEY, row_key=NODE_TOKENS.key).select(
        *df.columns,
        "ipfs_data",
        is_fetched.eqNullSafe(True).alias("ipfs_fetched"),
        error.alias("ipfs_error"),
    )


def get_refreshed_records(token_records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the records whose content differs from their fetch outcome, updated to match it."""
    new_content = outcomes.select(
        *CONTENT_KEY, F.struct(*CONTENT_COLUMNS).alias("fresh")
    )
    return (
        lookup(token_records, new_content, CONTENT_KEY, "inner")
        .filter(F.col("fresh") != F.struct(*CONTENT_COLUMNS))
        .withColumns({name: F.col("fresh")[name] for name in CONTENT_COLUMNS})
        .select(*token_records.columns)
    )
