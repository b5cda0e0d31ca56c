"""Parse the issuer's fungible tokens into catalogue entries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.content import CONTENT_FIELDS, parse_content
from tallyfleet.functions.times import timestamp_literal

# Path of the content store for fungible tokens.
ISSUER_STORE = "/fleet/issuer/mint/.ipfs"
PARSED = "ok"


def classify_token_ids(
    ft_tokens: DataFrame, fetch_attempts: DataFrame, store_path: str = ISSUER_STORE
) -> DataFrame:
    """Return each distinct token id with its row count (`listed`), `outcome` and content fields.

    Only the first fetch attempt is used; retries are ignored. The outcome is either 'ok' or a
    skip reason: 'timeout', 'fetch_failed', 'bad_format' or 'bad_number'.
    """
    first_attempts = (
        fetch_attempts.filter(F.col("ipfs_path") == store_path)
        .groupBy("token_id")
        .agg(F.min_by(F.struct("exit_code", "stdout_text"), "attempt_no").alias("call"))
    )
    attempt, content = F.col("call"), F.col("content")
    outcome = (
        F.when(attempt.isNull() | (attempt.exit_code != 0), "fetch_failed")
        .when(attempt.exit_code.isNull(), "timeout")
        .when(content.isNull(), "bad_format")
        .when(content.token_number.isNull(), "bad_number")
        .otherwise(PARSED)
    )
    return (
        ft_tokens.groupBy("token_id")
        .agg(F.count("*").alias("listed"))
        .join(first_attempts, "token_id", "left")
        .withColumn("content", parse_content(attempt.stdout_text))
        .select("token_id", "listed", outcome.alias("outcome"), "content.*")
    )


def build_catalogue_upserts(
    token_info: DataFrame, classified_tokens: DataFrame, as_of: datetime
) -> DataFrame:
    """Build upserts for successfully parsed tokens, preserving `created_at` on existing entries."""
    existing_entries = token_info.select(
        "token_id", "created_at", F.lit(True).alias("known")
    )
    created_at = F.when(F.col("known"), F.col("created_at")).otherwise(
        timestamp_literal(as_of)
    )
    return (
        classified_tokens.filter(F.col("outcome") == PARSED)
        .join(existing_entries, "token_id", "left")
        .select(
            "token_id",
            *CONTENT_FIELDS,
            timestamp_literal(as_of).alias("last_updated"),
            created_at.alias("created_at"),
        )
    )
