"""Record validation rules and column width limits for the central table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.text import clean_text, is_longer, matching_labels
from tallyfleet.operators.joins import lookup

# Length limits in characters, and the statuses accepted without a warning.
MAX_TOKEN_ID_LENGTH = 500
MAX_DID_LENGTH = 1000
MAX_CONTENT_LENGTH = 50_000
MIN_EXPECTED_LENGTH = 10
KNOWN_STATUSES = ("ACTIVE", "INACTIVE", "PENDING", "REVOKED")

# Persisted error and warning messages.
MISSING_ID_ERROR = "Missing or empty token_id"
ID_TOO_LONG_ERROR = "Token ID exceeds maximum length (500)"
DID_TOO_LONG_ERROR = "DID exceeds maximum length (1000)"
CONTENT_TOO_LONG_ERROR = "IPFS data exceeds size limit (50KB)"
INVALID_PATH_ERROR = "Invalid or missing database path"
SHORT_DID_WARNING = "DID is unusually short"
UNKNOWN_STATUS_WARNING = "Unknown token status: "
SHORT_CONTENT_WARNING = "IPFS data is unusually small"

# Widths, in characters, of the bounded columns in a relational copy of the central table.
COLUMN_WIDTHS = {
    "source_ip": 45,
    "node_name": 255,
    "did": 1000,
    "token_id": 500,
    "token_status": 50,
    "parent_token_id": 500,
    "ipfs_error": 1000,
    "db_path": 500,
    "ipfs_path": 500,
}


def record_errors() -> Column:
    """Return an array of the validation errors found in a record's own columns."""
    is_missing_id = clean_text(F.col("token_id")).isNull()
    return matching_labels(
        [
            (is_missing_id, MISSING_ID_ERROR),
            (
                is_longer("token_id", MAX_TOKEN_ID_LENGTH) & ~is_missing_id,
                ID_TOO_LONG_ERROR,
            ),
            (is_longer("did", MAX_DID_LENGTH), DID_TOO_LONG_ERROR),
            (
                F.col("ipfs_fetched") & is_longer("ipfs_data", MAX_CONTENT_LENGTH),
                CONTENT_TOO_LONG_ERROR,
            ),
        ]
    )


def record_warnings(known_statuses: Sequence[str] = KNOWN_STATUSES) -> Column:
    """Return an array of warnings for unusual values that do not invalidate the record."""

    def is_short(name: str) -> Column:
        return (F.col(name) != "") & ~is_longer(name, MIN_EXPECTED_LENGTH - 1)

    status = F.col("token_status")
    return matching_labels(
        [
            (is_short("did"), SHORT_DID_WARNING),
            (
                ~status.isin("", *known_statuses),
                F.concat(F.lit(UNKNOWN_STATUS_WARNING), status),
            ),
            (F.col("ipfs_fetched") & is_short("ipfs_data"), SHORT_CONTENT_WARNING),
        ]
    )


def overlong_columns() -> Column:
    """Return an array of the names of columns whose values exceed `COLUMN_WIDTHS`."""
    return matching_labels(
        (is_longer(name, width), name) for name, width in COLUMN_WIDTHS.items()
    )


def with_validation_errors(df: DataFrame) -> DataFrame:
    """Add `validation_errors` to newly read source rows. The column is null for valid rows."""
    errors = F.col("validation_errors")
    return df.withColumn("validation_errors", record_errors()).withColumn(
        "validation_errors", F.when(F.size(errors) > 0, errors)
    )


def validate(
    token_records: DataFrame,
    fs_entries: DataFrame,
    known_statuses: Sequence[str] = KNOWN_STATUSES,
) -> DataFrame:
    """Revalidate stored records and check that their source database is still in `fs_entries`."""
    # Apply the rules before the join so that content is never shuffled.
    validated_df = token_records.select(
        "id",
        "db_path",
        record_errors().alias("errors"),
        record_warnings(known_statuses).alias("warnings"),
    )
    paths_df = fs_entries.select(
        F.col("entry_path").alias("db_path"), F.lit(True).alias("listed")
    )
    path_errors = matching_labels([(F.col("listed").isNull(), INVALID_PATH_ERROR)])
    # The error messages are constants that need no JSON escaping.
    errors_json = F.concat(F.lit('["'), F.array_join("errors", '", "'), F.lit('"]'))
    return (
        lookup(validated_df, paths_df, ["db_path"])
        .withColumn("errors", F.concat("errors", path_errors))
        .select(
            "id",
            (F.size("errors") == 0).alias("is_valid"),
            "errors",
            "warnings",
            F.when(F.size("errors") > 0, errors_json).alias("errors_json"),
        )
    )
