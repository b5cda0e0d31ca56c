"""Schemas and sentinel values for the input and warehouse tables."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

# Sentinel used for every value of a column that is missing from a node's database.
MISSING_COLUMN = "c not found"
# Status and content error of a metadata-only record.
METADATA_ONLY_STATUS = "essential_only"
METADATA_ONLY_ERROR = "essential_capture_only"

# Expected columns of a node's token table, and the token statuses eligible for syncing.
TOKEN_COLUMNS = (
    "did",
    "token_id",
    "created_at",
    "updated_at",
    "token_status",
    "parent_token_id",
    "token_value",
)
SYNCED_STATUSES = (0, 1, 2, 3, 5, 9, 12, 13, 14, 15, 16, 17)

# A record describes one token on one node. Key uniqueness is expected but not enforced.
NODE_KEY = ("source_ip", "node_name")
RECORD_KEY = ("token_id", *NODE_KEY)
# A run is the sync of one database within one session.
RUN_KEY = ("session_id", "db_path")


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their Spark types, and primary key.

    Data files are partitioned by the `partitioned_by` column or by a hash of `bucket_keys`.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...]
    bucket_keys: tuple[str, ...] = ()
    partitioned_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def types_of(self, column_names: Iterable[str]) -> dict[str, str]:
        """Return the types of the given columns, for defining a derived table."""
        return {name: self.types[name] for name in column_names}

    def with_long_counts(self) -> "Table":
        """Return a copy with int columns widened to bigint. Files written as int stay readable."""
        types = {
            name: "bigint" if dtype == "int" else dtype
            for name, dtype in self.types.items()
        }
        return replace(self, types=types)


# Schema of a token record after a worker has cleaned, enriched and validated it.
PREPARED_TYPES = {
    "source_ip": "string",
    "node_name": "string",
    "did": "string",
    "token_id": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "token_status": "string",
    "parent_token_id": "string",
    "token_value": "string",
    "ipfs_data": "string",
    "ipfs_fetched": "boolean",
    "ipfs_error": "string",
    "db_path": "string",
    "ipfs_path": "string",
    "db_last_modified": "timestamp",
}

FS_ENTRIES = Table(
    "fs_entries",
    {
        "entry_path": "string",
        "source_ip": "string",
        "entry_kind": "string",
        "modified_at": "timestamp",
        "size_bytes": "bigint",
        "is_executable": "boolean",
        "token_columns": "array<string>",
    },
    key=("entry_path",),
)

NODE_TOKENS = Table(
    "node_tokens",
    {
        "db_path": "string",
        "row_id": "bigint",
        **{
            name: "int" if name == "token_status" else "string"
            for name in TOKEN_COLUMNS
        },
    },
    key=("db_path", "row_id"),
)

DB_IMAGES = Table(
    "db_images",
    {
        "db_path": "string",
        "source_ip": "string",
        "modified_at": "timestamp",
        "file_bytes": "binary",
    },
    key=("db_path",),
)

FETCH_ATTEMPTS = Table(
    "fetch_attempts",
    {
        "ipfs_path": "string",
        "token_id": "string",
        "attempt_no": "int",
        "exit_code": "int",
        "stdout_text": "string",
        "stderr_text": "string",
        "duration_ms": "int",
    },
    key=("token_id", "ipfs_path", "attempt_no"),
)

FT_TOKENS = Table(
    "ft_tokens", {"row_id": "bigint", "token_id": "string"}, key=("row_id",)
)

TOKEN_INFO = Table(
    "token_info",
    {
        "token_id": "string",
        "token_name": "string",
        "token_number": "int",
        "creator_did": "string",
        "last_updated": "timestamp",
        "created_at": "timestamp",
    },
    key=("token_id",),
)

TOKEN_RECORDS = Table(
    "token_records",
    {
        "id": "bigint",
        **PREPARED_TYPES,
        "synced_at": "timestamp",
        "validation_errors": "array<string>",
    },
    key=("id",),
    bucket_keys=NODE_KEY,
)

RECORD_FEED = Table(
    "record_feed",
    {
        "feed_id": "bigint",
        "sent_at": "timestamp",
        **PREPARED_TYPES,
        "validation_errors": "array<string>",
    },
    key=("feed_id",),
)

PROCESSED_DBS = Table(
    "processed_dbs",
    {
        "db_path": "string",
        "last_modified": "timestamp",
        "last_processed": "timestamp",
        "record_count": "int",
        "ipfs_success_count": "int",
        "ipfs_fail_count": "int",
        "validation_error_count": "int",
        "processing_duration_seconds": "double",
    },
    key=("db_path",),
)

SYNC_SESSIONS = Table(
    "sync_sessions",
    {
        "session_id": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "source_ip": "string",
        "total_databases_found": "int",
        "total_databases_processed": "int",
        "total_records_processed": "int",
        "total_ipfs_success": "int",
        "total_ipfs_failures": "int",
        "total_sql_inserts": "int",
        "total_sql_errors": "int",
        "total_validation_errors": "int",
        "status": "string",
        "error_summary": "string",
    },
    key=("session_id",),
)

BATCH_RESULTS = Table(
    "batch_results",
    {
        "session_id": "string",
        "db_path": "string",
        "batch_no": "int",
        "total_batches": "int",
        "db_last_modified": "timestamp",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "token_count": "int",
        "fetched_count": "int",
        "invalid_count": "int",
        "insert_errors": "int",
        "error_type": "string",
        "error_message": "string",
    },
    key=(*RUN_KEY, "batch_no"),
)

LOG_LINES = Table(
    "log_lines",
    {
        "log_path": "string",
        "line_no": "bigint",
        "source_ip": "string",
        "line_text": "string",
    },
    key=("log_path", "line_no"),
)

INPUT_TABLES = (
    FS_ENTRIES,
    NODE_TOKENS,
    DB_IMAGES,
    FETCH_ATTEMPTS,
    FT_TOKENS,
    TOKEN_INFO,
    TOKEN_RECORDS,
    RECORD_FEED,
    PROCESSED_DBS,
    SYNC_SESSIONS,
    BATCH_RESULTS,
    LOG_LINES,
)

# A single node's row count can overflow a 32-bit int, so the warehouse uses bigint counters.
SOURCE_STATE = PROCESSED_DBS.with_long_counts()
SESSIONS = SYNC_SESSIONS.with_long_counts()
CENTRAL_TABLES = (TOKEN_RECORDS, SOURCE_STATE, SESSIONS, TOKEN_INFO)
