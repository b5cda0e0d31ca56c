"""Row-by-row reference implementations of the merge policies, used as test oracles."""

from collections import defaultdict
from collections.abc import Iterable

from tallyfleet.operators.enrichment import CONTENT_COLUMNS
from tallyfleet.schemas import RECORD_KEY, TOKEN_RECORDS
from tests.helpers import NOW

VALUE_COLUMNS = TOKEN_RECORDS.columns[1:]


def deduplicate_and_sort_feed(feed: Iterable[dict]) -> list[dict]:
    rows_by_id = {row["feed_id"]: row for row in feed}
    return [rows_by_id[feed_id] for feed_id in sorted(rows_by_id)]


def newest_wins(stored: Iterable[dict], incoming: Iterable[dict]) -> list[dict]:
    records_by_key = _group_by_key(stored)
    for row in incoming:
        records = records_by_key[_get_record_key(row)]
        values = {name: row.get(name) for name in VALUE_COLUMNS}
        if row["token_id"] is None or not records:
            records.append(values | {"old_id": None, "synced_at": NOW})
            continue
        for record in records:
            timestamps = (record["updated_at"], row["updated_at"])
            if None not in timestamps and timestamps[0] < timestamps[1]:
                preserved_columns = ("created_at", "db_path", "ipfs_path", "synced_at")
                record.update(
                    {
                        name: value
                        for name, value in values.items()
                        if name not in preserved_columns
                    }
                )
    return [record for records in records_by_key.values() for record in records]


def preserve_content(stored: Iterable[dict], incoming: Iterable[dict]) -> list[dict]:
    records_by_key = _group_by_key(stored)
    for row in incoming:
        row = row | {
            "did": row["did"] or "c not found",
            "token_id": row["token_id"] or "c not found",
            "token_status": row["token_status"] or "essential_only",
            "ipfs_error": row["ipfs_error"] or "essential_capture_only",
            "synced_at": NOW,
        }
        always_updated_columns = ["did", "db_path", "db_last_modified", "synced_at"]
        records = records_by_key[_get_record_key(row)]
        for record in records:
            columns_to_write = list(always_updated_columns)
            if row["ipfs_data"] and not record["ipfs_data"]:
                columns_to_write.append("ipfs_data")
            if not record["ipfs_fetched"]:
                columns_to_write.append("token_status")
                if row["ipfs_fetched"]:
                    columns_to_write += ["ipfs_fetched", "ipfs_error"]
                elif record["ipfs_error"] in (None, "essential_capture_only"):
                    columns_to_write.append("ipfs_error")
            record.update({name: row[name] for name in columns_to_write})
        if not records:
            columns_to_write = [
                *RECORD_KEY,
                *always_updated_columns,
                *CONTENT_COLUMNS,
                "token_status",
            ]
            null_record = dict.fromkeys(["old_id", *VALUE_COLUMNS])
            records.append(null_record | {name: row[name] for name in columns_to_write})
    return [record for records in records_by_key.values() for record in records]


def get_changed_records(stored: Iterable[dict], merged: Iterable[dict]) -> list[dict]:
    """Return the records that `newest_wins` inserted or updated."""
    stored_versions = {(record["id"], record["updated_at"]) for record in stored}
    return [
        record
        for record in merged
        if (record["old_id"], record["updated_at"]) not in stored_versions
    ]


def _get_record_key(row: dict) -> tuple:
    return tuple(row[name] for name in RECORD_KEY)


def _group_by_key(stored: Iterable[dict]) -> dict[tuple, list[dict]]:
    records_by_key = defaultdict(list)
    for record in stored:
        values = {name: record.get(name) for name in VALUE_COLUMNS}
        records_by_key[_get_record_key(record)].append(
            values | {"old_id": record["id"]}
        )
    return records_by_key
