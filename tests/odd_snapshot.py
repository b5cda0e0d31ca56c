"""A small synthetic test snapshot with edge-case values and duplicate keys."""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tallyfleet import schemas
from tallyfleet.operators.catalogue import ISSUER_STORE
from tallyfleet.schemas import TOKEN_COLUMNS
from tests.helpers import NOW, at, write_table
from tests.sqlite_builder import database, build_token_database

SECONDS_PER_DAY = 86_400
PLAIN_IDS = [f"Qm{number}" for number in range(14)]
IDS = [
    *PLAIN_IDS,
    None,
    "",
    "qm1",
    " Qm2\u2003",
    "\t\n",
    "c not found",
    "=x",
    "L" * 501,
    "🙂" * 500,
]
OWNERS = [
    "did:example:alpha",
    "did:example:beta",
    None,
    "",
    "short",
    "\x85pad\xa0",
    "d" * 1001,
]
STATUS_TEXTS = ["0", "13", "ACTIVE", "active", "", None, "essential_only", "s" * 51]
CONTENTS = [
    *["COIN 7 did:a"] * 4,
    *[
        "coin +007 did:a",
        " COIN\u20037\tdid:a\n",
        "COIN  7 did:a",
        "COIN -2147483648 did:b",
    ],
    *["COIN 2147483648 did:a", "COIN 1_0 did:a", "COIN ٧ did:a", "COIN 7\n did:a"],
    *["COIN 7.0 did:a", "a 1 b c", "tiny", "", " ", None, "ﬁ 1 🙂", "x" * 50_001],
]
ERRORS = [
    *[
        None,
        None,
        "",
        "  ",
        "IPFS timeout",
        "essential_capture_only",
        "Error: block not found",
    ],
    *["cannot take repo.lock\n", "Repo.Lock", "repo-lock", " é" * 600],
]
TIMESTAMP_STRINGS = [
    *[
        "2025-03-31 09:29:58",
        "2025-03-31T09:30:01Z",
        "2025-3-1 1:2:3.5",
        "1743413402.25",
        "7",
    ],
    *[
        "2025-03-31 09:30:00.000001+00:00",
        "2025-03-09 02:30:00",
        "0001-01-01T00:00:00Z",
    ],
    *[
        "2025-02-29 00:00:00",
        "2025-03-31 24:00:00",
        "2025-03-31 23:59:60",
        "0000-01-01 00:00:00",
    ],
    *[
        "2025-03-31",
        "2025-03-31 09:30",
        "2025-03-31 09:30:00+05:30",
        " 2025-03-31 09:30:00",
    ],
    *[
        "2025-03-31 09:30:00\n",
        "2025-03-31 09:30:00.1234567",
        "12345678901",
        "-5",
        "1.",
        "",
        None,
    ],
]
TIMESTAMPS = [
    None,
    *map(
        at,
        (
            -2 * SECONDS_PER_DAY,
            -SECONDS_PER_DAY,
            -SECONDS_PER_DAY + 1e-6,
            -3600,
            -3599.5,
            -2,
            -0.25,
            0,
            1,
            5000.75,
        ),
    ),
]
NODE_FOLDERS = [
    *[
        "/fleet/issuer/mint",
        "/fleet/a/n1",
        "/fleet/a/backup/n1",
        "/fleet/a/pool/n2",
        "/fleet/b/n1",
    ],
    *[
        "/fleet/a/pool-spare/n3",
        "/fleet/b/nœud 4",
        "/fleet/c/1/2/3/4/5/6/7/n5",
        "/fleet/d/n6",
    ],
    *["/fleet/c/1/2/3/4/5/6/7/8/n7", "/fleet/e/n8", "/top", ""],
]
DATABASES = [f"{folder}/Ledger/ledger.db" for folder in NODE_FOLDERS]
EMPTY_DATABASE = "/top/Ledger/ledger.db"
STORES = [
    *[
        ISSUER_STORE,
        "/fleet/a/n1/Ledger/.ipfs",
        "/fleet/a/pool/.ipfs",
        "/fleet/c/.ipfs",
    ],
    *["/fleet/b/home/.ipfs", "/fleet/d/work/.ipfs", "/fleet/d/home/.ipfs"],
]
LOG_MESSAGES = [
    *["Progress: 2.5% | Records: 12,000 | Rate: 3.25/sec"] * 3,
    "Progress: 7.% | Records: ,5 | Rate: .5/sec | Progress: 9% | Records: 9 | Rate: 9/sec",
    "Progress: 1.2.7% | Records: 5 | Rate: 1.0/sec",
    "Progress: 1% | Records: 99999999999999999999 | Rate: 4/sec",
    f"Progress: 1% | Records: 5 | Rate: {'9' * 400}/sec",
    "IPFS FETCH for token Qm1: SUCCESS and Database $1 \\ : FAILED",
    "IPFS FETCH for token é: FAILED",
    "Validation RULES for token Qm2: PASSED",
    "Database INSERT: SUCCESS",
    "Bulk insert completed successfully: 0020 records",
    "Bulk insert completed successfully: ٢ records",
    "Database n1\u2028processing completed",
    "Started sync session: 1",
    *["Starting work", "Completed work", "Failed work: no ACCESS", "Starting"] * 2,
    *[
        "timeout: again: 3",
        "Connection TIMEOUT",
        "connection lost",
        "sql validation",
        "🙂" * 101,
    ],
    *["", "\u2003padded\t", "a] - b", "Stack Trace: on the entry itself"],
]
UNSTRUCTURED_LOG_LINES = [
    "",
    "Stack Trace:",
    "  Stack Trace: inner",
    "  frame",
    "a timeout",
    "ERROR no colon",
]


def write_edge_case_snapshot(output_dir: Path, seed: int = 1) -> None:
    random = Random(seed)
    table_generators = [
        (schemas.FS_ENTRIES, fs_entries),
        (schemas.NODE_TOKENS, node_tokens),
        (schemas.DB_IMAGES, db_images),
        (schemas.FETCH_ATTEMPTS, fetch_attempts),
        (schemas.FT_TOKENS, ft_tokens),
        (schemas.TOKEN_INFO, token_info),
        (schemas.TOKEN_RECORDS, token_records),
        (schemas.RECORD_FEED, record_feed),
        (schemas.PROCESSED_DBS, processed_dbs),
        (schemas.SYNC_SESSIONS, sync_sessions),
        (schemas.BATCH_RESULTS, batch_results),
        (schemas.LOG_LINES, log_lines),
    ]
    for table, generate_rows in table_generators:
        write_table(output_dir, table, generate_rows(random))


def get_source_ip(path: str) -> str:
    return f"ip-{path.split('/')[2]}" if path.startswith("/fleet/") else "ip-other"


def add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 4)
    random.shuffle(rows)
    return rows


def fs_entries(random: Random) -> list[dict]:
    entries = {}

    def add_entry(path: str, kind: str = "file", **extra_fields) -> None:
        entries[path] = {
            "entry_path": path,
            "source_ip": get_source_ip(path),
            "entry_kind": kind,
            "modified_at": at(-2),
            **extra_fields,
        }

    for path in DATABASES:
        add_entry(
            path,
            token_columns=[
                name for name in (*TOKEN_COLUMNS, None) if random.random() < 0.85
            ],
        )
    add_entry(DATABASES[-3])
    for store in STORES:
        add_entry(store, "dir")
        marker = random.choice(["config", "blocks", "version"])
        add_entry(f"{store}/{marker}", random.choice(["file", "dir"]))
    for non_matching_path in (
        "OldLedger/ledger.db",
        "ledger/ledger.db",
        "Ledger/ledger.db.bak",
    ):
        add_entry(f"/fleet/a/n9/{non_matching_path}", token_columns=list(TOKEN_COLUMNS))
    add_entry("/fleet/a/n9/Ledger/ledger.db", "dir", token_columns=list(TOKEN_COLUMNS))
    add_entry("/fleet/b/n1/.ipfs", "dir")
    add_entry("/fleet/b/n1/.ipfs/deeper/config")
    add_entry("/fleet/d/n6/.ipfs")
    add_entry("/fleet/d/n6/.ipfs/config")
    for path in (
        "a/pool/ipfs",
        "b/usr/bin/ipfs",
        "b/bin/ipfs",
        "c/ipfs",
        "d/n6/myipfs",
    ):
        add_entry(f"/fleet/{path}", is_executable=True)
    add_entry("/fleet/a/n1/ipfs")
    add_entry("/fleet/b/n1/ipfs", "dir", is_executable=True)
    return list(entries.values())


def generate_raw_token(random: Random) -> dict:
    return {
        "did": random.choice(OWNERS),
        "token_id": random.choice(IDS),
        "created_at": random.choice(TIMESTAMP_STRINGS),
        "updated_at": random.choice(TIMESTAMP_STRINGS[:8] * 3 + TIMESTAMP_STRINGS),
        "token_status": random.choice([None, -1, *range(19)]),
        "parent_token_id": random.choice(IDS),
        "token_value": random.choice(["1.0", " 2 ", "", None]),
    }


def node_tokens(random: Random) -> list[dict]:
    paths = [
        *DATABASES,
        "/fleet/a/n9/Ledger/ledger.db",
        "/fleet/a/n9/OldLedger/ledger.db",
    ]
    row_count_overrides = {DATABASES[0]: 2500, EMPTY_DATABASE: 0}
    return [
        {"db_path": path, "row_id": row_id, **generate_raw_token(random)}
        for path in paths
        for row_id in random.sample(
            range(-(2**20), 2**22), row_count_overrides.get(path, 60)
        )
    ]


def db_images(random: Random) -> list[dict]:
    def generate_image(columns: tuple[str, ...] = TOKEN_COLUMNS) -> bytes:
        return build_token_database(
            [generate_raw_token(random) for _ in range(60)],
            columns,
            fungible=IDS[10:16],
        )

    images = [
        generate_image(),
        generate_image(),
        generate_image(("token_id", "updated_at")),
        generate_image(("token_status", "did")),
        build_token_database([]),
        generate_image()[:-100],
        database("CREATE TABLE Other (a)"),
        b"",
        b"no database",
    ]
    folders = [
        "/fleet/a/old/n1",
        "/fleet/a/older/n1",
        *(f"/fleet/c/r{n}" for n in range(7)),
    ]
    return [
        {
            "db_path": f"{folder}/Ledger/ledger.db",
            "source_ip": get_source_ip(folder),
            "modified_at": at(-2),
            "file_bytes": image,
        }
        for folder, image in zip(folders, images)
    ]


def fetch_attempts(random: Random) -> list[dict]:
    rows = [
        {
            "ipfs_path": store,
            "token_id": token_id,
            "attempt_no": attempt_no,
            "exit_code": (
                None
                if random.random() < timeout_rate
                else random.choice([0, 0, 0, 1, -9])
            ),
            "stdout_text": random.choice(CONTENTS),
            "stderr_text": random.choice(ERRORS),
            "duration_ms": random.choice(
                [None, random.randrange(5000), random.randrange(50)]
            ),
        }
        for store in STORES
        for token_id in IDS
        if token_id is not None
        for timeout_rate in [random.choice([0, 0, 0.5, 0.9])]
        for attempt_no in random.sample(
            range(-2, 30), random.choice([0, 1, 2, 5, 6, 9])
        )
    ]
    return add_duplicates(random, rows)


def ft_tokens(random: Random) -> list[dict]:
    return [{"row_id": row_id, "token_id": random.choice(IDS)} for row_id in range(70)]


def token_info(random: Random) -> list[dict]:
    return [
        {
            "token_id": token_id,
            "token_name": random.choice(["COIN", "COIN", "coin", None]),
            "token_number": random.choice([7, 7, 1, None]),
            "creator_did": random.choice(
                ["did:a", None, f"did:{random.randrange(30)}"]
            ),
            "last_updated": random.choice(TIMESTAMPS),
            "created_at": random.choice(TIMESTAMPS),
        }
        for token_id in [
            "",
            *PLAIN_IDS[4:],
            *(f"chain{number}" for number in range(50)),
        ]
    ]


def generate_prepared_record(random: Random) -> dict:
    db_path = random.choice([*DATABASES[:7], "/fleet/gone/n1/Ledger/ledger.db"])
    return {
        "source_ip": get_source_ip(db_path),
        "node_name": db_path.split("/")[-3],
        "did": random.choice(OWNERS),
        "token_id": random.choice(IDS),
        "created_at": random.choice(TIMESTAMPS),
        "updated_at": random.choice(TIMESTAMPS),
        "token_status": random.choice(STATUS_TEXTS),
        "parent_token_id": random.choice([*IDS, None, "unknown"]),
        "token_value": random.choice(["1.0", "2", None]),
        "ipfs_data": random.choice([*CONTENTS, *[None, ""] * 6]),
        "ipfs_fetched": random.random() < 0.3,
        "ipfs_error": random.choice(ERRORS),
        "db_path": db_path,
        "ipfs_path": random.choice([None, *STORES]),
        "db_last_modified": random.choice(TIMESTAMPS[1:]),
        "validation_errors": random.choice([None, None, [], ["b", None, "a"]]),
    }


def token_records(random: Random) -> list[dict]:
    fetched_flags = [True, True, False, None]
    rows = [
        generate_prepared_record(random)
        | {"ipfs_fetched": random.choice(fetched_flags)}
        for _ in range(200)
    ]
    # A 70-level parent chain ending at an unknown ID, and a 20-token cycle with extra tokens leading into it.
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(70)]
    edges += [(f"loop{n}", f"loop{(n + 1) % 20}") for n in range(25)]
    rows += [
        generate_prepared_record(random)
        | {"token_id": child, "parent_token_id": parent}
        for child, parent in edges
    ]
    ids = random.sample(range(-50, 5000), len(rows))
    return [
        row | {"id": record_id, "synced_at": random.choice(TIMESTAMPS)}
        for record_id, row in zip(ids, rows)
    ]


def record_feed(random: Random) -> list[dict]:
    rows = [
        {
            "feed_id": feed_id,
            "sent_at": random.choice(TIMESTAMPS[1:]),
            **generate_prepared_record(random),
        }
        for feed_id in random.sample(range(-20, 9000), 500)
    ]
    return add_duplicates(random, rows)


def count(random: Random) -> int | None:
    return random.choice([None, 0, 1, -3, 7, 32, 800, 20_000, 2**31 - 1])


def processed_dbs(random: Random) -> list[dict]:
    # Offsets are in seconds; every listed file has a modification time of at(-2).
    mtime_offsets = {
        "a/backup/n1": -2.000001,
        "a/pool/n2": -2,
        "b/n1": -SECONDS_PER_DAY,
        "b/nœud 4": -1.5,
    }
    mtime_offsets |= {
        "d/n6": -3,
        "e/n8": -3,
        "gone/n1": 0.5,
        "a/n9": -3,
        "c/r0": -2,
        "c/r1": -3,
    }
    counter_columns = [
        name for name, dtype in schemas.PROCESSED_DBS.types.items() if dtype == "int"
    ]
    return [
        {
            "db_path": f"/fleet/{node}/Ledger/ledger.db",
            "last_modified": at(seconds),
            "last_processed": NOW,
            **{name: count(random) for name in counter_columns},
        }
        for node, seconds in mtime_offsets.items()
    ]


def sync_sessions(random: Random) -> list[dict]:
    errors = [
        {"type": "ipfs"},
        {"type": "IPFS"},
        {"type": None},
        {"type": ""},
        {"type": 5},
    ]
    errors += [{"context": {"type": "inner"}}]
    edge_cases = [None, "", "[]", "null", '{"type": "a"}', '[{"type": "a"}, 1]']
    edge_cases += [
        '[{"type": "a"}, null]',
        '[{"type": "a"}',
        '[{"type": "a"}] x',
        "[{'type': 'a'}]",
    ]
    summaries = [
        *edge_cases,
        *(json.dumps(random.choices(errors, k=size)) for size in range(1, 20)),
    ]
    counter_columns = [
        name for name, dtype in schemas.SYNC_SESSIONS.types.items() if dtype == "int"
    ]
    statuses = ["RUNNING"] * 4 + ["running", None, "COMPLETED", "FAILED", "INTERRUPTED"]
    return [
        {
            "session_id": f"s{number}",
            "start_time": random.choice(TIMESTAMPS),
            "end_time": random.choice(TIMESTAMPS),
            "source_ip": "ip-a",
            "status": random.choice(statuses),
            "error_summary": summary,
            **{name: count(random) for name in counter_columns},
        }
        for number, summary in enumerate(summaries)
    ]


def batch_results(random: Random) -> list[dict]:
    runs = [("s0", DATABASES[0], 1300, random.sample(range(1, 20_000), 1400))]
    for number in range(1, 34):
        for db_path in random.sample(DATABASES, random.choice([1, 1, 3])):
            total_batches = random.choice([0, 1, 2, 5, 5])
            runs.append(
                (
                    f"s{number}",
                    db_path,
                    total_batches,
                    range(1, random.choice([3, 5, 6])),
                )
            )
    messages = [
        None,
        "",
        "TCP Provider: gone",
        "Server  is busy",
        "Timeout Expired",
        "no column",
    ]
    rows = []
    for session_id, db_path, total_batches, batch_numbers in runs:
        for batch_no in batch_numbers:
            started_at = random.choice(TIMESTAMPS[1:])
            rows.append(
                {
                    "session_id": session_id,
                    "db_path": db_path,
                    "batch_no": batch_no,
                    "total_batches": total_batches + (random.random() < 0.1) * 4,
                    "db_last_modified": at(random.choice([-3, -2.5, -2, -1.2])),
                    "started_at": started_at,
                    "finished_at": started_at
                    + timedelta(seconds=random.choice([-1, 0, 0.25, 9])),
                    "token_count": random.choice([0, 200, 500, 1000, 2**31 - 1]),
                    "fetched_count": random.choice([0, 150, 1000]),
                    "invalid_count": random.choice([None, 0, 4]),
                    "insert_errors": random.choice([0, 0, 0, 0, 2]),
                    "error_type": random.choice(
                        [None, "system", "System", *["database", "x"] * 4]
                    ),
                    "error_message": random.choice(messages),
                }
            )
    return add_duplicates(random, rows)


def generate_log_line(random: Random, offset_seconds: float) -> str:
    if random.random() < 0.3:
        return random.choice(UNSTRUCTURED_LOG_LINES)
    timestamps = [
        f"{at(offset_seconds - lag):%Y-%m-%d %H:%M:%S}"
        for lag in (0, 0, 0, 0, 0, 0, 900)
    ]
    timestamp = random.choice(
        [*timestamps, "2025-02-30 10:00:00", "2025-03-09 02:30:00", ""]
    )
    level = random.choice(["INFO", "INFO", "ERROR", "ERROR", "CRITICAL", "error"])
    context = random.choice(["SQL:INSERT", "IPFS:FETCH", "SYNC:PROCESS_DB_2", "x:y"])
    correlation_id = random.choice(["N/A", "N/A", "ab12", f"c{random.randrange(9)}"])
    line = f"{timestamp} - {level} - {context} [{correlation_id}] - {random.choice(LOG_MESSAGES)}"
    return line[: random.randrange(60)] if random.random() < 0.05 else line


def log_lines(random: Random) -> list[dict]:
    line_counts = {
        "/fleet/a/logs/sync_main_20250330.log": 700,
        "/fleet/a/logs/sync_main_20250331.log": 40,
        "/fleet/a/logs/sync_errors_20250330.log": 700,
        "/fleet/a/logs/sync_errors_20250330.log.1": 20,
        "/fleet/a/logs/sync_ipfs_20250330.log": 60,
        "/fleet/a/logs/sync_sql_20250330.log": 60,
        "/fleet/b/sync_errors_x/sync_main_20250330.log": 90,
        "/fleet/b/sync_errors_x/sync_errors_20250330.log": 10,
        "/fleet/b/sync_main_x/sync_errors_20250329.log": 11,
        "/fleet/c/sync_main_x/old_sync_main_20250330.log": 20,
        "/fleet/d/logs/sync_main_20250330.log.1": 20,
        "sync_main_.log": 30,
        "sync_errors_.log": 30,
    }
    # The wide gaps between line numbers spread each file over many blocks.
    rows = [
        {
            "log_path": path,
            "line_no": line_no,
            "source_ip": get_source_ip(path),
            "line_text": generate_log_line(
                random, -SECONDS_PER_DAY + (index - num_lines // 4) * 20
            ),
        }
        for path, num_lines in line_counts.items()
        for index, line_no in enumerate(
            sorted(random.sample(range(num_lines * 3000), num_lines))
        )
    ]
    random.shuffle(rows)
    return rows
