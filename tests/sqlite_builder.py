"""Helpers for building SQLite database files in tests."""

import sqlite3
from collections.abc import Iterable, Sequence
from contextlib import closing

from tallyfleet.schemas import TOKEN_COLUMNS


def database(script: str) -> bytes:
    """Run a SQL script in memory and return the serialized database."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(script)
        return connection.serialize()


def build_token_database(
    rows: Iterable[dict],
    columns: Sequence[str] = TOKEN_COLUMNS,
    fungible: Sequence[str | None] | None = None,
) -> bytes:
    """Return a serialized node database with untyped token columns and optional fungible token IDs."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(f"CREATE TABLE TokensTable ({', '.join(columns)})")
        connection.executemany(
            f"INSERT INTO TokensTable VALUES ({', '.join('?' * len(columns))})",
            ([row.get(name) for name in columns] for row in rows),
        )
        if fungible is not None:
            connection.execute("CREATE TABLE FTTokenTable (token_id TEXT)")
            connection.executemany("INSERT INTO FTTokenTable VALUES (?)", zip(fungible))
        connection.commit()
        return connection.serialize()
