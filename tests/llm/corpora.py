"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

import random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "doc variant name level rank block shard place position salt _salt bucket segment rule score"
    " spans removed keep_id kept group_size component_id class family n_tokens lang_pred row token"
).split()
LONG_TEXT = " ".join(f"w{i % 9973}" for i in range(60_000))
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "Écho ÉCHO\u00a0écho 漢字 🙂\x00"),
    (9005, LONG_TEXT),
    (9006, LONG_TEXT + " end"),
    (9007, "a repeated row of a few more words"),
    (9007, "a repeated row of a few more words"),
    (-5, "one"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with null metadata and clashing columns."""
    table = pa.table(
        [[row[col_idx] for row in rows] for col_idx in (0, 1)], DOCUMENT_SCHEMA
    )
    metadata_types = {"lang": "string", "source": "string", "n_chars": "long"}
    null_cols = {
        name: F.lit(None).cast(dtype) for name, dtype in metadata_types.items()
    }
    return with_clashing_columns(
        spark.createDataFrame(table).repartition(3).withColumns(null_cols)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_NAMES, "odd.name"]}
    )


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy of the tokens with random substitutions, insertions and deletions."""
    edited = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2), vocabulary)
    return edited


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
