import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyfleet.llm.exact_dedup import drop_exact_duplicates, mark_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower, documents


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    for ids in groups.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


def marks(docs_df, **options):
    marked_df = mark_duplicates(docs_df, **options).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    return Counter(map(tuple, marked_df.collect()))


@pytest.mark.parametrize("block_bytes", [1, 3])
def test_matches_brute_force_with_low_cardinality_blocks(spark, block_bytes, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(block_bytes)
    rows = [
        (n, "".join(rng.choices("aAbéÉ", [8, 8, 1, 1, 1], k=n % 9))) for n in range(600)
    ]
    assert marks(documents(spark, rows), block_bytes=block_bytes) == Counter(
        brute_force_exact_dedup(rows)
    )


def test_handles_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + [
        (None, "ONE"),
        (None, "alone"),
        (1, "two texts"),
        (1, "under one id"),
    ]
    rows += [(2, "x" * 1024), (3, "X" * 1024), (4, "x" * 1025), (5, "x" * 2048)]
    assert marks(documents(spark, rows)) == Counter(brute_force_exact_dedup(rows))


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    rows = [
        (1, "Same"),
        (2, "sAME"),
        (2, "sAME"),
        (3, None),
        (4, ""),
        (5, "Ab"),
        (5, "aB"),
    ]
    docs_df = documents(spark, rows + [(None, "no id")])
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert deduped_df.exceptAll(docs_df).isEmpty()
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, 4, 5, None]
    )


def test_other_columns_pass_through(spark):
    marked_df = mark_duplicates(documents(spark, [(1, "a")]))
    assert marked_df.select("name", "doc", F.col("`odd.name`")).first() == ("mine",) * 3


def test_empty_table(spark):
    assert not marks(documents(spark, []))
