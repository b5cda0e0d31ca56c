import math
import os
import random
from collections import Counter

import pytest

from tallyfleet.llm.line_dedup import intervals, remove_repeated_lines
from tallyfleet.llm.line_dedup.suffix_array import build_suffix_array
from tallyfleet.sources.scratch import Scratch
from tests.llm.corpora import EDGE_CASE_ROWS, documents, apply_random_edits, words


def brute_force_line_dedup(rows, min_lines, min_chars):
    seen_suffixes, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        for start in range(len(lines)):
            longest_match = max(
                (os.path.commonprefix([lines[start:], s]) for s in seen_suffixes),
                key=len,
                default=[],
            )
            if (
                len(longest_match) >= min_lines
                and len("".join(longest_match)) >= min_chars
            ):
                removed_indices.update(range(start, start + len(longest_match)))
            seen_suffixes.append(lines[start:])
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = doc_id, deduped_text, len(lines), len(removed_indices)
    return Counter(results[row] for row in rows)


def assert_matches_brute_force(spark, rows, min_lines=1, min_chars=20):
    deduped_df = remove_repeated_lines(documents(spark, rows), min_lines, min_chars)
    results = deduped_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    assert Counter(map(tuple, results)) == brute_force_line_dedup(
        rows, min_lines, min_chars
    )


def generate_near_duplicates(seed, count, length):
    rng = random.Random(seed)
    texts = [words(rng, length, vocabulary=3), ["w0"] * (length // 2)]
    for _ in range(count):
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts), rng.randrange(4), rng.choice([3, 1000])
            )
        )
    return list(zip(rng.sample(range(100), len(texts)), texts))


def test_suffix_array_is_sorted_with_correct_lcp_values(spark):
    texts = {
        doc_id: [int(line[1:]) for line in lines]
        for doc_id, lines in generate_near_duplicates(0, 12, 100)
    }
    line_rows = [
        (doc_id, 0, line_no, rank)
        for doc_id, ranks in texts.items()
        for line_no, rank in enumerate(ranks)
    ]
    lines_df = spark.createDataFrame(
        line_rows, "doc long, variant long, line_no int, name long"
    )
    with Scratch(spark) as scratch:
        results = build_suffix_array(lines_df, scratch).orderBy("position").collect()
    suffixes = [texts[row.doc][row.line_no :] for row in results]
    assert suffixes == sorted(
        texts[doc_id][line_no:] for doc_id, _, line_no, _ in line_rows
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert [row.lcp for row in results] == expected_lcp


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 15), (12, 0)])
def test_intervals_that_span_many_blocks(spark, monkeypatch, min_lines, min_chars):
    monkeypatch.setattr(intervals, "BLOCK_ROWS", 7)
    monkeypatch.setattr(intervals, "BLOCKS_PER_MERGE", 5)
    rows = [
        (doc_id, "\n".join(lines))
        for doc_id, lines in generate_near_duplicates(min_lines, 25, 30)
    ]
    assert_matches_brute_force(spark, rows, min_lines, min_chars)


def test_removes_short_footer_and_preserves_blank_lines(spark):
    bodies = [f"title {n}\n\nbody {n}\n \t\r\nend {n}" for n in range(30)]
    texts = [f"{body}\nRead more" for body in bodies] + ["x\nonce\nx"]
    deduped_df = remove_repeated_lines(
        documents(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == [
        texts[0],
        *bodies[1:],
        "x\nonce",
    ]


def test_min_chars_removes_short_line_only_within_longer_match(spark):
    footer = "Subscribe to our newsletter\nBye"
    rows = [(1, f"one\n{footer}"), (2, f"two\n{footer}\nend"), (3, "three\nBye")]
    results = (
        remove_repeated_lines(documents(spark, rows), min_chars=20)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in results] == [f"one\n{footer}", "two\nend", "three\nBye"]
    assert [list(map(tuple, row.removed)) for row in results] == [[], [(1, 2)], []]
    assert results[0].name == "mine"


def test_handles_edge_case_rows(spark):
    line = "a line that is long enough"
    assert_matches_brute_force(
        spark, EDGE_CASE_ROWS + [(None, line), (1, f"\n\n{line}\r\n{line}\n{line}\n")]
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing\nrepeats")]])
def test_tables_without_duplicate_lines(spark, rows):
    assert_matches_brute_force(spark, rows)
