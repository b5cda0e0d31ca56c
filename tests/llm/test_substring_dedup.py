import math
import random
from collections import Counter

import pytest

from tallyfleet.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    split_words,
    words,
)


def brute_force_substring_dedup(rows, window):
    def get_sliding_windows(text):
        tokens = split_words(text)
        return [
            " ".join(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for passage in get_sliding_windows(text) if doc_id is not None else ():
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, text in rows:
        sort_key = math.inf if doc_id is None else doc_id
        duplicate_starts = [
            i
            for i, passage in enumerate(get_sliding_windows(text))
            if min_doc_ids.get(passage, sort_key) < sort_key
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        retained_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ]
        yield doc_id, len(retained_words) + len(removed_indices), len(
            removed_indices
        ), " ".join(retained_words)


def assert_matches_brute_force(spark, rows, window):
    results = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in results
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, window))
    assert all(
        sum(span.n_words for span in row.removed) == row.n_removed for row in results
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_removes_50_word_but_not_49_word_duplicates_at_every_alignment(spark):
    rng, rows = random.Random(0), []
    for shift in range(62):
        for prefix_length in range(0, 31, 3):
            passage = words(rng, 49 + shift % 2)
            rows.append((len(rows), " ".join(words(rng, prefix_length) + passage)))
            rows.append(
                (len(rows), " ".join(words(rng, shift // 2) + passage + words(rng, 2)))
            )
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("window", [1, 5, 12, 50, 120])
def test_matches_brute_force_on_chained_near_duplicates(spark, window):
    rng = random.Random(window)
    texts = [words(rng, 400, vocabulary=3)]
    for _ in range(80):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.randrange(8), vocabulary=3)
        )
    ids = rng.sample(range(-40, 41), len(texts))
    assert_matches_brute_force(
        spark, [(doc_id, " ".join(text)) for doc_id, text in zip(ids, texts)], window
    )


def test_handles_edge_case_rows(spark):
    repeated_text = "echo " * 200
    assert_matches_brute_force(
        spark,
        EDGE_CASE_ROWS
        + [
            (1, repeated_text),
            (1, repeated_text),
            (None, repeated_text),
            (2, repeated_text),
        ],
        50,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\ta\n b c\n\ny  A b c a b c ")]
    result = (
        remove_repeated_passages(documents(spark, rows), 3).filter("doc_id = 2").first()
    )
    assert result.text == " x\ty  A b c "
    assert list(map(tuple, result.removed)) == [(1, 3), (8, 3)]


def test_empty_table(spark):
    assert not remove_repeated_passages(documents(spark, [])).collect()
