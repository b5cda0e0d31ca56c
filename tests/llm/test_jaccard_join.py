import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from tallyfleet.llm.jaccard_join import drop_near_copies, forest, near_copy_classes
from tallyfleet.llm.jaccard_join.signature_tree import SignatureTree
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    apply_random_edits,
    split_words,
    words,
)


def brute_force_jaccard_clusters(rows, width, percent):
    def get_shingles(text):
        tokens = split_words(ascii_lower(text))
        return {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if None not in (id_a, id_b) and a and 100 * len(a & b) >= percent * len(a | b):
            merged = clusters[id_a] | clusters[id_b]
            clusters |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, len(shingles), min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def assert_matches_brute_force(spark, rows, width=5, percent=80, **options):
    result_df = near_copy_classes(documents(spark, rows), width, percent, **options)
    assert Counter(map(tuple, result_df.collect())) == brute_force_jaccard_clusters(
        rows, width, percent
    )


def generate_near_duplicates(seed, count):
    """Generate chains of near-duplicates around the similarity threshold, many sharing a footer."""
    rng = random.Random(seed)
    footer = words(rng, 60)
    texts = [words(rng, rng.randrange(20, 150)) + footer * (n % 2) for n in range(8)]
    for _ in range(count):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(7)))
    return [
        (doc_id, " ".join(text))
        for doc_id, text in zip(rng.sample(range(5000), len(texts)), texts)
    ]


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 50), (3, 100)])
def test_clusters_transitive_duplicates_near_threshold(spark, width, percent):
    assert_matches_brute_force(
        spark, generate_near_duplicates(width, 250), width, percent
    )


def test_finds_matches_across_partitions_of_a_candidate_group(spark):
    rng = random.Random(3)
    rows = [
        (n, " ".join(words(rng, rng.randrange(6, 14), vocabulary=18)))
        for n in range(150)
    ]
    assert len(
        {label for _, _, label in brute_force_jaccard_clusters(rows, 1, 70)}
    ) in range(20, 140)
    assert_matches_brute_force(spark, rows, 1, 70, part_shingles=1024)


def generate_overlapping_texts(rng, count):
    """Generate texts of three passages each, using every passage three times across the corpus."""
    passages = [words(rng, 30) for _ in range(count)]
    return [
        sum(triple, [])
        for triple in zip(*(rng.sample(passages, count) for _ in range(3)))
    ]


def test_texts_linked_only_by_shared_passages_skip_partition_pairing(
    spark, monkeypatch
):
    rng = random.Random(4)
    texts = generate_overlapping_texts(rng, 400)
    texts += [apply_random_edits(rng, text, rng.randrange(4)) for text in texts[::8]]
    monkeypatch.delattr(forest, "part_pairs")
    assert_matches_brute_force(
        spark, list(enumerate(map(" ".join, texts))), part_shingles=4096
    )


def test_finds_matches_in_large_subgroups_of_a_sparse_candidate_group(
    spark, monkeypatch
):
    rng = random.Random(5)
    texts = generate_overlapping_texts(rng, 300)
    texts += [
        text + words(rng, rng.randrange(18)) for text in texts[:3] for _ in range(25)
    ]
    rng.shuffle(texts)
    spies = {
        name: Mock(wraps=getattr(forest, name))
        for name in ("_in_circles", "part_pairs")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(forest, name, spy)
    assert_matches_brute_force(
        spark, list(enumerate(map(" ".join, texts))), part_shingles=1024
    )
    assert all(spy.called for spy in spies.values())


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f g h"), (2, "A B C D E F G H I"), (3, "b c d e f g h i j")]
    results = near_copy_classes(documents(spark, rows)).collect()
    assert sorted(map(tuple, results)) == [(1, 4, 1), (2, 5, 1), (3, 5, 3)]


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (1, "ONE"),
        (2, "one one"),
        (3, "É"),
        (4, "é"),
        (None, "one"),
        (5, "x"),
        (5, "one one"),
    ]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS + extra_rows)


def test_dedup_keeps_one_unchanged_row_per_cluster(spark):
    rows = [(2, "a b"), (1, "A  b"), (1, "A  b"), (3, None), (4, None), (None, "a b")]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 3, 4, None]
    )


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_signature_tree_compares_each_duplicate_once_and_skips_unrelated_sets():
    rng = np.random.default_rng(0)

    def generate_hashes(count):
        return rng.integers(0, 2**63, count, np.uint64)

    shared_hashes = generate_hashes(200)
    shingle_sets = [
        np.sort(np.append(shared_hashes, generate_hashes(5))) for _ in range(500)
    ]
    shingle_sets += [np.sort(generate_hashes(205)) for _ in range(200)]
    tree = SignatureTree(shingle_sets, [205] * 700, range(700), 80)
    assert [tree.class_of(label) for label in range(700)] == [0] * 500 + list(
        range(500, 700)
    )
    assert tree.comparisons == 499
