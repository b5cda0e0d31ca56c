import math
from collections import Counter, defaultdict
from itertools import product
from random import Random
from statistics import mean
from string import ascii_lowercase

import pytest
import regex
from pyspark.sql import functions as F

from tallyfleet.llm.language_id import (
    identify_language,
    filter_by_language_confidence,
    train_language_model,
)
from tallyfleet.llm.queries import predict_languages
from tests.llm.corpora import EDGE_CASE_ROWS, documents

TRAINING_SAMPLES = [
    (
        "en",
        "The weather is nothing without the things that they thought through, the end.",
    ),
    (
        "de",
        "Die Schwierigkeit der Rechnung ist nicht schlecht, und die Zeitung auch nicht.",
    ),
    ("fr", "Les châteaux et les bateaux étaient déjà très beaux, l'été, heureusement."),
    (None, "unlabelled words teach nothing"),
    ("en", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(TRAINING_SAMPLES, "lang string, text string")
    )


def extract_features(word, order):
    padded = f" {word} "
    ngrams = [padded[i : i + order] for i in range(len(padded) - order + 1)]
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def extract_words(text):
    return regex.findall(r"\p{L}+", (text or "").lower())


def brute_force_language_id(text):
    counts = defaultdict(Counter)
    for lang, sample in TRAINING_SAMPLES[:3]:
        for order in range(5):
            counts[lang, order].update(
                f for w in extract_words(sample) for f in extract_features(w, order)
            )
    costs = {
        (*key, f): math.log(c.total() / n)
        for key, c in counts.items()
        for f, n in c.items()
    }
    penalty = max(costs.values()) + math.log(2)
    langs = ["de", "en", "fr"]
    total_costs = dict.fromkeys(langs, 0)
    num_scored = 0
    for word in extract_words(text):
        for order in (0, 4, 3, 2, 1):
            known_features = [
                f
                for f in extract_features(word, order)
                if any((x, order, f) in costs for x in langs)
            ]
            if known_features:
                num_scored += 1
                for lang in langs:
                    total_costs[lang] += mean(
                        costs.get((lang, order, f), penalty) for f in known_features
                    )
                break
    best_lang = min(langs, key=total_costs.get)
    probability = 1 / sum(
        math.exp(total_costs[best_lang] - cost) for cost in total_costs.values()
    )
    return best_lang, probability * num_scored / len(extract_words(text))


def test_scores_match_brute_force_at_each_backoff_level(spark, model):
    texts = [
        "THE",
        "Heizung!",
        "gâteaux",
        "thinking 42 nicht",
        "é",
        "xqk",
        "漢字",
        "漢字 der l'eau",
    ]
    predictions = identify_language(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    for row in predictions:
        lang, score = brute_force_language_id(row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score))
    assert [row.lang_pred for row in sorted(predictions)][:3] == ["en", "de", "fr"]


def test_accuracy_on_held_out_documents(spark, snapshot):
    labels_df = spark.read.parquet(f"{snapshot}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        predict_languages(spark, snapshot)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(predictions) > 200
    assert mean(row.lang == row.lang_pred for row in predictions) > 0.99


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    fold = F.crc32(F.col("id").cast("string")) % 4
    docs_df = spark.range(40).select(
        F.col("id").alias("doc_id"),
        F.when(fold == 2, "secret words").otherwise("open words").alias("text"),
        F.when(fold == 2, "hidden").otherwise("open").alias("lang"),
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = predict_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in predictions} == {"open"}


def test_handles_edge_case_rows(spark, model):
    rows = EDGE_CASE_ROWS + [(None, "the"), (1, "12 + 3 \u0301"), (2, "a" * 200_000)]
    predictions = identify_language(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        9001,
        9002,
        9003,
    }
    assert all(0 <= row.score <= 1 and row.name == "mine" for row in predictions)


def test_filter_keeps_known_languages_and_all_columns(spark, model):
    docs_df = documents(
        spark, [(1, "die Zeitung"), (2, "漢字 漢字"), (3, "1234"), (4, None)]
    )
    [result] = filter_by_language_confidence(docs_df, model).collect()
    assert result.asDict() == docs_df.filter("doc_id = 1").first().asDict() | {
        "lang": "de"
    }


def test_filter_drops_only_gibberish_and_unknown_languages(spark, snapshot):
    clean_df = spark.read.parquet(f"{snapshot}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    rng = Random(0)
    # The gibberish and the Polish sentence are synthetic test data.
    noise = [
        " ".join("".join(rng.choices(ascii_lowercase, k=7)) for _ in range(80))
        for _ in "ab"
    ]
    polish = "Wszyscy przyjaciele przyszli wczoraj wieczorem, gdyby tylko przyjechali szybciej. "
    rows = [(-1, noise[0], None), (-2, noise[1], "en"), (-3, polish * 8, None)]
    docs_df = clean_df.union(spark.createDataFrame(rows, clean_df.schema))
    filtered_df = filter_by_language_confidence(
        docs_df, train_language_model(docs_df)
    ).select("doc_id")
    assert sorted(filtered_df.collect()) == sorted(clean_df.select("doc_id").collect())


def test_trains_on_long_text_without_whitespace(spark):
    samples = [("zh", "漢字𠀀文" * 100_000), ("en", "some words")]
    model_df = train_language_model(
        spark.createDataFrame(samples, "lang string, text string")
    )
    prediction = identify_language(documents(spark, [(1, "𠀀文漢")]), model_df).first()
    assert prediction.lang_pred == "zh" and prediction.score > 0.99


def test_model_respects_max_features(spark, snapshot):
    docs_df = spark.read.parquet(f"{snapshot}/documents.parquet")
    assert 1000 < train_language_model(docs_df, max_features=2000).count() <= 2000


def test_model_retains_rare_words_with_many_languages(spark):
    rare_words = {"".join(letters) for letters in product("abcdefghijk", repeat=3)}
    samples = [
        ("big", " ".join(rare_words)),
        *((f"small{n}", "word") for n in range(99)),
    ]
    model_df = train_language_model(
        spark.createDataFrame(samples, "lang string, text string")
    )
    assert {
        row.feature for row in model_df.filter("lang = 'big' and order = 0").collect()
    } == rare_words


def test_join_fallback_matches_in_memory_scoring(spark, model):
    texts = [
        "THE",
        "Heizung! the Heizung",
        "thinking 42 nicht",
        "é",
        "xqk",
        "漢字 der l'eau",
    ]
    docs_df = documents(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS, (None, "a" * 200_000)]
    )
    in_memory, words_joined, all_joined = (
        sorted(
            identify_language(docs_df, model, size_limit).collect(),
            key=lambda row: str(row.doc_id),
        )
        for size_limit in (10_000, model.filter("order > 0").count(), 5)
    )
    for joined in (words_joined, all_joined):
        assert [row.asDict() for row in joined] == [
            pytest.approx(row.asDict()) for row in in_memory
        ]


def test_handles_unlabelled_and_empty_input(spark, model):
    docs_df = documents(spark, [(1, "words"), (2, "123")])
    empty_model_df = train_language_model(docs_df)
    assert {
        row.lang_pred for row in identify_language(docs_df, empty_model_df).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in filter_by_language_confidence(docs_df, empty_model_df).collect()
    ] == [1]
    assert not identify_language(documents(spark, []), model).collect()
