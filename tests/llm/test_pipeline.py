from collections import Counter
from unittest.mock import Mock

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tallyfleet.llm.tokenizer import default_model_path
from tallyfleet.sources.scratch import Scratch
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def test_each_stage_transforms_previous_stage_output(spark, snapshot, tmp_path):
    english_df = spark.read.parquet(f"{snapshot}/documents.parquet").filter(
        "lang = 'en'"
    )
    plain_text_rows = (
        english_df.filter(F.col("text").rlike(r"\A[A-Za-z,. \n]{3000,}\z"))
        .orderBy("doc_id")
        .head(3)
    )
    first, second, third = (
        " ".join(reversed(row.text.split())) for row in plain_text_rows
    )
    # The email address is synthetic test data.
    injected_texts = [
        first,
        first.upper(),
        second,
        f"{second} the end",
        f"{third} jo@example.com",
        "12",
    ]
    injected_df = documents(spark, list(enumerate(injected_texts, 10**6))).select(
        *english_df.columns
    )
    english_df.union(injected_df).write.parquet(str(tmp_path / "documents.parquet"))

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    retained_ids = {}
    with Scratch(spark) as scratch:
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs_df = scratch.keep(stage(spark, docs_df, str(tmp_path)))
            assert docs_df.dtypes == english_df.dtypes
            cleaned_rows = docs_df.collect()
            retained_ids[name] = sorted(
                row.doc_id - 10**6 for row in cleaned_rows if row.doc_id >= 10**6
            )
    assert retained_ids == {
        "language_id": [0, 1, 2, 3, 4],
        "exact_dedup": [1, 2, 3, 4],
        "near_dedup": [1, 2, 4],
        "pii": [1, 2, 4],
    }
    assert {row.text for row in cleaned_rows} >= {
        first.upper(),
        second,
        f"{third} [EMAIL]",
    }
    assert all(
        row.n_chars == len(row.text) and row.lang == "en" for row in cleaned_rows
    )

    reference_tokenizer = sentencepiece.SentencePieceProcessor(default_model_path())
    token_counts = Counter()
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        token_counts[row.doc_id] += row.n_tokens
    assert token_counts == {
        row.doc_id: len(reference_tokenizer.encode(row.text)) for row in cleaned_rows
    }


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("language_id", 7),
        ("exact_dedup", 8),
        ("near_dedup", 8),
        ("pii", 10),
        ("packing", 10),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, rows_left):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (None, "no id")])
    docs_df = docs_df.withColumn("lang", F.when(F.col("doc_id") > 0, "en"))
    result_df = stage(spark, docs_df, "")
    if name == "packing":
        result_df = result_df.filter("segment = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert len(result_df.collect()) == rows_left
    assert not stage(spark, documents(spark, []), "").collect()


def test_rerun_resumes_after_last_completed_stage(
    spark, snapshot, tmp_path, monkeypatch
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", F.raise_error("made-up crash").cast("string"))

    first_stage = Mock(
        side_effect=lambda spark, docs_df, sf_dir: docs_df.filter("doc_id < 3")
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", failing_stage)]
    )
    with pytest.raises(Exception, match="made-up crash"):
        corpus_pipeline.run(spark, snapshot, str(tmp_path))
    corpus_pipeline.STAGES[1] = ("second", lambda spark, docs_df, sf_dir: docs_df)
    assert corpus_pipeline.run(spark, snapshot, str(tmp_path)).count() == 3
    assert first_stage.call_count == 1
