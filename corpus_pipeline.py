"""Five-stage pipeline that turns raw documents into training batches.

Each stage consumes the output of the previous one, and all but the last return the columns of
`documents`. Extra columns pass through those stages, texts are never truncated, and empty
input produces empty output.
"""

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.llm import pii, tokenizer
from tallyfleet.llm.exact_dedup import drop_exact_duplicates
from tallyfleet.llm.jaccard_join import drop_near_copies
from tallyfleet.llm.language_id import (
    filter_by_language_confidence,
    train_language_model,
)
from tallyfleet.llm.packing import plan_batches
from tallyfleet.session import build_session
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.storage import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no language in the labelled rows.

    A null `lang` is filled with the prediction. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Rows with no words or a null id never match another row and are always kept.
    """
    return drop_near_copies(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    redacted_df = pii.redact(docs, pii.learn_span_model(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and assign each sequence a bucket, batch and slot.

    A null or empty text produces one row with no batch. Duplicate rows get separate slots.
    """
    model = tokenizer.load_model(tokenizer.default_model_path())
    return plan_batches(tokenizer.count_tokens(docs, model))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("pii", redact_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result as Parquet.

    With `out_dir`, each stage writes a subdirectory named after it, and a rerun skips completed
    stages. Otherwise only the final batches are retained, until the session ends.
    """
    if out_dir:
        return _run_stages(spark, sf_dir, Folder(spark, out_dir))
    with Scratch(spark) as checkpoint_dir:
        return Scratch(spark).keep(_run_stages(spark, sf_dir, checkpoint_dir))


def _run_stages(spark: SparkSession, sf_dir: str, results: Folder) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        if not results.has(name):
            staging_name = f"{name}-unfinished-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(results.child(staging_name))
            results.rename_if_free(staging_name, name)
        docs = spark.read.parquet(results.child(name))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="the folder for each stage's result")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.out_dir)
