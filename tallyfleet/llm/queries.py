"""Queries that run each corpus operator on a data directory with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.llm import neighbours, pii, tokenizer
from tallyfleet.llm.exact_dedup import mark_duplicates, normalised_text
from tallyfleet.llm.jaccard_join import near_copy_classes
from tallyfleet.llm.language_id import identify_language, train_language_model
from tallyfleet.llm.line_dedup import remove_repeated_lines
from tallyfleet.llm.packing import plan_batches
from tallyfleet.llm.substring_dedup import remove_repeated_passages
from tallyfleet.llm.url_filter import classify_urls, create_rule_table

# Crawl policy: site-level allow/block rules, plus patterns that identify gambling, adult, malware,
# advertising and account pages on other sites.
URL_RULES = (
    ("net/", "block", "site"),
    ("example.net/en/", "allow", "site"),
    ("example.com/de/", "block", "site"),
    ("org/fr/", "allow", "site"),
    ("^bets^", "block", "pattern"),
    ("^casino^", "block", "pattern"),
    ("^poker^", "block", "pattern"),
    ("^porn^", "block", "pattern"),
    ("^xxx^", "block", "pattern"),
    ("^warez^", "block", "pattern"),
    ("/download/*.exe|", "block", "pattern"),
    ("||ads.", "block", "pattern"),
    ("/banner/*/click^", "block", "pattern"),
    ("/wp-login.php", "block", "pattern"),
    ("^sessionid=", "block", "pattern"),
    ("/wiki/casino^", "allow", "pattern"),
)


def tokenise_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode losslessly."""
    model = tokenizer.load_model(model_path or tokenizer.default_model_path())
    encoded = tokenizer.round_trip(_read_table(spark, data_dir, "documents"), model)
    return encoded.select("doc_id", "n_tokens", "token_ids", "lossless")


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    cleaned = remove_repeated_lines(_read_table(spark, data_dir, "documents"))
    run_count = F.size("removed").cast("long").alias("n_runs")
    return cleaned.select("doc_id", "n_lines", "n_removed", run_count, "text")


def plan_length_bucket_batches(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Assign a bucket, batch and slot to every sequence of the tokenised documents."""
    model = tokenizer.load_model(model_path or tokenizer.default_model_path())
    return plan_batches(
        tokenizer.count_tokens(_read_table(spark, data_dir, "documents"), model)
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = _read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = _read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(vectors), query_vectors, k=10)


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching site rule or pattern."""
    classified = classify_urls(
        _read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    digest = F.sha2(normalised_text(), 256)
    marked = mark_duplicates(
        _read_table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.8."""
    return near_copy_classes(_read_table(spark, data_dir, "documents"))


def detect_document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the validated base spans."""
    docs = _read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(docs, pii.learn_span_model(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text digest."""
    remaining_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
