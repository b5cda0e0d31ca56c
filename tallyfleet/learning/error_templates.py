"""Template mining for error messages that differ only in IDs, paths and numbers.

Values with a known format are masked by regex. The rest are inferred: a word is treated as a
variable if many messages differ only in that word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.errors import (
    MESSAGE_TYPES,
    OTHER_KIND,
    classify,
    is_retryable,
)
from tallyfleet.functions.log_text import ERROR_LEVELS
from tallyfleet.functions.text import words
from tallyfleet.logs.lines import is_log_of, parse_lines
from tallyfleet.operators.joins import lookup
from tallyfleet.schemas import METADATA_ONLY_ERROR
from tallyfleet.sources.scratch import Scratch

# (placeholder, regex) pairs, applied in order.
VALUE_PATTERNS = (
    ("<path>", r"(?<![\w/])/[^\s,;'\")]++(?: [^\s,;/]++/[^\s,;'\")]++)*+"),
    ("<id>", r"\bdid:[\w:.-]*\w"),
    ("<id>", r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b"),
    ("<id>", r"\b\p{Alnum}{24,}+"),
    ("<id>", r"\b(?=\p{Alpha}*+\d)(?=\d*+\p{Alpha})\p{Alnum}{6,}+"),
    ("<n>", r"\d++(?:[.,:]\d++)*+"),
    # Collapse lists of values so that their length does not affect the template.
    ("$1, ...", r"(<\w+>)(?:, \1)++"),
)
TEMPLATE_WILDCARD = "<*>"
# A wildcard requires at least MIN_VARIANTS distinct words at a position and MIN_WORDS per message.
MIN_VARIANTS = 5
MIN_WORDS = 4


def mask_values(message: Column) -> Column:
    """Collapse whitespace and replace paths, IDs and numbers with placeholders."""
    masked = F.array_join(words(message), " ")
    for placeholder, regex in VALUE_PATTERNS:
        masked = F.regexp_replace(masked, regex, placeholder)
    return masked


def with_template(patterns: DataFrame) -> DataFrame:
    """Add the `template` of each distinct masked `pattern`.

    To avoid pairwise comparisons, each word is keyed by a hash of the rest of its pattern.
    Patterns that differ only in that word then fall into the same group and are counted.
    """
    word_hashes = F.transform("words", lambda word, index: F.xxhash64(word, index))
    pattern_hash = F.aggregate(
        word_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    context_hash = F.col("whole").bitwiseXOR(F.xxhash64("word", "index"))
    keyed = patterns.withColumns(
        {"key": F.md5("pattern"), "words": F.split("pattern", " ")}
    )
    word_contexts = (
        keyed.filter(F.size("words") >= MIN_WORDS)
        .withColumn("whole", pattern_hash)
        .select("key", "whole", F.posexplode("words").alias("index", "word"))
        .select("key", "index", context_hash.alias("rest"))
    )
    variable_contexts = (
        word_contexts.groupBy("rest", "index")
        .count()
        .filter(F.col("count") >= MIN_VARIANTS)
    )
    wildcard_positions = (
        lookup(word_contexts, variable_contexts, ["rest", "index"], "inner")
        .groupBy("key")
        .agg(F.collect_list("index").alias("positions"))
    )

    def apply_wildcard(word: Column, index: Column) -> Column:
        return F.when(
            F.array_contains("positions", index), TEMPLATE_WILDCARD
        ).otherwise(word)

    template = F.array_join(F.transform("words", apply_wildcard), " ").alias("template")
    return keyed.join(wildcard_positions, "key", "left").select(
        *patterns.columns, template
    )


def error_templates(log_lines: DataFrame, token_records: DataFrame) -> DataFrame:
    """Group logged errors and stored content errors by template, with counts and an example.

    A template is `missed_by_keywords` if it has no known error type and no retryable phrase.
    Errors are logged twice, so only the error logs are read.
    """
    message = F.col("message")
    is_logged = F.col("logged")
    log_errors = (
        parse_lines(log_lines.filter(is_log_of("errors")))
        .filter(F.col("log_level").isin(*ERROR_LEVELS))
        .select(message, F.lit(True).alias("logged"))
    )
    record_errors = token_records.filter(
        F.col("ipfs_error") != METADATA_ONLY_ERROR
    ).select("ipfs_error", F.lit(False))
    count_cols = ("occurrences", "log_errors", "record_errors", "distinct_messages")
    agg_exprs = [
        *(F.sum(name).alias(name) for name in count_cols),
        F.min("example").alias("example"),
    ]
    patterns = Scratch(log_lines.sparkSession).keep(
        log_errors.union(record_errors)
        .filter(message != "")
        .groupBy(message.alias("example"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_logged).alias("log_errors"),
            F.count_if(~is_logged).alias("record_errors"),
            F.lit(1).alias("distinct_messages"),
        )
        .groupBy(mask_values(F.col("example")).alias("pattern"))
        .agg(*agg_exprs)
    )
    template = F.col("template")
    error_type = F.col("error_type")
    return (
        with_template(patterns)
        .groupBy(template)
        .agg(*agg_exprs)
        .withColumn("error_type", classify(template, MESSAGE_TYPES))
        .withColumn(
            "missed_by_keywords", (error_type == OTHER_KIND) & ~is_retryable(template)
        )
    )
