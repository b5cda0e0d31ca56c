"""Encode texts as sequences of line ids and remove runs that duplicate earlier text."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.line_dedup.intervals import longest_earlier_repeats
from tallyfleet.llm.line_dedup.suffix_array import (
    DOCUMENT_KEY,
    LINE_KEY,
    build_suffix_array,
)
from tallyfleet.llm.support.groups import with_key_ranks
from tallyfleet.llm.support.rows import (
    join_results,
    alias_columns,
    row_key,
    text_or_empty,
)
from tallyfleet.llm.support.slices import with_arrow_columns
from tallyfleet.sources.scratch import Scratch

MIN_LINES = 1
# Exempt only all-blank runs, which separate paragraphs and duplicate no content.
MIN_CHARS = 1
RESULT_SCHEMA = (
    "text string, n_lines long, n_removed long,"
    " removed array<struct<first_line: long, n_lines: long>>"
)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove from `text` every maximal run of lines that also starts at an earlier position.

    Positions are ordered by document id, then line number, so the first occurrence of every line
    is kept. A run is removed only if it has at least `min_lines` lines and `min_chars` characters
    in non-blank lines, so by default every duplicate non-blank line is removed, however short.
    Lines are split on line feeds and compared without normalization, by 128-bit fingerprints. Adds
    `n_lines`, `n_removed` and the `removed` runs, which use 0-based line numbers and may overlap.

    Null text is treated as a single empty line. Texts are never truncated. Duplicate rows count
    as one document and get the same result; different texts with the same id are ordered by hash,
    and null ids sort last. Empty input returns no rows, and other columns pass through.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines = with_key_ranks(
            scratch.keep(_fingerprint_lines(docs)), ["high", "low"], LINE_KEY
        )
        duplicate_lines, metrics = scratch.keep_and_measure(
            lines.filter(F.col("holders") > 1).drop("holders"), rows=F.count("*")
        )
        suffixes = build_suffix_array(duplicate_lines, scratch)
        repeats = longest_earlier_repeats(suffixes, metrics["rows"], scratch)
        runs = Scratch(docs.sparkSession).keep(
            repeats.filter(F.col("repeat") >= max(min_lines, 1))
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.sort_array(F.collect_list(F.array("line_no", "repeat"))).alias(
                    "removed"
                )
            )
        )

    def remove_runs(rows: pa.StructArray) -> list:
        texts, repeats = (column.to_pylist() for column in rows.flatten())
        return list(
            zip(*(_remove_line_runs(*row, min_chars) for row in zip(texts, repeats)))
        )

    text_and_runs = F.struct(text_or_empty().alias("text"), "removed")
    return with_arrow_columns(
        join_results(docs, runs, row_key()), text_and_runs, remove_runs, RESULT_SCHEMA
    )


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select(
        *alias_columns(row_key()), F.split(text_or_empty(), "\n").alias("lines")
    )
    return keyed.select(
        *DOCUMENT_KEY, F.posexplode("lines").alias("line_no", "line")
    ).select(
        *LINE_KEY,
        F.xxhash64("line").alias("high"),
        F.xxhash64(F.lit(1), "line").alias("low")
    )


def _remove_line_runs(
    text: str, repeats: list[list[int]] | None, min_chars: int
) -> tuple:
    lines = text.split("\n")
    cumulative_chars = [
        0,
        *accumulate(0 if line.isspace() else len(line) for line in lines),
    ]
    output_lines, removed_runs, cursor = [], [], 0
    for start, length in repeats or ():
        end = start + length
        if (
            end > cursor
            and cumulative_chars[end] - cumulative_chars[start] >= min_chars
        ):
            output_lines += lines[cursor:start]
            removed_runs.append((start, length))
            cursor = end
    output_lines += lines[cursor:]
    return (
        "\n".join(output_lines),
        len(lines),
        len(lines) - len(output_lines),
        removed_runs,
    )
