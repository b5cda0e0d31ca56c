"""Test column expressions on hand-picked inputs, many of them intentionally malformed."""

import json
import sys
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import functions as F

from tallyfleet.functions import content, errors, log_text, numbers, paths, text, times
from tallyfleet.functions.error_summary import last_error_types
from tests.helpers import index_by_key


def assert_function_results(spark, column_fn, cases: dict) -> None:
    input_df = spark.createDataFrame(pa.table({"value": list(cases)}))
    result_df = input_df.withColumn("result", column_fn(F.col("value")))
    assert index_by_key(result_df, "value", "result") == cases


def make_utc_datetime(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def test_whitespace_matches_unicode_definition():
    # Unlike Unicode, str.isspace() also treats the four information separators as whitespace.
    whitespace = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_clean_text(spark):
    cases = {"plain": "plain", "\t a b\r\n": "a b", "é\xa0": "é", "\u200bà": "\u200bà"}
    assert_function_results(
        spark, text.clean_text, cases | dict.fromkeys([None, "", text.WHITE_SPACE])
    )


def test_node_timestamp_parsing(spark):
    valid_cases = {
        "2023-01-01 12:00:00": make_utc_datetime(2023, 1, 1, 12),
        "2024-1-2T3:4:5.5Z": make_utc_datetime(2024, 1, 2, 3, 4, 5, 500_000),
        "2024-02-29 23:59:59.000001+00:00": make_utc_datetime(
            2024, 2, 29, 23, 59, 59, 1
        ),
        "1672574400": make_utc_datetime(2023, 1, 1, 12),
        "1741739151.000007": make_utc_datetime(2025, 3, 12, 0, 25, 51, 7),
    }
    invalid_inputs = [
        "c not found",
        "",
        None,
        "2024-01-01",
        "2023-02-29 00:00:00",
        "1e9",
        "-1",
    ]
    invalid_inputs += [
        "2024-01-01 10:00:00+01:00",
        " 2024-01-01 10:00:00",
        "2024-01-01 10:00:00\n",
    ]
    assert_function_results(
        spark, times.node_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_hour_labels_use_utc(spark):
    cases = {
        make_utc_datetime(2025, 3, 9, 2, 30): "2025-03-09 02:00",
        make_utc_datetime(2025, 1, 1, 0, 0): "2025-01-01 00:00",
        make_utc_datetime(1969, 12, 31, 23, 59, 59, 5): "1969-12-31 23:00",
    }
    assert_function_results(spark, times.hour_label, cases)


def test_percent_rounds_half_away_from_zero(spark):
    cases = {201: 1.01, -201: -1.01, 200: 1.0, None: None}
    assert_function_results(
        spark,
        lambda numerator: numbers.rounded_percent(numerator, F.lit(20_000)),
        cases,
    )


def test_integer_divide_truncates_and_returns_null_for_zero_divisor(spark):
    assert_function_results(
        spark,
        lambda divisor: numbers.integer_divide(F.lit(7), divisor),
        {2: 3, -2: -3, 0: None},
    )


def test_path_parsing(spark):
    assert_function_results(
        spark,
        paths.node_name,
        {"/mnt/disk/node032/Ledger/ledger.db": "node032", "a/b": None},
    )
    assert_function_results(spark, paths.parent_folder, {"/a/é/c": "/a/é", "/a": ""})


def test_strict_and_lenient_content_parsing(spark):
    def make_fields(*values):
        return dict(zip(content.CONTENT_FIELDS, values))

    strict_cases = {
        " A\t+07\u2003me\n": make_fields("A", 7, "me"),
        "A 1_0 me": make_fields("A", None, "me"),
    }
    assert_function_results(
        spark,
        content.parse_content,
        strict_cases | dict.fromkeys(["A 1", "A 1 me too", "", None]),
    )
    lenient_cases = {
        "A  1": make_fields("A", None, "1"),
        "A 1 me too": make_fields("A", 1, "me"),
    }
    assert_function_results(
        spark, content.split_content, lenient_cases | {"": make_fields("", None, "")}
    )


def test_errors_are_classified_by_precedence_not_keyword_position(spark):
    ambiguous_message = "SQL access: Connection TIMEOUT"
    causes = {
        ambiguous_message: "timeout",
        "sql access": "database",
        "?": "other",
        None: "other",
    }
    assert_function_results(
        spark, lambda line: errors.classify(line, errors.LINE_CAUSES), causes
    )
    types = {ambiguous_message: "timeout", "sql access": "permission"}
    assert_function_results(
        spark, lambda line: errors.classify(line, errors.MESSAGE_TYPES), types
    )
    assert_function_results(
        spark,
        errors.is_retryable,
        {"Server is BUSY now": True, "server  is busy": False},
    )
    assert_function_results(
        spark,
        errors.is_lock_error,
        {"a/repo.lock": True, "repo-lock": False, None: False},
    )


def test_log_message_extraction(spark):
    assert_function_results(
        spark,
        log_text.message,
        {"x [1] -  a] - b\t": "a] - b", "x [1] - ": "", "x [1] -": None},
    )


def test_length_counts_characters_not_bytes(spark):
    cases = {
        "abc": False,
        "abcd": True,
        "🙂🙂🙂": False,
        "🙂🙂🙂a": True,
        "éééé": True,
        None: None,
    }
    assert_function_results(spark, lambda value: text.is_longer(value, 3), cases)


def test_error_summary_requires_valid_json_array_of_objects(spark):
    cases = {
        json.dumps([{"type": "old"}, *[{"type": "new"}] * 10]): ["new"] * 10,
        '[{"type": 5}, {"context": {"type": "a"}}]': ["unknown"] * 2,
    }
    invalid_inputs = [
        '{"type": "a"}',
        '[{"type": "a"}',
        '[{"type": "a"}]]',
        "[null]",
        "[1]",
        "",
    ]
    invalid_inputs += [
        '[{"type":"a"}],"x":1',
        '[{"type":"a"}],"entries":[{}]',
        '[{}],"seal":"x"} tail',
    ]
    invalid_inputs += ['[{"type": "a", "rate": NaN}]', '[{"type": Infinity}]']
    assert_function_results(
        spark, last_error_types, cases | dict.fromkeys(invalid_inputs)
    )
