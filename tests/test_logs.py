from itertools import accumulate
from random import Random

import pytest

from tallyfleet.logs import lines as lines_module
from tallyfleet.logs.errors import error_timeline
from tallyfleet.logs.search import search_with_context
from tallyfleet.logs.summary import build_machine_reports, recommendations
from tallyfleet.schemas import LOG_LINES
from tallyfleet.sources.log_files import read_log_files
from tallyfleet.sources.tables import read_table
from tests.helpers import (
    NOW,
    assert_same_rows,
    index_by_key,
    create_dataframe,
    rows_of,
    run_named_query,
)


def make_log_rows(log_kind: str, lines: list[str], machine: str = "ip") -> list[dict]:
    file_metadata = {
        "log_path": f"/{machine}/sync_{log_kind}_20250331.log",
        "source_ip": machine,
    }
    return [
        file_metadata | {"line_no": i, "line_text": text}
        for i, text in enumerate(lines, start=1)
    ]


def format_log_entry(
    level: str, message: str, timestamp: str = "2025-03-31 09:00:00"
) -> str:
    return f"{timestamp} - {level} - SQL:INSERT [ab12] - {message}"


@pytest.fixture
def blocks_of_four_lines(monkeypatch):
    monkeypatch.setattr(lines_module, "LINE_BLOCK_BITS", 2)


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    expected = []
    for machine, line_ending in [("a+b é%20", "\n"), ("c", "\r\n")]:
        path = tmp_path / machine / "sync_main_20250331.log"
        path.parent.mkdir()
        lines = [f"line {i} ✓" if i % 7 else "" for i in range(500)]
        path.write_bytes(line_ending.join(lines).encode())
        path.with_suffix(".log.1").write_text("rotated")
        file_metadata = {"log_path": str(path), "source_ip": str(path.parent)}
        expected += [row | file_metadata for row in make_log_rows("main", lines)]
    assert_same_rows(read_log_files(spark, str(tmp_path)), expected)


def test_stack_traces_span_blocks_and_end_at_next_entry(spark, blocks_of_four_lines):
    stack_trace = ["Stack Trace:", *(f"  frame {i}" for i in range(12)), ""]
    lines = [format_log_entry("ERROR", "first"), "before the trace", *stack_trace]
    lines += [
        format_log_entry("ERROR", "old", "2025-03-31 07:29:59"),
        "Stack Trace: of the old one",
    ]
    lines += [
        format_log_entry("CRITICAL", "bare", "2025-03-31 07:30:00"),
        format_log_entry("INFO", "x"),
        "Stack Trace:",
    ]
    timeline_df = error_timeline(
        create_dataframe(spark, LOG_LINES, make_log_rows("errors", lines)), NOW, hours=2
    )
    assert index_by_key(timeline_df, "message", "stack_trace") == {
        "first": "\n".join(stack_trace),
        "bare": "",
    }


@pytest.mark.parametrize("context", [0, 2, 5])
def test_search_context_spans_block_boundaries(spark, blocks_of_four_lines, context):
    lines = Random(context).choices(["hit", "miss"], [1, 2 * context + 1], k=400)
    expected_indices = [
        i for i in range(400) if "hit" in lines[max(i - context, 0) : i + context + 1]
    ]
    passage_numbers = accumulate(
        int(i - 1 not in expected_indices) for i in expected_indices
    )
    result_df = search_with_context(
        create_dataframe(spark, LOG_LINES, make_log_rows("errors", lines)),
        "hit",
        context,
    )
    assert index_by_key(result_df, "line_no", "passage_no") == {
        i + 1: n for i, n in zip(expected_indices, passage_numbers)
    }


def test_recommendations_trigger_only_when_thresholds_are_crossed(spark):
    def make_machine_logs(name: str, excess: int) -> list[dict]:
        main_lines = [f"Progress: 1% | Records: {10_000 + excess:,} | Rate: 1/sec"]
        main_lines += ["IPFS FETCH for token t: SUCCESS"] * 9 + [
            "Database INSERT: SUCCESS"
        ] * 19
        main_lines += ["IPFS FETCH for token t: FAILED", "Database INSERT: FAILED"] * (
            1 + excess
        )
        error_lines = [format_log_entry("ERROR", "Timeout")] * (3 + excess) + [
            format_log_entry("ERROR", "else")
        ] * 7
        return make_log_rows("main", main_lines, name) + make_log_rows(
            "errors", error_lines, name
        )

    result_df = recommendations(
        create_dataframe(
            spark, LOG_LINES, make_machine_logs("fine", 0) + make_machine_logs("bad", 1)
        ),
        NOW,
    )
    expected_findings = [
        "low_fetch_success",
        "low_sql_success",
        "many_timeouts",
        "no_bulk_inserts",
    ]
    assert index_by_key(result_df, "finding", "source_ip") == dict.fromkeys(
        expected_findings, "bad"
    )


def test_report_lists_top_errors_and_latest_hourly_rates(spark, any_snapshot):
    ranked_errors = sorted(
        run_named_query(any_snapshot, "log_error_breakdown"),
        key=lambda row: row["place"],
    )
    hourly_rates = run_named_query(any_snapshot, "log_hourly_rates_export")
    for report in rows_of(
        build_machine_reports(read_table(spark, any_snapshot, LOG_LINES), NOW)
    ):
        for dimension in ("type", "component"):
            ranking = [
                {"label": row["label"], "error_count": row["error_count"]}
                for row in ranked_errors
                if (row["source_ip"], row["dimension"])
                == (report["source_ip"], dimension)
            ]
            assert report[f"top_error_{dimension}s"] == ranking[:5]
        machine_hours = sorted(
            row["hour_label"]
            for row in hourly_rates
            if row["source_ip"] == report["source_ip"]
        )
        assert [hour["hour_label"] for hour in report["hourly_rates"]] == machine_hours[
            -24:
        ]
