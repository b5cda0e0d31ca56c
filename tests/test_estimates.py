"""Test sketch error bounds and compare models with simple baselines on held-out data."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfleet.learning.batch_duration import fit_duration
from tallyfleet.learning.error_templates import error_templates
from tallyfleet.learning.fetch_risk import rate_recent_records
from tallyfleet.queries import estimates
from tallyfleet.reports.estimates import distinct_tokens, heavy_owners
from tallyfleet.schemas import BATCH_RESULTS, FETCH_ATTEMPTS, LOG_LINES, TOKEN_RECORDS
from tallyfleet.sources.tables import read_table
from tests.helpers import (
    NOW,
    at,
    index_by_key,
    create_dataframe,
    rows_of,
    run_named_query,
    read_stored_rows,
    write_table,
)

CUTOFF = at(-86_400)


def read_distinct_rows(data_dir: str, table) -> dict[tuple, dict]:
    return {
        tuple(row[name] for name in table.key): row
        for row in read_stored_rows(data_dir, table)
    }


def test_approx_distinct_counts_are_within_tolerance(spark, any_snapshot):
    rows_by_day = defaultdict(list, all=read_stored_rows(any_snapshot, TOKEN_RECORDS))
    for row in rows_by_day["all"]:
        rows_by_day[
            f"{row['synced_at']:%Y-%m-%d}" if row["synced_at"] else "unknown"
        ].append(row)
    estimated = rows_of(estimates.approx_distinct_tokens(spark, any_snapshot))
    assert sorted(day["sync_day"] for day in estimated) == sorted(rows_by_day)
    for day in estimated:
        rows = rows_by_day[day["sync_day"]]
        assert day["record_count"] == len(rows)
        for estimate_col, source_col in [
            ("approx_tokens", "token_id"),
            ("approx_owners", "did"),
        ]:
            exact_count = len({row[source_col] for row in rows} - {None})
            assert day[estimate_col] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_sketches_are_accurate_on_long_tailed_data(spark):
    row_id = F.col("id")
    owner = F.when(row_id < 3000, "early").when(row_id % 99 == 0, "spread")
    records_df = spark.range(0, 300_000, numPartitions=9).select(
        row_id.cast("string").alias("token_id"),
        owner.otherwise(row_id.cast("string")).alias("did"),
        F.timestamp_seconds(row_id).alias("synced_at"),
    )
    approx_total = index_by_key(
        distinct_tokens(records_df), "sync_day", "approx_tokens"
    )["all"]
    assert approx_total == pytest.approx(300_000, rel=0.02)
    assert index_by_key(heavy_owners(records_df), "did", "approx_records") == {
        "early": 3000,
        "spread": 3000,
    }


def test_latency_quantiles_are_within_rank_error(spark, any_snapshot):
    attempts_by_store = defaultdict(list)
    for row in read_distinct_rows(any_snapshot, FETCH_ATTEMPTS).values():
        attempts_by_store[row["ipfs_path"]].append(row)
    estimated = rows_of(estimates.approx_fetch_latency(spark, any_snapshot))
    assert sorted(store["ipfs_path"] for store in estimated) == sorted(
        attempts_by_store
    )
    for store in estimated:
        attempts = attempts_by_store[store["ipfs_path"]]
        completed_ms = [
            attempt["duration_ms"]
            for attempt in attempts
            if attempt["exit_code"] is not None
        ]
        latencies = np.array(
            [duration for duration in completed_ms if duration is not None]
        )
        counts = (store["call_count"], store["timeout_count"], store["timed_count"])
        assert counts == (
            len(attempts),
            len(attempts) - len(completed_ms),
            len(latencies),
        )
        for quantile, column in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            if len(latencies):
                assert store[column] in latencies
                assert np.mean(latencies < store[column]) <= quantile + 0.01
                assert np.mean(latencies <= store[column]) >= quantile - 0.01
            else:
                assert store[column] is None


def test_heavy_hitter_owners_match_exact_counts(spark, any_snapshot):
    owner_counts = Counter(
        row["did"] for row in read_stored_rows(any_snapshot, TOKEN_RECORDS)
    )
    del owner_counts[None], owner_counts["c not found"]
    total = owner_counts.total()
    expected = {
        did: (count, total)
        for did, count in owner_counts.items()
        if count * 100 >= total
    }
    result_df = estimates.approx_heavy_owners(spark, any_snapshot)
    assert index_by_key(result_df, "did", "approx_records", "total_records") == expected


def test_duration_model_matches_least_squares_on_held_out_batches(spark, any_snapshot):
    def build_features(rows):
        return np.array([[1, row["token_count"], row["fetched_count"]] for row in rows])

    def get_durations(rows):
        return np.array(
            [(row["finished_at"] - row["started_at"]).total_seconds() for row in rows]
        )

    batches = read_distinct_rows(any_snapshot, BATCH_RESULTS)
    predictions = rows_of(estimates.learn_batch_duration(spark, any_snapshot))
    held_out = [
        batches.pop(tuple(row[name] for name in BATCH_RESULTS.key))
        for row in predictions
    ]
    assert all(row["started_at"] >= CUTOFF for row in held_out)
    assert all(row["started_at"] < CUTOFF for row in batches.values())
    assert [row["actual_seconds"] for row in predictions] == pytest.approx(
        get_durations(held_out)
    )
    if held_out:
        weights = np.linalg.lstsq(
            build_features(batches.values()), get_durations(batches.values())
        )[0]
        baseline_error = np.linalg.norm(
            build_features(held_out) @ weights - get_durations(held_out)
        )
        model_error = np.linalg.norm(
            [row["predicted_seconds"] for row in predictions] - get_durations(held_out)
        )
        assert model_error <= 1.01 * baseline_error


def test_duration_model_handles_collinear_features(spark):
    rows = [
        {
            "token_count": n,
            "fetched_count": n,
            "started_at": NOW,
            "finished_at": at(3 + n / 50),
        }
        for n in (100, 400, 1000)
    ]
    model = fit_duration(create_dataframe(spark, BATCH_RESULTS, rows))
    assert [model.intercept, *model.weights.values()] == pytest.approx([3, 0.01, 0.01])


def compute_risk_mse(spark, data_dir: str) -> tuple[float, float]:
    """Return the held-out MSE of the risk model and of a per-store failure rate baseline."""
    required_columns = ("ipfs_fetched", "ipfs_path", "token_id", "synced_at")
    history, held_out = defaultdict(list), {}
    for row in read_stored_rows(data_dir, TOKEN_RECORDS):
        if any(row[name] is None for name in required_columns):
            continue
        if row["synced_at"] > CUTOFF:
            held_out[row["id"]] = row
        else:
            history[row["ipfs_path"]].append(not row["ipfs_fetched"])
    failure_rates = {store: fmean(failures) for store, failures in history.items()}
    overall_rate = fmean(failed for failures in history.values() for failed in failures)

    predictions = index_by_key(
        estimates.learn_fetch_failure_risk(spark, data_dir), "id", "failed", "risk"
    )

    assert predictions.keys() == held_out.keys()
    model_sse = baseline_sse = 0
    for record_id, (failed, risk) in predictions.items():
        assert failed != held_out[record_id]["ipfs_fetched"] and 0 <= risk <= 1
        model_sse += (risk - failed) ** 2
        baseline_sse += (
            failure_rates.get(held_out[record_id]["ipfs_path"], overall_rate) - failed
        ) ** 2
    return model_sse / len(predictions), baseline_sse / len(predictions)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_fetch_risk_mse_does_not_exceed_per_store_baseline(spark, data_root, scale):
    model_mse, baseline_mse = compute_risk_mse(spark, str(data_root / scale))
    assert model_mse <= baseline_mse


def test_fetch_risk_mse_is_near_baseline_when_baseline_is_optimal(
    spark, odd_snapshot, tmp_path
):
    constant_outcome_rows = [
        {
            "id": 4 * store + record_index,
            "ipfs_path": f"/store{store}",
            "token_id": f"t{(store + record_index) % 50}",
            "ipfs_fetched": store % 2 == 0,
            "synced_at": NOW if record_index == 3 else CUTOFF,
        }
        for store in range(200)
        for record_index in range(4)
    ]
    write_table(tmp_path, TOKEN_RECORDS, constant_outcome_rows)
    for data_dir in (str(tmp_path), odd_snapshot):
        model_mse, baseline_mse = compute_risk_mse(spark, data_dir)
        assert model_mse <= 1.03 * baseline_mse + 0.001


def test_fetch_risk_is_independent_of_held_out_labels_and_partitioning(
    spark, any_snapshot
):
    records_df = read_table(spark, any_snapshot, TOKEN_RECORDS)
    is_held_out = F.col("synced_at") > CUTOFF
    flipped_df = records_df.withColumn(
        "ipfs_fetched", F.col("ipfs_fetched") != is_held_out
    )
    original_scores, flipped_scores = (
        index_by_key(rate_recent_records(df, NOW), "id", "risk")
        for df in (records_df, flipped_df.repartition(5))
    )
    assert original_scores == flipped_scores


def test_templates_mask_known_patterns_and_infer_wildcards(spark):
    # These messages are synthetic.
    messages_by_template = {
        "cannot take <path>, held by <n>": [
            "cannot take /a/nœud 4/.ipfs/repo.lock, held by 12",
            " cannot take /b/repo.lock,\nheld by 1,204",
        ],
        "timeout for <id> of <id>": [
            f"timeout for Qm{'x' * 44} of did:example:{n}" for n in "ab"
        ],
        "value too long for <*>": [f"value too long for {name}" for name in "abcde"],
        "lost rows <n>, ...": ["lost rows 1, 2", "lost rows 3, 4, 5"],
        "the disk is full": ["the disk is full"],
        "the disk is gone": ["the disk is gone"] * 2,
    }
    rows = [
        {"ipfs_error": text}
        for texts in messages_by_template.values()
        for text in texts
    ]
    templates_df = error_templates(
        create_dataframe(spark, LOG_LINES, []),
        create_dataframe(spark, TOKEN_RECORDS, rows),
    )
    assert index_by_key(
        templates_df, "template", "occurrences", "missed_by_keywords"
    ) == {
        template: (len(texts), "timeout" not in template)
        for template, texts in messages_by_template.items()
    }


def test_templates_account_for_every_error(spark, any_snapshot):
    log_errors = [
        line["message"]
        for line in run_named_query(any_snapshot, "read_log_lines")
        if line["log_kind"] == "errors" and line["log_level"] in ("ERROR", "CRITICAL")
    ]
    record_errors = [
        row["ipfs_error"] for row in read_stored_rows(any_snapshot, TOKEN_RECORDS)
    ]
    messages = [
        text
        for text in log_errors + record_errors
        if text and text != "essential_capture_only"
    ]
    templates = rows_of(estimates.learn_error_templates(spark, any_snapshot))
    assert sum(row["occurrences"] for row in templates) == len(messages)
    assert sum(row["distinct_messages"] for row in templates) == len(set(messages))
