"""Per-machine log report with throughput, success rates, errors and recommendations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import at_least_one, percent
from tallyfleet.functions.text import matching_labels
from tallyfleet.functions.times import hour_label
from tallyfleet.logs.errors import count_by_dimension, recent_errors
from tallyfleet.logs.lines import extract_facts
from tallyfleet.logs.performance import rate_statistics
from tallyfleet.operators.ordered import collect_sorted_list, top_n_per_group

# Maximum lengths of the report's list columns.
TOP_LABELS = 5
LAST_HOURS = 24

# Recommendation thresholds: three percentages and a record count.
MIN_FETCH_SUCCESS = 90
MIN_SQL_SUCCESS = 95
MAX_TIMEOUT_SHARE = 30
BULK_INSERTS_EXPECTED_ABOVE = 10_000

ADVICE = {
    "low_fetch_success": "Give the content stores more time, or send them fewer calls at once.",
    "low_sql_success": "Look into this machine's link to the central database and its rejects.",
    "many_timeouts": "Most trouble here is waiting: check the network or allow longer waits.",
    "no_bulk_inserts": "Rows are written one by one: find out why batches are not used.",
}

# Maps each fact kind to its success count, failure count and success rate columns.
OUTCOME_COLUMNS = {
    "fetch": ("fetch_ok", "fetch_failed", "ipfs_success_rate"),
    "sql": ("sql_ok", "sql_failed", "sql_success_rate"),
    "validation": ("validation_passed", "validation_failed", "validation_pass_rate"),
}
METRIC_COLUMNS = (
    "max_records",
    "last_rate",
    *(
        name
        for success_col, failure_col, _ in OUTCOME_COLUMNS.values()
        for name in (success_col, failure_col)
    ),
    "bulk_inserts",
    *(rate_col for _, _, rate_col in OUTCOME_COLUMNS.values()),
    "total_errors",
    "error_rate",
)
LIST_COLUMNS = ("top_error_types", "top_error_components", "hourly_rates")


def build_machine_reports(
    log_lines: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Return one row per machine with `METRIC_COLUMNS`, `LIST_COLUMNS` and `recommendations`.

    All columns are non-null. The `hours` lookback applies only to errors; the other metrics
    cover all of the machine's main logs.
    """
    machine_stats = (
        log_lines.select("source_ip")
        .distinct()
        .join(_summarise_activity(log_lines), "source_ip", "left")
        .join(
            _summarise_errors(recent_errors(log_lines, as_of, hours)),
            "source_ip",
            "left",
        )
        .fillna(0)
    )
    rates = {
        rate_col: percent(
            F.col(success_col), at_least_one(F.col(success_col) + F.col(failure_col))
        )
        for success_col, failure_col, rate_col in OUTCOME_COLUMNS.values()
    }
    rates["error_rate"] = percent(F.col("total_errors"), at_least_one("max_records"))
    return machine_stats.withColumns(rates).select(
        "source_ip",
        *METRIC_COLUMNS,
        *(F.coalesce(name, F.array()).alias(name) for name in LIST_COLUMNS),
        _build_recommendations().alias("recommendations"),
    )


def recommendations(
    log_lines: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Return one row per machine and finding, with the recommended action."""
    return build_machine_reports(log_lines, as_of, hours).select(
        "source_ip", F.inline("recommendations")
    )


def _summarise_activity(log_lines: DataFrame) -> DataFrame:
    """Compute each machine's totals and hourly rates in a single pass over the main logs.

    Facts are pre-aggregated by hour, leaving at most 24 rows per machine per day.
    """
    kind = F.col("fact_kind")
    succeeded = F.col("succeeded")
    is_progress = kind == "progress"
    count_conditions = {"bulk_inserts": kind == "bulk_insert"}
    for name, (success_col, failure_col, _) in OUTCOME_COLUMNS.items():
        count_conditions |= {
            success_col: (kind == name) & succeeded,
            failure_col: (kind == name) & ~succeeded,
        }
    hourly = (
        extract_facts(log_lines)
        .withColumn("logged_at", F.when(is_progress, F.col("logged_at")))
        .groupBy("source_ip", hour_label("logged_at").alias("hour_label"))
        .agg(
            F.max(F.when(is_progress, F.col("record_count"))).alias("max_records"),
            F.max(F.when(is_progress, F.struct("log_path", "line_no", "rate"))).alias(
                "last"
            ),
            *rate_statistics(),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    recency_window = Window.partitionBy("source_ip").orderBy(
        F.desc_nulls_last("hour_label")
    )
    hourly = hourly.withColumn("age", F.row_number().over(recency_window))
    is_recent_hour = F.col("hour_label").isNotNull() & (F.col("age") <= LAST_HOURS)
    hourly_rate = F.when(is_recent_hour, F.struct("hour_label", "avg_rate", "samples"))
    return hourly.groupBy("source_ip").agg(
        F.max("max_records").alias("max_records"),
        F.max("last")["rate"].alias("last_rate"),
        F.sort_array(F.collect_list(hourly_rate)).alias("hourly_rates"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )


def _summarise_errors(errors: DataFrame) -> DataFrame:
    """Compute each machine's error counts and top error types and components.

    There are only five error types, so summing the top five gives the total error count.
    """
    error_count = F.col("error_count")
    is_type = F.col("dimension") == "type"
    top_labels = top_n_per_group(
        count_by_dimension(errors, ["type", "component"]),
        ["source_ip", "dimension"],
        [error_count.desc(), "first_seen"],
        TOP_LABELS,
    )

    def collect_ranked_labels(condition: Column) -> Column:
        return F.array_compact(
            collect_sorted_list(
                F.when(condition, F.struct("label", error_count)), "place"
            )
        )

    return top_labels.groupBy("source_ip").agg(
        F.sum(F.when(is_type, error_count)).alias("total_errors"),
        F.sum(F.when(is_type & (F.col("label") == "timeout"), error_count)).alias(
            "timeouts"
        ),
        collect_ranked_labels(is_type).alias("top_error_types"),
        collect_ranked_labels(~is_type).alias("top_error_components"),
    )


def _build_recommendations() -> Column:
    has_high_timeout_share = (
        F.col("timeouts") * 100 > F.col("total_errors") * MAX_TIMEOUT_SHARE
    )
    is_large_run = F.col("max_records") > BULK_INSERTS_EXPECTED_ABOVE
    findings = matching_labels(
        [
            (F.col("ipfs_success_rate") < MIN_FETCH_SUCCESS, "low_fetch_success"),
            (F.col("sql_success_rate") < MIN_SQL_SUCCESS, "low_sql_success"),
            (has_high_timeout_share, "many_timeouts"),
            (is_large_run & (F.col("bulk_inserts") == 0), "no_bulk_inserts"),
        ]
    )
    advice_map = F.map_from_arrays(F.lit(list(ADVICE)), F.lit(list(ADVICE.values())))
    return F.transform(
        findings,
        lambda finding: F.struct(
            finding.alias("finding"), advice_map[finding].alias("advice")
        ),
    )
