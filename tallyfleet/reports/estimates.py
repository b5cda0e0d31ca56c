"""Approximate aggregates using fixed-size sketches, for tables too large for exact daily counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import zero_if_null
from tallyfleet.functions.times import utc_date
from tallyfleet.schemas import FETCH_ATTEMPTS, MISSING_COLUMN

# A HyperLogLog sketch with 2^15 registers has a standard error of about 0.6 percent.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def distinct_tokens(token_records: DataFrame) -> DataFrame:
    """Count records and estimate distinct tokens and owners, per sync day and overall ('all').

    The overall estimates merge the daily sketches, which avoids a second scan.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_agg(hashed, SKETCH_BITS).alias(col_name)

    def estimate_distinct(col_name: str) -> Column:
        return zero_if_null(F.hll_sketch_estimate(F.hll_union_agg(col_name, True)))

    day = F.coalesce(F.col("day").cast("string"), F.lit("unknown"))
    daily_df = (
        token_records.groupBy(utc_date("synced_at").alias("day"))
        .agg(
            F.count("*").alias("records"), build_sketch("token_id"), build_sketch("did")
        )
        .withColumn("sync_day", F.explode(F.array(day, F.lit("all"))))
    )
    zero_total_df = token_records.limit(0).agg(
        F.lit("all").alias("sync_day"), F.count("*").alias("records")
    )
    return (
        daily_df.unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("sync_day")
        .agg(
            F.sum("records").alias("record_count"),
            estimate_distinct("token_id").alias("approx_tokens"),
            estimate_distinct("did").alias("approx_owners"),
        )
    )


def fetch_latency(fetch_attempts: DataFrame) -> DataFrame:
    """Return call counts, timeout counts and approximate latency quantiles per IPFS store."""
    duration = F.when(F.col("exit_code").isNotNull(), F.col("duration_ms"))
    quantiles = F.percentile_approx(
        duration, list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        fetch_attempts.dropDuplicates(list(FETCH_ATTEMPTS.key))
        .groupBy("ipfs_path")
        .agg(
            F.count("*").alias("call_count"),
            F.count_if(F.isnull("exit_code")).alias("timeout_count"),
            F.count(duration).alias("timed_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )


def heavy_owners(token_records: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return owners that account for at least `min_percent` of the records with an owner.

    A frequent-items sketch yields at most 200 / `min_percent` candidates, with no false negatives.
    A second pass counts only those candidates, so the long tail of owners is never shuffled.
    """
    did = F.col("did")
    owners_df = token_records.select(did).filter(did != MISSING_COLUMN)
    candidates = owners_df.freqItems(["did"], support=min_percent / 200).first()[0]
    return (
        owners_df.groupBy(F.when(did.isin(candidates), did).alias("did"))
        .agg(F.count("*").alias("approx_records"))
        .agg(
            F.collect_list(F.struct(did, "approx_records")).alias("candidates"),
            F.sum("approx_records").alias("total_records"),
        )
        .select(F.inline("candidates"), "total_records")
        .filter(did.isNotNull())
        .filter(F.col("approx_records") * 100 >= F.col("total_records") * min_percent)
    )
