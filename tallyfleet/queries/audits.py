"""Validation, consistency checks and node and catalogue reconciliation for the central table."""

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.operators.lineage import trace_lineage
from tallyfleet.operators.validation import validate
from tallyfleet.queries.snapshot import read_tables
from tallyfleet.reports import audits, records
from tallyfleet.schemas import FS_ENTRIES, NODE_TOKENS, TOKEN_INFO, TOKEN_RECORDS
from tallyfleet.sources.tables import read_table


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's errors and warnings under the current rules and file listing."""
    return validate(*read_tables(spark, data_dir, TOKEN_RECORDS, FS_ENTRIES))


def validation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per validation error and warning."""
    return records.validation_findings(
        *read_tables(spark, data_dir, TOKEN_RECORDS, FS_ENTRIES)
    )


def multi_node_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens held by multiple nodes, with their nodes and content variants."""
    return audits.multi_node_tokens(read_table(spark, data_dir, TOKEN_RECORDS))


def content_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens whose fetched content differs across records."""
    return audits.content_mismatches(read_table(spark, data_dir, TOKEN_RECORDS))


def token_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each node and content variant for tokens that are shared or have mismatched content."""
    return audits.token_holders(read_table(spark, data_dir, TOKEN_RECORDS))


def content_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the content variants of each mismatched token, flagging the majority variant."""
    return audits.content_variants(read_table(spark, data_dir, TOKEN_RECORDS))


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, stale and extra tokens in the central table for each node."""
    tables = read_tables(spark, data_dir, FS_ENTRIES, NODE_TOKENS, TOKEN_RECORDS)
    return audits.reconcile_sources(*tables)


def reconcile_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each catalogue entry matches the content fetched by the nodes."""
    return audits.reconcile_catalogue(
        *read_tables(spark, data_dir, TOKEN_INFO, TOKEN_RECORDS)
    )


def token_lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's root ancestor, or the reason it cannot be resolved."""
    return trace_lineage(read_table(spark, data_dir, TOKEN_RECORDS))
