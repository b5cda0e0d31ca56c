"""Reconcile the state and session tables with worker batch results."""

from pyspark.sql import DataFrame

from tallyfleet.operators.sessions import close_sessions_from_batches, with_rates
from tallyfleet.operators.state import state_from_batches
from tallyfleet.plans.checks import verify_state
from tallyfleet.schemas import SESSIONS, SOURCE_STATE
from tallyfleet.sources.exports import export_json
from tallyfleet.sources.warehouse import Warehouse


def save_reported_state(warehouse: Warehouse, batch_results: DataFrame) -> DataFrame:
    """Upsert and return the state of each database's latest finished run.

    Existing rows are overwritten even if they are newer.
    """
    with warehouse.transaction() as transaction:
        saved_df = transaction.upsert(SOURCE_STATE, state_from_batches(batch_results))
    verify_state(warehouse, saved_df)
    return saved_df


def close_open_sessions(warehouse: Warehouse, batch_results: DataFrame) -> DataFrame:
    """Close the running sessions that have batch results, and return them with their `errors`."""
    with warehouse.transaction() as transaction:
        closed_df = close_sessions_from_batches(
            transaction.read(SESSIONS), batch_results
        )
        return transaction.upsert(SESSIONS, closed_df)


def export_session_metrics(sync_sessions: DataFrame, path: str) -> DataFrame:
    """Export each session's timestamps, totals and rates as a JSON object, and return the rows."""
    return export_json(with_rates(sync_sessions), path)
