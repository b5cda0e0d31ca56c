"""Exceptions and data quality checks that abort a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.operators.state import compare_with_state
from tallyfleet.schemas import SOURCE_STATE
from tallyfleet.sources.warehouse import TableSnapshot


class JobError(RuntimeError):
    """Raised when a job fails and requires operator intervention."""


class NotConfirmedError(JobError):
    """Raised when a job would delete rows without confirmation."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `JobError` with an example row if `violations` is not empty."""
    # A sorted limit scans all partitions in one job; an unsorted one would scan a few at a time.
    example = violations.orderBy(violations.columns[0]).first()
    if example is not None:
        raise JobError(f"{message}, for example {example.asDict()}")


def verify_state(snapshot: TableSnapshot, expected: DataFrame) -> None:
    """Verify that the state table holds the expected modification times.

    A source whose timestamp was not saved would be resynced on every run.
    """
    comparison_df = compare_with_state(expected, snapshot.read(SOURCE_STATE))
    require_no_violations(
        comparison_df.filter(F.col("verdict") != "match"), "The saved state is wrong"
    )
