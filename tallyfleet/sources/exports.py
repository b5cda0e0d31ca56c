"""JSON and CSV report writers. Existing files are never overwritten."""

import json
import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.times import TEXT_TIME_OPTIONS
from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.storage import Folder
from tallyfleet.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    **TEXT_TIME_OPTIONS,
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_json(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as JSON Lines, including null fields, and read the output back."""
    rows.write.options(**TEXT_TIME_OPTIONS, ignoreNullFields=False).json(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**TEXT_TIME_OPTIONS)
        .json(path)
    )


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as CSV with a header and read the output back. Skip the write if empty."""
    spark = rows.sparkSession
    rows = serialize_nested_columns(rows)
    with Scratch(spark) as scratch:
        materialized_df = scratch.keep(rows)
        if materialized_df.isEmpty():
            log.info("Nothing to export to %s", path)
            return rows.limit(0)
        materialized_df.write.options(**CSV_OPTIONS).csv(path)
    # With the default nullValue, quoted empty strings would also be read back as null.
    return (
        spark.read.schema(rows.schema).options(**CSV_OPTIONS, nullValue="\0").csv(path)
    )


def serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings."""
    return rows.withColumns(
        {name: F.to_json(name) for name, dtype in rows.dtypes if "<" in dtype}
    )


class ReportFolder(Folder):
    """Output directory for the reports and summary metrics of a single job run."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        log.info("Reports go to %s", self.path)

    @classmethod
    def of_job(cls, warehouse: Warehouse, job_name: str) -> "ReportFolder":
        """Return a new directory under the warehouse's `reports`, named by job and timestamp."""
        run_id = f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        return cls(
            warehouse.spark, warehouse.root.child(f"reports/{job_name}/{run_id}")
        )

    def rows(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a report of any size as JSON Lines and read the output back."""
        return export_json(rows, self.child(name))

    def figures(self, **metrics) -> dict:
        """Write the run's summary metrics to `summary.json`, then log and return them."""
        self.write_text("summary.json", json.dumps(metrics, indent=1, default=str))
        log.info("Summary: %s", metrics)
        return metrics
