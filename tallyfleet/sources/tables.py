"""Read input tables stored in a data directory as NAME.parquet files or directories."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.schemas import Table
from tallyfleet.sources.storage import Folder

# Approximate input limit per micro-batch, so that a large backlog is committed incrementally.
MAX_BYTES_PER_BATCH = 64 * 2**30
# By default, a stream ignores files more than a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def get_table_filename(table: Table) -> str:
    """Return the table's file name within a data directory."""
    return f"{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(table.ddl).parquet(
        f"{data_dir}/{get_table_filename(table)}"
    )


def read_or_empty(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the table does not exist yet."""
    exists = Folder(spark, data_dir).has(get_table_filename(table))
    return (
        read_table(spark, data_dir, table)
        if exists
        else create_empty_table(spark, table)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table's existing and newly arriving files, oldest first."""
    reader = spark.readStream.schema(table.ddl).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # A literal streaming source path must be a directory, but a glob can also match a single file.
    escaped_dir = re.sub(r"([*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{get_table_filename(table)}}}")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select, order and cast columns to match the table's schema. Missing columns become null."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (F.col(name) if name in existing_columns else F.lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in table.types.items()
        )
    )


def create_empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return conform_to_schema(spark.range(0).select(), table).limit(0)
