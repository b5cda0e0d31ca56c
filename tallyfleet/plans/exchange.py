"""Copy central tables to and from external systems, such as a relational database.

An external system is any Spark format with its options: 'jdbc' with `url` and `dbtable`, 'csv'
with `path`, and so on. These systems have no array type, so arrays are serialized as JSON strings.
"""

from pyspark.sql import functions as F

from tallyfleet.plans.checks import JobError, require_no_violations
from tallyfleet.plans.records import update_id_high_water_mark
from tallyfleet.schemas import TOKEN_RECORDS, Table
from tallyfleet.sources.exports import serialize_nested_columns
from tallyfleet.sources.warehouse import Warehouse


def export_table(
    warehouse: Warehouse, table: Table, format: str, options: dict[str, str]
) -> None:
    """Export the table to a destination that must not already exist."""
    serialize_nested_columns(warehouse.read(table)).write.format(format).options(
        **options
    ).save()


def import_table(
    warehouse: Warehouse, table: Table, format: str, options: dict[str, str]
) -> None:
    """Load external data into an empty table. Columns missing from the source are set to null."""
    if not warehouse.read(table).isEmpty():
        raise JobError(f"{table.name} already has rows.")
    source_df = warehouse.spark.read.format(format).options(**options).load()
    array_columns = {
        name: F.from_json(name, table.types[name])
        for name, dtype in source_df.dtypes
        if dtype == "string" and table.types.get(name, "").startswith("array")
    }
    with warehouse.transaction() as transaction:
        transaction.replace(table, source_df.withColumns(array_columns))
        key_counts_df = transaction.read(table).groupBy(*table.key).count()
        is_invalid_key = (F.col("count") > 1) | F.concat(*table.key).isNull()
        require_no_violations(
            key_counts_df.filter(is_invalid_key),
            f"Keys of {table.name} are missing or repeated",
        )
        if table == TOKEN_RECORDS:
            update_id_high_water_mark(transaction)
