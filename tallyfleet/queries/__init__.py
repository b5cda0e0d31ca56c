"""Jobs and reports exposed as `(spark, data_dir) -> DataFrame` functions over a snapshot.

The snapshot is read-only. Jobs that write run end to end against a temporary warehouse in the
shared folder, so these functions also serve as dry runs. Time-dependent queries accept `as_of`;
pass it for any data other than the 2025-03-31 snapshot.
"""
