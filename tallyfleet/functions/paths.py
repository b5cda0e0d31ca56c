"""Column functions for parsing absolute, slash-separated paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """Return the last path component."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the parent directory. The root directory is the empty string."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def folder_depth(path: Column) -> Column:
    """Count the directories above the last path component, excluding the root."""
    return F.length(path) - F.length(F.replace(path, F.lit("/"))) - 1


def leading_folders(path: Column, depth: Column) -> Column:
    """Truncate the path to its first `depth` directories. The root is the empty string."""
    return F.call_function("substring_index", path, F.lit("/"), depth + 1)


def node_name(db_path: Column) -> Column:
    """Extract the node name, which is the name of the database file's grandparent directory."""
    return F.try_element_at(F.split(db_path, "/"), F.lit(-3))
