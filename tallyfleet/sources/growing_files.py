"""Incrementally read bytes appended to text logs, which Spark's file sources do not support.

A log consists of an active file and its rotated generations, suffixed `.1`, `.2` and so on.
Rotation renames files, so each is identified by a content fingerprint (stored in `marks`): the
offset read so far, plus a digest of the first and last bytes before that offset. Files are opened
through Arrow, so they can be on a mount, on HDFS or in an object store.
"""

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.operators.python_tasks import (
    flat_map_partitions,
    repartition_across_cores,
)

DIGEST_BYTES = 4096
STEP_BYTES = 2**16
FINGERPRINTS_DDL = "array<struct<size: bigint, digest: string>>"
# For each file, `start` is the offset of its new bytes; `size` and `digest` are its fingerprint.
GROWTH_DDL = (
    "array<struct<generation: int, start: bigint, size: bigint, digest: string>>"
)
RANGE_KEY = ("log_path", "generation", "start")


def list_logs(spark: SparkSession, log_dir: str, pattern: str) -> DataFrame:
    """Return the `log_path` of each log under `log_dir` whose active file name matches the glob."""
    glob_filter = f"{{{pattern},{pattern}.[0-9],{pattern}.[0-9][0-9]}}"
    files_df = spark.read.format("binaryFile").load(
        log_dir,
        pathGlobFilter=glob_filter,
        recursiveFileLookup=True,
        ignoreMissingFiles=True,
    )
    log_path = F.regexp_replace("path", r"^file:|\.[0-9]{1,2}\z", "")
    return files_df.select(log_path.alias("log_path")).distinct()


def detect_file_growth(logs_df: DataFrame) -> DataFrame:
    """Return the new fingerprints and `growth` of each `log_path` that changed since its `marks`.

    `replaced` means the most recently read file is gone, so its final lines may have been missed.
    """

    def detect_changes(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            known_fingerprints = [
                (fp["size"], fp["digest"]) for fp in row["marks"] or ()
            ]
            fingerprints, start_offsets, is_replaced = _compare(
                row["log_path"], known_fingerprints
            )
            growth = [
                (generation, start, *fp)
                for generation, (start, fp) in enumerate(
                    zip(start_offsets, fingerprints)
                )
                if start < fp[0]
            ]
            if fingerprints != known_fingerprints or growth:
                yield row["log_path"], fingerprints, growth, is_replaced

    ddl = f"log_path string, marks {FINGERPRINTS_DDL}, growth {GROWTH_DDL}, replaced boolean"
    return flat_map_partitions(
        repartition_across_cores(logs_df.select("log_path", "marks"), "log_path"),
        detect_changes,
        ddl,
    )


def count_newlines(ranges: DataFrame) -> DataFrame:
    """Count the `lines` ending in each byte range (a `growth` row with an `end` offset)."""

    def count_partition_newlines(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            with _open_log_generations(row["log_path"]) as files:
                content = _read_byte_range(
                    _get_files_for_range(files, row)[0], row["start"], row["end"]
                )
            yield *(row[name] for name in RANGE_KEY), content.count(b"\n")

    ddl = "log_path string, generation int, start bigint, lines bigint"
    return flat_map_partitions(
        repartition_across_cores(ranges, *RANGE_KEY), count_partition_newlines, ddl
    )


def read_lines(ranges: DataFrame) -> DataFrame:
    """Read the lines ending in each byte range, numbering them from `lines_before` + 1."""

    def read_partition_lines(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            with _open_log_generations(row["log_path"]) as files:
                files = _get_files_for_range(files, row)
                partial_line = _read_partial_line(files, row["start"])
                lines = (
                    partial_line + _read_byte_range(files[0], row["start"], row["end"])
                ).split(b"\n")[:-1]
            for line_no, line in enumerate(lines, row["lines_before"] + 1):
                yield row["log_path"], line_no, line.decode(errors="replace")

    ddl = "log_path string, line_no bigint, line_text string"
    return flat_map_partitions(
        repartition_across_cores(ranges, *RANGE_KEY), read_partition_lines, ddl
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and the path within it."""
    scheme, separator, remainder = uri.partition("://")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), remainder or uri.removeprefix("file:")
    authority, _, path = remainder.partition("/")
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, f"{root.rstrip('/')}/{path}"


def _compare(
    log_path: str, known_fingerprints: list[tuple]
) -> tuple[list[tuple], list[int], bool]:
    """Return each file's fingerprint and first unread offset, and the log's `replaced` flag.

    Retries if the log is rotated during the comparison.
    """
    while True:
        with _open_log_generations(log_path) as files:
            fingerprints = [_compute_fingerprint(file, file.size()) for file in files]
            rotations = _count_rotations(files, known_fingerprints)
            if rotations is None:
                start_offsets = [
                    max(
                        (
                            fp[0]
                            for fp in known_fingerprints
                            if _matches_fingerprint(f, fp)
                        ),
                        default=0,
                    )
                    for f in files
                ]
            else:
                start_offsets = [0] * rotations + [
                    size for size, _ in known_fingerprints
                ]
            is_replaced = bool(known_fingerprints) and not any(
                _matches_fingerprint(file, known_fingerprints[0]) for file in files
            )
        with _open_log_generations(log_path) as files:
            if _count_rotations(files, fingerprints) == 0:
                return fingerprints, start_offsets, is_replaced


def _count_rotations(
    files: list[pa.NativeFile], fingerprints: list[tuple]
) -> int | None:
    """Return the fewest rotations that align the older files with `fingerprints`, or None."""
    candidate_shifts = range(max(len(files) - len(fingerprints), 0), len(files))
    return next(
        (
            shift
            for shift in candidate_shifts
            if all(map(_matches_fingerprint, files[shift:], fingerprints))
        ),
        None,
    )


def _get_files_for_range(files: list[pa.NativeFile], row: dict) -> list[pa.NativeFile]:
    """Return a range's file and all older ones, allowing for rotations since fingerprinting."""
    for generation in range(row["generation"], len(files)):
        if _matches_fingerprint(files[generation], (row["size"], row["digest"])):
            return files[generation:]
    raise FileNotFoundError(
        f"A file of {row['log_path']} was replaced while it was being read."
    )


def _read_partial_line(files: list[pa.NativeFile], end: int) -> bytes:
    """Read the bytes between the previous newline and `end`. They may start in an older file."""
    partial_line = b""
    for file in files:
        for chunk_end in range(
            end if file is files[0] else file.size(), 0, -STEP_BYTES
        ):
            _, newline, tail = _read_byte_range(
                file, max(chunk_end - STEP_BYTES, 0), chunk_end
            ).rpartition(b"\n")
            partial_line = tail + partial_line
            if newline:
                return partial_line
    return partial_line


def _read_byte_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    return file.read_at(end - start, start)


def _compute_fingerprint(file: pa.NativeFile, size: int) -> tuple[int, str]:
    length = min(size, DIGEST_BYTES)
    head_and_tail = _read_byte_range(file, 0, length) + _read_byte_range(
        file, size - length, size
    )
    return size, hashlib.sha256(head_and_tail).hexdigest()


def _matches_fingerprint(file: pa.NativeFile, mark: tuple[int, str]) -> bool:
    return file.size() >= mark[0] and _compute_fingerprint(file, mark[0]) == mark


@contextmanager
def _open_log_generations(log_path: str) -> Iterator[list[pa.NativeFile]]:
    """Open all generations of a log, starting with the active file.

    The active file may be missing right after a rotation, in which case it is treated as empty.
    """
    filesystem, path = resolve_filesystem(log_path)
    with ExitStack() as stack:
        files = []
        for generation in count():
            try:
                file_path = f"{path}.{generation}" if generation else path
                files.append(stack.enter_context(filesystem.open_input_file(file_path)))
            except FileNotFoundError:
                if generation:
                    break
                files.append(pa.BufferReader(b""))
        yield files
