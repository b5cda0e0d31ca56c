"""Filter log files and parse their lines into fields and facts. All functions support streaming."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions import log_text
from tallyfleet.functions.log_text import FACT_FIELDS, FACT_PATTERNS
from tallyfleet.functions.paths import file_name

LINE_COLUMNS = ("log_path", "line_no", "source_ip")
# Order-dependent operations process at most 2**LINE_BLOCK_BITS lines of a file per task.
LINE_BLOCK_BITS = 14


def is_log_of(kind: str) -> Column:
    """Check whether a line is from a file named sync_KIND_*.log. Rotated files do not match."""
    path, prefix = F.col("log_path"), f"sync_{kind}_"
    # The first two predicates can be pushed down to Parquet to skip whole row groups.
    return (
        path.endswith(".log")
        & path.contains(prefix)
        & file_name(path).startswith(prefix)
    )


def line_block(line_no: Column | str = "line_no") -> Column:
    """Return the line's block index within its file."""
    return F.shiftright(line_no, LINE_BLOCK_BITS)


def parse_lines(log_lines: DataFrame, numbered_operations: bool = False) -> DataFrame:
    """Parse '.log' lines into timestamp, level, component, operation, correlation id and message.

    If the operation name contains digits, such as PROCESS_DB_2, the component, operation and
    correlation id are null unless `numbered_operations` is set.
    """
    line = F.col("line_text")
    pattern = log_text.NUMBERED_CONTEXT if numbered_operations else log_text.CONTEXT
    return log_lines.filter(F.col("log_path").endswith(".log")).select(
        *LINE_COLUMNS,
        log_text.logged_at(line).alias("logged_at"),
        log_text.log_level(line).alias("log_level"),
        *log_text.context(line, pattern),
        log_text.message(line).alias("message"),
    )


def extract_facts(
    log_lines: DataFrame,
    kinds: Iterable[str] = tuple(FACT_PATTERNS),
    log_kind: str = "main",
) -> DataFrame:
    """Return one row per line and matching fact kind.

    Fields that a kind does not capture are null. Matches with an unparseable number are dropped.
    """
    line = F.col("line_text")
    matches = F.array(
        *(
            F.struct(
                F.lit(kind).alias("fact_kind"),
                FACT_PATTERNS[kind].field_texts(line).alias("texts"),
            )
            for kind in kinds
        )
    )
    fields, is_valid = {}, F.col("texts").isNotNull()
    for index, (name, convert) in enumerate(FACT_FIELDS.items()):
        text = F.get("texts", index)
        fields[name] = F.when(text != "", convert(text))
        is_valid &= (text == "") | convert(text).isNotNull()
    return (
        log_lines.filter(is_log_of(log_kind))
        .select(*LINE_COLUMNS, line, F.inline(matches))
        .filter(is_valid)
        .withColumns({"logged_at": log_text.logged_at(line), **fields})
        .select(
            "log_path", "line_no", "fact_kind", "source_ip", "logged_at", *FACT_FIELDS
        )
    )


def timed_progress(log_lines: DataFrame) -> DataFrame:
    """Return the progress facts with a non-null timestamp."""
    return (
        extract_facts(log_lines, ["progress"])
        .filter(F.col("logged_at").isNotNull())
        .select(*LINE_COLUMNS, "logged_at", *FACT_PATTERNS["progress"].groups)
    )
