"""Search log files for a phrase and return each hit with its context lines.

Files are partitioned into blocks of lines, so no file has to fit in one task. Each block only
needs the nearest hit on either side and the number of passages that started before it, both
derived from one summary row per block. Positions are relative to the start of the row's block.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyfleet.functions.numbers import zero_if_null
from tallyfleet.logs.lines import is_log_of, line_block

BLOCK_KEY = ("log_path", "block")


def search_with_context(
    log_lines: DataFrame,
    phrase: str = "timeout",
    context: int = 5,
    log_kind: str = "errors",
) -> DataFrame:
    """Return lines containing `phrase`, plus `context` lines on each side, in numbered passages.

    Adjacent or overlapping context ranges are merged into one passage.
    """
    position, hit = F.col("position"), F.col("hit")
    previous_hit = F.col("previous_hit")
    next_hit = F.col("next_hit")
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("line_no")
    lines = (
        log_lines.filter(is_log_of(log_kind))
        .withColumns(
            {"block": line_block(), "is_hit": F.col("line_text").contains(phrase)}
        )
        .withColumn("position", F.row_number().over(block_window))
        .withColumn("hit", F.when(F.col("is_hit"), position))
        .withColumn("previous_hit", F.max(hit).over(_preceding_rows(block_window)))
    )

    next_hit_in_block = F.min(hit).over(
        block_window.rowsBetween(Window.currentRow, context)
    )
    in_leading_context = next_hit - position <= context
    passage_no = (
        F.col("passages_before")
        + zero_if_null(
            F.sum(_starts_passage(hit, context)).over(_preceding_rows(block_window))
        )
        + _starts_passage(F.when(in_leading_context, next_hit), context)
    )
    return (
        lines.join(_get_block_context(lines, context), list(BLOCK_KEY), "left")
        .withColumn("previous_hit", F.coalesce(previous_hit, "hit_before"))
        .withColumn("next_hit", F.coalesce(next_hit_in_block, "hit_after"))
        .withColumn("passage_no", passage_no.cast("int"))
        .filter(in_leading_context | (position - previous_hit <= context))
        .select("log_path", "line_no", "passage_no", "is_hit", "line_text")
    )


def _get_block_context(lines: DataFrame, context: int) -> DataFrame:
    """Return each block's nearest `hit_before` and `hit_after`, and its `passages_before` count."""
    hit = F.col("hit")
    offset = F.col("offset")
    first_hit = F.col("first_hit")
    file_window = Window.partitionBy("log_path")
    preceding = _preceding_rows(file_window.orderBy("block"))
    following = _preceding_rows(file_window.orderBy(F.desc("block")))
    subsequent_hit = F.when(F.col("previous_hit").isNotNull(), hit)
    return (
        lines.groupBy(*BLOCK_KEY)
        .agg(
            F.count("*").alias("size"),
            F.min(hit).alias("first_hit"),
            F.max(hit).alias("last_hit"),
            F.sum(_starts_passage(subsequent_hit, context)).alias("later_passages"),
        )
        .withColumn("offset", zero_if_null(F.sum("size").over(preceding)))
        .withColumn(
            "previous_hit", F.max(offset + F.col("last_hit")).over(preceding) - offset
        )
        .withColumn(
            "passages", _starts_passage(first_hit, context) + F.col("later_passages")
        )
        .select(
            *BLOCK_KEY,
            F.col("previous_hit").alias("hit_before"),
            zero_if_null(F.sum("passages").over(preceding)).alias("passages_before"),
            (F.min(offset + first_hit).over(following) - offset).alias("hit_after"),
        )
    )


def _starts_passage(hit: Column, context: int) -> Column:
    """Return 1 for a hit whose context is not contiguous with that of `previous_hit`, else 0."""
    is_contiguous = hit - F.col("previous_hit") <= 2 * context + 1
    return (hit.isNotNull() & ~is_contiguous.eqNullSafe(True)).cast("int")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
