"""Build a suffix array and its longest common prefix (LCP) array by prefix doubling.

The input has one row per line, with `doc`, `variant`, `line_no` and `name` (the line id). A suffix
ends where its segment of consecutive line numbers ends, so omitting lines that occur only once
loses no repeats. Pass k ranks the first 2^k lines of each suffix by sorting pairs of ranks, and a
segment is excluded from later passes once it is fully ranked.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.llm.support.groups import with_global_position, with_key_ranks
from tallyfleet.sources.scratch import Scratch

DOCUMENT_KEY = ["doc", "variant"]
LINE_KEY = [*DOCUMENT_KEY, "line_no"]
# Number of bits of the LCP length resolved in each probe round.
PROBE_BITS = 5


def build_suffix_array(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each suffix's sorted `position` and its `lcp`, in lines, with the previous suffix."""
    levels = _build_rank_levels(lines, scratch)
    fully_ranked = (
        ranks.filter(F.col("stretch") <= 2**k) for k, ranks in enumerate(levels)
    )
    suffixes = reduce(DataFrame.unionByName, fully_ranked).select(
        *LINE_KEY, "length", "ranks"
    )
    return _with_lcp(
        with_global_position(suffixes, ["ranks", *LINE_KEY], scratch), levels, scratch
    )


def _build_rank_levels(lines: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Return, for each pass k, the rank (`name`) of the first 2^k lines of each remaining suffix.

    `ranks` accumulates a suffix's ranks up to the one that covers its full length. These arrays
    sort in the same order as the suffixes, regardless of the pass in which each was completed.
    """
    line_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line_no")
    segment_window = Window.partitionBy(*DOCUMENT_KEY, "gaps")
    base_level, metrics = scratch.keep_and_measure(
        lines.repartition(*DOCUMENT_KEY)
        .dropDuplicates(LINE_KEY)
        .withColumn("gaps", F.col("line_no") - F.row_number().over(line_window))
        .select(
            *LINE_KEY,
            "name",
            F.array("name").alias("ranks"),
            F.count("*").over(segment_window).alias("stretch"),
            (F.max("line_no").over(segment_window) - F.col("line_no") + 1)
            .cast("long")
            .alias("length"),
        ),
        longest=F.max("stretch"),
    )
    levels = [base_level]
    for k in range(((metrics["longest"] or 1) - 1).bit_length()):
        has_second_half = F.col("length") > 2**k
        second_half = F.when(
            has_second_half, F.lead("name", 2**k).over(line_window)
        ).otherwise(-1)
        pairs = (
            levels[-1]
            .filter(F.col("stretch") > 2**k)
            .withColumn("second_half", second_half)
            .withColumnRenamed("name", "first_half")
        )
        ranked = with_key_ranks(pairs, ["first_half", "second_half"], LINE_KEY)
        ranks = F.when(
            has_second_half, F.array_append("ranks", F.col("name"))
        ).otherwise(F.col("ranks"))
        levels.append(scratch.keep(ranked.withColumn("ranks", ranks).drop("holders")))
    return levels


def _with_lcp(
    suffixes: DataFrame, levels: list[DataFrame], scratch: Scratch
) -> DataFrame:
    """Add `lcp` by bounding it from adjacent suffixes' ranks and probing the few inexact bounds."""
    prev_struct = F.struct(*LINE_KEY, "length", "ranks").alias("before")
    prev_suffixes = suffixes.select(
        (F.col("position") + 1).alias("position"), prev_struct
    )
    rank_matches = F.zip_with("ranks", "before.ranks", lambda a, b: a.eqNullSafe(b))
    equal_levels = F.array_position(F.array_append(rank_matches, False), False) - 1
    span = F.pow(2, equal_levels).cast("long")
    min_length = F.least("length", "before.length")
    lcp_bounds = scratch.keep(
        suffixes.join(prev_suffixes, "position", "left").select(
            "position",
            F.struct(*LINE_KEY).alias("own"),
            F.col("before").dropFields("length", "ranks").alias("before"),
            F.when(span > 1, F.least(F.shiftright(span, 1), min_length))
            .otherwise(0)
            .alias("lcp"),
            F.when(span > 1, F.least(span - 1, min_length))
            .otherwise(0)
            .alias("at_most"),
        )
    )
    needs_probe = F.col("lcp") < F.col("at_most")
    probed = lcp_bounds.filter(needs_probe)
    for k in reversed(range(0, len(levels) - 1, PROBE_BITS)):
        probed = _extend_lcp(probed, levels[k], 2**k)
    return (
        lcp_bounds.filter(~needs_probe)
        .unionByName(probed)
        .select("position", "own.*", "lcp")
    )


def _extend_lcp(pairs: DataFrame, ranks: DataFrame, step: int) -> DataFrame:
    """Extend `lcp` in increments of `step` while the ranks of both suffixes match."""
    max_offset = F.least(F.col("lcp") + step * (2**PROBE_BITS - 1), "at_most")
    probes = pairs.withColumn(
        "lcp", F.explode(F.sequence("lcp", max_offset, F.lit(step).cast("long")))
    )
    for side in ("own", "before"):
        line = F.col(side)
        join_key = {
            "doc": line.doc,
            "variant": line.variant,
            "line_no": line.line_no + F.col("lcp"),
        }
        rank_lookup = ranks.select(*LINE_KEY, F.col("name").alias(f"{side}_name"))
        probes = probes.withColumns(join_key).join(rank_lookup, LINE_KEY, "left")
    can_extend = (F.col("own_name") == F.col("before_name")) & (
        F.col("lcp") + step <= F.col("at_most")
    )
    return (
        probes.filter(~can_extend.eqNullSafe(True))
        .groupBy("position", "own", "before", "at_most")
        .agg(F.min("lcp").alias("lcp"))
    )
