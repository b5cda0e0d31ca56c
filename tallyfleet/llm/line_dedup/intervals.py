"""Find each line's longest earlier repeat from longest common prefix (LCP) intervals.

Suffixes that start with the same run of lines form an interval of the suffix array. A suffix's
repeat length is the LCP of the deepest interval in which it is not the earliest occurrence. A
very frequent line makes an interval too large for one task, so the array is scanned in blocks.
Only the few suffixes whose interval may cross a block boundary enter the next, coarser scan.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.line_dedup.suffix_array import LINE_KEY
from tallyfleet.llm.support.groups import task_count
from tallyfleet.sources.scratch import Scratch

BLOCK_ROWS = 2**17
BLOCKS_PER_MERGE = 256
INT64_MAX = np.iinfo(np.int64).max


def longest_earlier_repeats(
    suffixes: DataFrame, max_rows: int, scratch: Scratch
) -> DataFrame:
    """Return the length (`repeat`) of the longest run from each line that also starts earlier."""
    block_rows = max(1, min(BLOCK_ROWS, math.ceil(max_rows / task_count(suffixes))))
    pending = suffixes.withColumns(
        {"repeat": F.lit(0).cast("long"), "is_open": F.lit(True)}
    )
    resolved = []
    while True:
        blocks = pending.withColumn("block", F.floor(F.col("position") / block_rows))
        scanned = scratch.keep(
            blocks.groupBy("block").applyInArrow(_scan_block, blocks.schema)
        )
        if block_rows >= max_rows:
            return reduce(DataFrame.unionByName, [*resolved, scanned]).select(
                *LINE_KEY, "repeat"
            )
        resolved.append(scanned.filter(~F.col("is_open")))
        pending = scanned.filter("is_open")
        block_rows = block_rows * BLOCKS_PER_MERGE


def _scan_block(block: pa.Table) -> pa.Table:
    """Find the repeats within a block and recompute `lcp` between consecutive unresolved suffixes.

    A suffix is resolved (`is_open` is false) when an earlier one in the block has at least as long
    a common prefix with every suffix outside it, so no other block needs it.
    """
    block = block.sort_by("position")
    lcps = block["lcp"].to_numpy().copy()
    corpus_ranks = np.argsort(
        np.lexsort([block[name].to_numpy() for name in reversed(LINE_KEY)])
    )
    reversed_lcps = np.append(lcps[1:], INT64_MAX)[::-1]
    left_lcps = _lcp_with_nearest_earlier(corpus_ranks, lcps)
    right_lcps = _lcp_with_nearest_earlier(corpus_ranks[::-1], reversed_lcps)[::-1]
    repeats = np.maximum.reduce([block["repeat"].to_numpy(), left_lcps, right_lcps])
    boundary_lcps = np.maximum(
        np.minimum.accumulate(lcps), np.minimum.accumulate(reversed_lcps)[::-1]
    )
    unresolved = np.flatnonzero(boundary_lcps > repeats)
    lcps[unresolved] = np.minimum.reduceat(lcps, np.append(0, unresolved[:-1] + 1))
    updates = {"lcp": lcps, "repeat": repeats, "is_open": boundary_lcps > repeats}
    return pa.table(
        [updates.get(name, block[name]) for name in block.column_names], block.schema
    )


def _lcp_with_nearest_earlier(corpus_ranks: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding one that starts earlier in the corpus."""
    result, stack = [], []
    for rank, lcp in zip(corpus_ranks.tolist(), lcps.tolist()):
        while stack and stack[-1][0] > rank:
            lcp = min(lcp, stack.pop()[1])
        result.append(lcp if stack else 0)
        stack.append((rank, lcp))
    return np.array(result, np.int64)
