"""Deduplicate runs of lines with a distributed suffix array, keeping the first occurrence."""

from tallyfleet.llm.line_dedup.runs import remove_repeated_lines

__all__ = ["remove_repeated_lines"]
