"""Approximate nearest neighbour search by Euclidean distance, using one pruned graph per shard."""

from tallyfleet.llm.neighbours.graph import GraphShape
from tallyfleet.llm.neighbours.index import build_index, search

__all__ = ["GraphShape", "build_index", "search"]
