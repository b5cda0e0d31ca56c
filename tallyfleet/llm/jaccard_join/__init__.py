"""Near-duplicate clustering by exact Jaccard similarity of word shingles."""

from tallyfleet.llm.jaccard_join.join import drop_near_copies, near_copy_classes

__all__ = ["drop_near_copies", "near_copy_classes"]
