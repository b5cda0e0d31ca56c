"""Lower levels of a signature tree, built in memory over the documents of a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BITS_PER_SHINGLE = 32
MAX_BITS = 2**19


@dataclass
class Node:
    """Summary of all shingle sets in a subtree."""

    # Bitwise OR of the sets' bitmaps.
    bitmap: int
    # Maximum number of hash collisions within any single set's bitmap.
    collided: int
    # Minimum set size, and maximum number of shingles that any single set can share.
    smallest: int
    largest: int
    count: int
    # Index of a representative set, and whether all sets are known to be in its component.
    member: int
    united: bool
    children: tuple["Node", ...] = ()


def may_meet_threshold(overlap, size_a, size_b, threshold_pct: int, max_fn=max):
    """Check if the Jaccard threshold is reachable given a maximum overlap and minimum set sizes."""
    union = max_fn(size_a, overlap) + max_fn(size_b, overlap) - overlap
    return 100 * overlap >= threshold_pct * union


def build_bitmap(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    """Map shingle hashes to a boolean bitmap of length `num_bits`."""
    bitmap = np.zeros(num_bits, bool)
    bitmap[shingles % np.uint64(num_bits)] = True
    return bitmap


class SignatureTree:
    """Set similarity self-join that traverses a binary tree of signatures against itself.

    `labels` holds a component label for each set; sets with equal labels are already connected.
    A node pair is pruned if its overlap upper bound is too low, or if all its sets are in the
    same component. A cluster of near-duplicates therefore needs about one comparison per member.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        shareable,
        labels: Sequence[int],
        threshold_pct: int,
    ):
        self._sets = sets
        self._classes = labels
        self._percent = threshold_pct
        self._parents = {label: label for label in labels}
        self.comparisons = 0
        num_bits = min(MAX_BITS, BITS_PER_SHINGLE * max(map(len, sets)))
        order = sorted(
            range(len(sets)), key=lambda member: (len(sets[member]), labels[member])
        )
        self._build(
            [self._leaf(member, shareable[member], num_bits) for member in order]
        )

    def class_of(self, label: int) -> int:
        """Return the union-find root of `label`, the smallest label in its connected component."""
        parents = self._parents
        while parents[label] != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

    def _leaf(self, member: int, shareable: int, num_bits: int) -> Node:
        bitmap = int.from_bytes(
            np.packbits(build_bitmap(self._sets[member], num_bits)).tobytes()
        )
        size = len(self._sets[member])
        return Node(bitmap, size - bitmap.bit_count(), size, shareable, 1, member, True)

    def _build(self, leaves: list[Node]) -> Node:
        """Build the subtree over `leaves`, merging the components of all similar sets in it."""
        if len(leaves) == 1:
            return leaves[0]
        mid = len(leaves) // 2
        left = self._build(leaves[:mid])
        right = self._build(leaves[mid:])
        self._traverse(left, right)
        return Node(
            left.bitmap | right.bitmap,
            max(left.collided, right.collided),
            min(left.smallest, right.smallest),
            max(left.largest, right.largest),
            len(leaves),
            left.member,
            self._in_one_class(left, right),
            (left, right),
        )

    def _traverse(self, left: Node, right: Node) -> None:
        if self._in_one_class(left, right):
            return
        common_bits = (left.bitmap & right.bitmap).bit_count()
        max_overlap = min(
            common_bits + min(left.collided, right.collided),
            left.largest,
            right.largest,
        )
        if not may_meet_threshold(
            max_overlap, left.smallest, right.smallest, self._percent
        ):
            return
        if left.count < right.count:
            left, right = right, left
        if not left.children:
            self._compare(left.member, right.member)
            return
        for child in left.children:
            self._traverse(child, right)
        left.united = self._in_one_class(*left.children)

    def _compare(self, *members: int) -> None:
        self.comparisons += 1
        left, right = (self._sets[member] for member in members)
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        if may_meet_threshold(overlap, len(left), len(right), self._percent):
            min_root, max_root = sorted(
                self.class_of(self._classes[member]) for member in members
            )
            self._parents[max_root] = min_root

    def _in_one_class(self, left: Node, right: Node) -> bool:
        if not (left.united and right.united):
            return False
        labels = self._classes
        return self.class_of(labels[left.member]) == self.class_of(labels[right.member])
