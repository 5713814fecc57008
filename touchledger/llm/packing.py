"""Best-fit-decreasing bin packing over a histogram of item sizes.

The best-fit bin for a size remains the best fit until it is full, so items of the same size are placed in batches.
The result is the same as placing them one at a time, but the running time depends on the number of distinct sizes and
bins instead of the number of items.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Bin(NamedTuple):
    """A bin and its remaining capacity (``room``), which is negative if the bin is overfilled."""

    room: int
    number: int


class Placement(NamedTuple):
    """An assignment of items of one ``size`` to ``bin``, from rank ``first`` up to the start of the next placement."""

    size: int
    first: int
    bin: int


@dataclass
class _Node:
    bin: Bin
    priority: float
    left: _Node | None = None
    right: _Node | None = None


def _split_treap(
    node: _Node | None, split_key: tuple
) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.bin < split_key:
        node.right, right = _split_treap(node.right, split_key)
        return node, right
    left, node.left = _split_treap(node.left, split_key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


class BinTreap:
    """A treap (binary search tree balanced by random priorities) of bins ordered by remaining capacity."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._random = random.Random(0)

    def add(self, new_bin: Bin) -> None:
        """Insert a bin into the tree."""
        left, right = _split_treap(self._root, new_bin)
        self._root = _merge(_merge(left, _Node(new_bin, self._random.random())), right)

    def pop_tightest(self, size: int) -> Bin | None:
        """Remove and return the best-fit bin for ``size``, if any. Ties are broken by lowest bin number."""
        node, best_fit = self._root, None
        while node:
            node, best_fit = (
                (node.left, node.bin)
                if node.bin.room >= size
                else (node.right, best_fit)
            )
        if best_fit:
            left, right = _split_treap(self._root, best_fit)
            self._root = _merge(
                left, _split_treap(right, (best_fit.room, best_fit.number + 1))[1]
            )
        return best_fit

    def pop_emptiest(self) -> Bin:
        """Remove and return the bin with the most remaining capacity."""
        node = self._root
        while node.right:
            node = node.right
        return self.pop_tightest(node.bin.room)


def _pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, n_bins: int | None
) -> Iterator[Placement]:
    tree, n_opened = BinTreap(), 0
    for bin_number in range(n_bins or 0):
        tree.add(Bin(capacity, bin_number))
    for size, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            target = tree.pop_tightest(size)
            if target is None and n_bins:
                target = tree.pop_emptiest()
            elif target is None:
                target = Bin(capacity, n_opened)
                n_opened = n_opened + 1
            n_items = min(count - n_placed, max(target.room // size, 1))
            yield Placement(size, n_placed, target.number)
            tree.add(Bin(target.room - n_items * size, target.number))
            n_placed += n_items


def pack_to_capacity(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack a histogram of item sizes into bins of ``capacity``, opened as needed. Oversized items each get a bin."""
    return list(_pack_best_fit_decreasing(histogram, capacity, None))


def pack_evenly(histogram: Mapping[int, int], n_bins: int) -> list[Placement]:
    """Pack items into ``n_bins`` bins, each with an equal share of the total size as its capacity.

    Items that fit in no bin go to the emptiest one. An item larger than an equal share gets its own bin, and the
    capacity is recomputed over the remaining items and bins.
    """
    remaining_size = sum(size * count for size, count in histogram.items())
    remaining_bins = n_bins
    for size, count in sorted(histogram.items(), reverse=True):
        if size * remaining_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_bins = remaining_bins - count
    return list(
        _pack_best_fit_decreasing(histogram, remaining_size // remaining_bins, n_bins)
    )
