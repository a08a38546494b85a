"""Bin packing for one bounded group of lengths: best-fit decreasing, followed by a swap-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from heapq import heappop, heappush
from itertools import combinations, groupby, islice

# Items that move together in a swap, as indices into the list of lengths.
Items = tuple[int, ...]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        best_fit = bisect_left(bins_by_free_space, (lengths[item], 0))
        if best_fit == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = bins_by_free_space.pop(best_fit)
        bins[bin_idx].append(item)
        insort(bins_by_free_space, (free_space - lengths[item], bin_idx))
    return bins


class SwapSearch:
    """Local search that swaps items between underfull bins until no swap increases the sum of squared bin loads.

    A swap replaces up to two items in a target bin with one or two from a donor bin. Moving a net length ``gain``
    increases the sum if and only if the target ends up fuller than the donor was, which tends to empty light bins.
    """

    def __init__(
        self, bins: list[list[int]], lengths: list[int], capacity: int
    ) -> None:
        self._bins = [list(items) for items in bins]
        self._lengths = lengths
        self._capacity = capacity
        self._fills = [0] * len(bins)
        self._offers: list[dict[int, Items]] = [{} for _ in bins]
        # For each total length, a min-heap of the bins that can donate it, by load. Entries go stale as bins change.
        self._givers: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        for bin_idx in range(len(bins)):
            self._update(bin_idx)

    def run(self) -> list[list[int]]:
        """Run the search to convergence and return the non-empty bins."""
        improved = True
        while improved:
            improved = False
            for target in sorted(
                range(len(self._bins)), key=lambda bin_idx: -self._fills[bin_idx]
            ):
                while self._improve(target):
                    improved = True
        return [items for items in self._bins if items]

    def _improve(self, target: int) -> bool:
        """Apply the improving swap that adds the most load to ``target``, and return whether one was found."""
        load = self._fills[target]
        candidates = self._offers[target]
        for gain in range(self._capacity - load if candidates else 0, 0, -1):
            for outgoing_length in candidates:
                if not self._givers[outgoing_length + gain]:
                    continue
                donor = self._emptiest_giver(outgoing_length + gain, target)
                if donor is not None and self._fills[donor] < load + gain:
                    incoming = self._offers[donor][outgoing_length + gain]
                    self._update(target, candidates[outgoing_length], incoming)
                    self._update(donor, incoming, candidates[outgoing_length])
                    return True
        return False

    def _emptiest_giver(self, total_length: int, target: int) -> int | None:
        heap = self._givers[total_length]
        target_entry = None
        best_donor = None
        while heap and best_donor is None:
            load, donor = heap[0]
            if load != self._fills[donor] or total_length not in self._offers[donor]:
                heappop(heap)
            elif donor == target:
                target_entry = heappop(heap)
            else:
                best_donor = donor
        if target_entry:
            heappush(heap, target_entry)
        return best_donor

    def _update(self, bin_idx: int, outgoing: Items = (), incoming: Items = ()) -> None:
        lengths = self._lengths
        items = self._bins[bin_idx] = [
            item for item in self._bins[bin_idx] if item not in outgoing
        ] + list(incoming)
        load = self._fills[bin_idx] = sum(lengths[item] for item in items)
        candidates = self._offers[bin_idx] = {}
        if 0 < load < self._capacity:
            # Equal-length items are interchangeable, so keep two of each to limit candidates in bins of short items.
            by_length = groupby(
                sorted(items, key=lengths.__getitem__), lengths.__getitem__
            )
            items = [item for _, group in by_length for item in islice(group, 2)]
            candidates[0] = ()
            candidates.update(
                {lengths[i] + lengths[j]: (i, j) for i, j in combinations(items, 2)}
            )
            candidates.update({lengths[item]: (item,) for item in items})
            for total_length in filter(None, candidates):
                heappush(self._givers[total_length], (load, bin_idx))
