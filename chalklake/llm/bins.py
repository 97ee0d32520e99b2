"""In-memory bin packing within a single task. A bin is a list of indices into `sizes`."""

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        position = bisect_left(open_bins, (sizes[item], 0))
        free_space, bin_index = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_index))
    return bins


def improve_by_swaps(
    bins: Sequence[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Swap items between partially filled bins until no swap increases the sum of squared bin loads.

    A swap exchanges one or two items for up to two items of smaller total size. This shifts load
    toward fuller bins, and bins that become empty are dropped.
    """
    search = _SwapSearch(bins, sizes, capacity)
    while sum(search.give_from(bin_index) for bin_index in search.emptiest_first()):
        pass
    return [items for items in search.bins if items]


class _SwapSearch:
    """Local search state. Indexes bins by the free space they would have after removing up to two items."""

    def __init__(self, bins: Sequence[Bin], sizes: Sequence[int], capacity: int):
        self.bins = [list(items) for items in bins]
        self._sizes = sizes
        self._capacity = capacity
        self._gaps: dict[int, int] = {}
        self._handfuls: dict[int, dict[int, tuple[int, ...]]] = {}
        self._by_room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        for bin_index in range(len(bins)):
            self._enter(bin_index)

    def emptiest_first(self) -> list[int]:
        return sorted(
            self._gaps, key=lambda bin_index: (-self._gaps[bin_index], bin_index)
        )

    def give_from(self, donor: int) -> int:
        """Apply swaps that reduce the donor bin's load, highest gain first, and return the number of swaps."""
        swap_count = 0
        while swaps := [
            swap
            for size in self._handfuls.get(donor, ())
            if (swap := self._tightest(donor, size))
        ]:
            _, outgoing_size, receiver, incoming_size = max(swaps)
            outgoing = self._handfuls[donor][outgoing_size]
            incoming = self._handfuls[receiver][incoming_size]
            self._replace(donor, outgoing, incoming)
            self._replace(receiver, incoming, outgoing)
            swap_count += 1
        return swap_count

    def _tightest(
        self, donor: int, outgoing_size: int
    ) -> tuple[int, int, int, int] | None:
        """Find the swap that minimizes the receiver's free space. Its new load must exceed the donor's current load."""
        for space in range(outgoing_size, outgoing_size + self._gaps[donor]):
            for incoming_size, receiver in self._by_room[space]:
                if incoming_size >= outgoing_size:
                    break
                if receiver != donor:
                    return (
                        (outgoing_size - incoming_size)
                        * (self._gaps[donor] - space + outgoing_size),
                        outgoing_size,
                        receiver,
                        incoming_size,
                    )
        return None

    def _replace(
        self, bin_index: int, outgoing: tuple[int, ...], incoming: tuple[int, ...]
    ) -> None:
        free_space = self._gaps.pop(bin_index)
        for size in self._handfuls.pop(bin_index):
            entries = self._by_room[free_space + size]
            del entries[bisect_left(entries, (size, bin_index))]
        self.bins[bin_index] = [
            item for item in self.bins[bin_index] if item not in outgoing
        ] + list(incoming)
        self._enter(bin_index)

    def _enter(self, bin_index: int) -> None:
        items, sizes = self.bins[bin_index], self._sizes
        free_space = self._capacity - sum(sizes[item] for item in items)
        if free_space and items:
            pairs = {
                sizes[first] + sizes[second]: (first, second)
                for first, second in combinations(items, 2)
            }
            self._gaps[bin_index] = free_space
            self._handfuls[bin_index] = (
                pairs | {sizes[item]: (item,) for item in items} | {0: ()}
            )
            for size in self._handfuls[bin_index]:
                insort(self._by_room[free_space + size], (size, bin_index))
