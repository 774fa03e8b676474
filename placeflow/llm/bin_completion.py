"""Bin packing for a bounded group of lengths using bin completion (Korf, 2002).

The search fills one bin at a time, starting from the largest remaining item and trying only undominated completions,
fullest first. A branch is pruned once its wasted space rules out beating the incumbent. Best-fit decreasing provides
the initial incumbent and extends the deepest partial solutions into further candidates.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

Bins = list[list[int]]


def best_fit(lengths: list[int], capacity: int) -> Bins:
    """Pack with best-fit decreasing: place each length, longest first, in the fullest bin that can hold it."""
    bins = []
    bins_by_space = defaultdict(list)
    space_mask = 0
    for length in sorted(lengths, reverse=True):
        if fit_mask := space_mask >> length:
            free_space = length + _lowest_bit(fit_mask)
            target_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_space[free_space - length].append(target_bin)
        space_mask |= 1 << (free_space - length)
    return bins


def bin_count_lower_bound(lengths: list[int], capacity: int) -> int:
    """Return the wasted-space lower bound: space left by large items is wasted unless enough small items fit in it."""
    counts, waste, balance = Counter(lengths), 0, 0
    for free_space in range((capacity + 1) // 2):
        balance += free_space * (counts[capacity - free_space] - counts[free_space])
        waste = max(waste, balance)
    return -(-(sum(lengths) + waste) // capacity)


def complete_bins(lengths: list[int], capacity: int, steps: int) -> Bins:
    """Return the best packing found within a search budget of `steps`.

    The result is optimal if the search finishes, and never worse than best-fit decreasing.
    """
    if lengths and not 0 < min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    return _BinCompletionSearch(lengths, capacity, steps).run()


class _BinCompletionSearch:
    """Depth-first branch and bound. Generators remove items from `stock` before yielding and restore them on resume."""

    def __init__(self, lengths: list[int], capacity: int, steps: int):
        self.capacity = capacity
        self.steps = steps
        self.total = sum(lengths)
        self.incumbent = best_fit(lengths, capacity)
        self.floor = bin_count_lower_bound(lengths, capacity)
        self.stock = Counter(lengths)
        self.in_stock = sum(1 << length for length in self.stock)

    def run(self) -> Bins:
        bins = []
        stack = [self._fillings(0)]
        max_depth = 0
        while stack and len(self.incumbent) > self.floor and self.steps > 0:
            del bins[len(stack) - 1 :]
            completion, total_waste = next(stack[-1], (None, 0))
            if completion:
                bins.append(completion)
            else:
                stack.pop()
            if completion and self.in_stock and self.steps > 0:
                stack.append(self._fillings(total_waste))
            elif len(bins) > max_depth or not self.in_stock:
                max_depth = len(bins)
                candidate = bins + best_fit(list(self.stock.elements()), self.capacity)
                self.steps -= self.stock.total()
                self.incumbent = min(self.incumbent, candidate, key=len)
        return self.incumbent

    def _fillings(self, prior_waste: int) -> Iterator[tuple[list[int], int]]:
        """Yield each undominated bin containing the largest remaining item, along with the cumulative waste."""
        largest = self.in_stock.bit_length() - 1
        self._restock(largest, -1)
        free_space = self.capacity - largest
        smallest = _lowest_bit(self.in_stock) if self.in_stock else free_space + 1
        for target_sum in (*range(free_space, smallest - 1, -1), 0):
            waste = free_space - target_sum
            if (
                self.steps <= 0
                or prior_waste + waste
                > (len(self.incumbent) - 1) * self.capacity - self.total
            ):
                break
            for subset in self._subsets(target_sum, largest):
                if not self._is_dominated(subset, waste):
                    yield [largest, *subset], prior_waste + waste
        self._restock(largest, 1)

    def _subsets(self, target_sum: int, max_length: int) -> Iterator[list[int]]:
        """Yield multisets of remaining lengths up to `max_length` that sum to `target_sum`, longest items first."""
        if not target_sum:
            yield []
            return
        self.steps -= 1
        candidate_mask = self.in_stock & ((2 << min(target_sum, max_length)) - 1)
        if candidate_mask:
            # A length must either equal the target sum or leave room for the smallest item.
            candidate_mask &= (1 << target_sum) | (
                (2 << (target_sum - _lowest_bit(candidate_mask))) - 1
            )
        while candidate_mask and self.steps > 0:
            length = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << length
            for count in range(min(self.stock[length], target_sum // length), 0, -1):
                self._restock(length, -count)
                for rest in self._subsets(target_sum - count * length, length - 1):
                    yield [length] * count + rest
                self._restock(length, count)

    def _is_dominated(self, subset: list[int], waste: int) -> bool:
        """Check if a remaining item could be added, or replace several items or a shorter one, without overflow."""
        subset_sums, dominating_mask = 1, 1
        for length in subset:
            dominating_mask |= (subset_sums - 1) << length
            subset_sums |= subset_sums << length
        total_shift = 0
        while total_shift < waste:
            shift = min(total_shift + 1, waste - total_shift)
            dominating_mask |= subset_sums << shift
            subset_sums |= subset_sums << shift
            total_shift += shift
        return bool(dominating_mask & self.in_stock)

    def _restock(self, length: int, delta: int) -> None:
        old_count = self.stock[length]
        self.stock[length] = old_count + delta
        if not old_count or not old_count + delta:
            self.in_stock ^= 1 << length


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
