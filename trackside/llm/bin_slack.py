"""Minimum bin slack packing (Gupta and Ho 1999, Fleszar and Hindi 2002) over a histogram of lengths.

Runtime depends on the bin capacity and the number of distinct lengths, and is nearly independent of the item count.
"""

from collections import Counter
from collections.abc import Iterator, Mapping


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the counts of ``available`` lengths that best fill ``capacity``, preferring lengths listed first.

    Bit ``n`` of ``reachable`` is set if some subset sums to ``n``. Counts are split into chunks of 1, 2, 4 and so on.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        remaining = min(count, capacity // length)
        chunk_size = 1
        while remaining:
            chunk_size = min(chunk_size, remaining)
            steps.append((length, chunk_size, reachable))
            reachable |= reachable << length * chunk_size & capacity_mask
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, chunk_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += chunk_size
            total -= length * chunk_size
    return selected


def plan_packing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (packing pattern, window count) pairs that cover every item in ``histogram`` exactly once.

    Each pattern starts with the longest remaining length, saving short items to fill gaps in later windows.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter({longest: 1}) + solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        num_windows = min(
            remaining[length] // count for length, count in pattern.items()
        )
        yield pattern, num_windows
        for length, count in pattern.items():
            remaining[length] -= count * num_windows
            if not remaining[length]:
                del remaining[length]
