"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

A difference cover modulo ``PERIOD`` is a set of residues such that any two positions can be shifted into it by a common
offset of less than ``PERIOD``. The suffixes at covered positions (the sample) are ranked first. Two suffixes that share
their first ``PERIOD`` bytes can then be ordered by two rank lookups, however long their common prefix is. Suffixes can
therefore be sorted one bucket at a time, with only the text, the sample ranks and that bucket in memory.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bellfield.llm.batches import run_start_mask

# A perfect difference set: every non-zero residue modulo 73 is the difference of exactly one pair of these.
PERIOD = 73
DIFFERENCE_COVER = np.array([0, 1, 3, 7, 15, 31, 36, 54, 63])

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_IN_COVER = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_COVER_SHIFT = np.argmax(_IN_COVER[:, None] & _IN_COVER[None, :], axis=2).astype(
    np.uint8
)


def _group_start_indices(is_group_start: np.ndarray) -> np.ndarray:
    """Return the start index of each element's group."""
    return np.maximum.accumulate(
        np.where(is_group_start, np.arange(len(is_group_start)), 0)
    )


def _non_singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group has more than one member."""
    return ~(is_group_start & np.append(is_group_start[1:], True))


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte string. A suffix sorts before those that it is a prefix of."""

    def __init__(self, data: np.ndarray) -> None:
        self._size = len(data)
        padded = np.concatenate([data, np.zeros(PERIOD, dtype=np.uint8)])
        self._heads = sliding_window_view(padded, PERIOD)
        self._words = np.ndarray(len(data), ">u8", padded, strides=(1,))
        sample = (np.arange(0, len(data), PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        sample = sample[sample < len(data)]
        self._ranks = np.zeros(len(sample), dtype=np.int64)
        self._rank_sample(sample)

    def buckets(self, positions: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` as consecutive sorted buckets of at most ``bucket_size``."""
        rng = np.random.default_rng(0)
        pending = [positions] if len(positions) else []
        while pending:
            bucket = pending.pop()
            if len(bucket) <= bucket_size:
                yield self._sort(bucket)
                continue
            pivot_candidates = self._sort(
                rng.choice(bucket, min(len(bucket), 31), replace=False)
            )
            before_pivot = self._precede(
                bucket, pivot_candidates[len(pivot_candidates) // 2], bucket_size
            )
            pending += [bucket[~before_pivot], bucket[before_pivot]]

    def _head_strings(self, positions: np.ndarray) -> np.ndarray:
        return self._heads[positions].view(f"S{PERIOD}").ravel()

    def _sort_heads(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions sorted by their ``PERIOD``-byte prefix, and a mask of where that prefix changes."""
        words = self._words[positions].astype(np.uint64)
        order = np.argsort(words)
        positions = positions[order]
        is_group_start = run_start_mask(words[order])
        tied = np.flatnonzero(_non_singleton_mask(is_group_start))
        prefixes = self._head_strings(positions[tied])
        order = np.argsort(prefixes, kind="stable")
        positions[tied], is_group_start[tied] = positions[tied[order]], run_start_mask(
            prefixes[order]
        )
        return positions, is_group_start

    @staticmethod
    def _slots(positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(positions, PERIOD)
        return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[residues]

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of sample suffixes. Positions past the end rank below all others, the farthest lowest."""
        ranks = self._ranks.take(self._slots(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample by prefix doubling. Steps are multiples of the period, so shifted positions stay in the sample."""
        sample, is_group_start = self._sort_heads(sample)
        indices, step = np.arange(len(sample)), PERIOD
        while len(sample):
            ranks = indices[_group_start_indices(is_group_start)]
            self._ranks[self._slots(sample)] = ranks
            tied = _non_singleton_mask(is_group_start)
            sample, indices = sample[tied], indices[tied]
            keys = ranks[tied] * (self._size + step + 1) + self._rank(sample + step)
            order = np.argsort(keys)
            sample = sample[order]
            is_group_start = run_start_mask(keys[order])
            step = 2 * step

    def _rank_gap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first ``PERIOD`` bytes. The result is negative where ``left`` sorts first."""
        shift = _COVER_SHIFT[left % PERIOD, right % PERIOD]
        return self._rank(left + shift) - self._rank(right + shift)

    def _precede(
        self, positions: np.ndarray, pivot: np.int64, chunk_size: int
    ) -> np.ndarray:
        """Return a mask of the suffixes that sort before the pivot suffix."""
        words = self._words[positions]
        pivot_prefix = self._head_strings(np.array([pivot]))
        before_pivot = words < self._words[pivot]
        tied = np.flatnonzero(words == self._words[pivot])
        for chunk in np.split(tied, range(chunk_size, len(tied), chunk_size)):
            prefixes = self._head_strings(positions[chunk])
            has_lower_rank = self._rank_gap(positions[chunk], pivot) < 0
            before_pivot[chunk] = np.where(
                prefixes == pivot_prefix, has_lower_rank, prefixes < pivot_prefix
            )
        return before_pivot

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort one bucket by prefix, then break ties in all groups at once with a quicksort on sample ranks."""
        positions, is_group_start = self._sort_heads(positions)
        indices = np.arange(len(positions))
        rng = np.random.default_rng(0)
        while (tied := _non_singleton_mask(is_group_start)).any():
            indices = indices[tied]
            group_starts = np.flatnonzero(is_group_start[tied])
            members = positions[indices]
            sizes = np.diff(group_starts, append=len(indices))
            pivots = np.repeat(members[group_starts + rng.integers(sizes)], sizes)
            keys = np.repeat(3 * group_starts, sizes) + np.sign(
                self._rank_gap(members, pivots)
            )
            order = np.argsort(keys, kind="stable")
            positions[indices], is_group_start = members[order], run_start_mask(
                keys[order]
            )
        return positions


def mark_repeated_starts(
    data: np.ndarray, positions: np.ndarray, length: int, bucket_size: int = 1 << 15
) -> np.ndarray:
    """Return a per-byte mask of the given positions whose next ``length`` bytes also occur at another given position.

    Such suffixes are adjacent in the suffix array, so each is compared with its predecessor.
    """
    is_repeated = np.zeros(len(data), dtype=bool)
    windows = sliding_window_view(data, length)
    previous = positions[:0]
    for bucket in SuffixSorter(data).buckets(positions, bucket_size):
        bucket = np.concatenate([previous, bucket])
        candidates = np.flatnonzero(~run_start_mask(data[bucket + length - 1]))
        left = bucket[candidates - 1]
        right = bucket[candidates]
        previous = bucket[-1:]
        is_match = (windows[left] == windows[right]).all(axis=1)
        is_repeated[left[is_match]] = is_repeated[right[is_match]] = True
    return is_repeated
