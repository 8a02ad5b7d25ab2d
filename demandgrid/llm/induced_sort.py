"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

The method follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).

A suffix is *L-type* if it is larger than the next suffix in the text and *S-type* otherwise. An *LMS* (leftmost S-type)
suffix, called a valley in method names, is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes,
an upward scan sorts all L-type suffixes: each suffix popped from the priority queue pushes its predecessor in the text.
A downward scan then does the same for the S-type suffixes. Each queued tuple carries its LCP with the previous tuple of
the same symbol, which is one more than the minimum LCP between the two suffixes that induced them. The LMS suffixes
are sorted recursively, using a reduced text of at most half the length with one symbol per *LMS substring* (the span
from one LMS position to the next).

Arrays that grow with the text are allocated through an :class:`ArrayAllocator` and processed one block at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from demandgrid.llm.batches import blocks, run_start_mask
from demandgrid.llm.external_memory import BucketQueue, ArrayAllocator

# Scan order of suffixes with the same first symbol: induced from an earlier bucket, induced within their own bucket,
# then the seeds given as input to the scan.
_QUEUED, _CHAINED, _GIVEN = range(3)


class SuffixArray(NamedTuple):
    """Sorted suffix positions. ``common[i]`` is the LCP of suffixes ``i - 1`` and ``i``, with a zero at both ends."""

    positions: np.ndarray
    common: np.ndarray

    @classmethod
    def allocate(
        cls, allocator: ArrayAllocator, count: int, dtype: np.dtype
    ) -> SuffixArray:
        return cls(allocator.array(count, dtype), allocator.array(count + 1, dtype))

    def reversed(self) -> SuffixArray:
        return SuffixArray(self.positions[::-1], self.common[::-1])


def build_suffix_array(
    text: np.ndarray, alphabet_size: int, allocator: ArrayAllocator
) -> SuffixArray:
    """Build the suffix and LCP arrays of a text whose symbols are all less than ``alphabet_size``."""
    index_dtype = np.dtype(np.int32 if len(text) < 2**31 - 2 else np.int64)
    if len(text) < 2:
        return SuffixArray.allocate(allocator, len(text), index_dtype)
    level = _RecursionLevel(
        text, *_compute_buckets(text, alphabet_size, allocator), index_dtype, allocator
    )
    return level.induce(level.sorted_valleys(), with_common=True)


class _RecursionLevel(NamedTuple):
    """The text at one recursion level, with the bucket layout for its queues."""

    text: np.ndarray
    edges: np.ndarray
    capacities: np.ndarray
    index: np.dtype
    space: ArrayAllocator

    def induce(self, lms_suffixes: SuffixArray, with_common: bool) -> SuffixArray:
        l_suffixes = _InductionScan(self, upward=True, with_common=with_common).run(
            lms_suffixes
        )
        return (
            _InductionScan(self, upward=False, with_common=with_common)
            .run(l_suffixes.reversed())
            .reversed()
        )

    def sorted_valleys(self) -> SuffixArray:
        lms_positions = self._valleys()
        reduced_text, num_distinct = self._name_stretches(lms_positions)
        if num_distinct < len(lms_positions):
            reduced_sa = build_suffix_array(reduced_text, num_distinct, self.space)
        else:
            reduced_sa = SuffixArray.allocate(
                self.space, len(lms_positions), self.index
            )
            for block in blocks(len(lms_positions), self.space.block):
                reduced_sa.positions[reduced_text[block]] = np.arange(
                    block.start, block.stop
                )

        # The LCP of adjacent suffixes spans their shared LMS substrings plus a prefix of the first pair that differs.
        sorted_lms = SuffixArray.allocate(self.space, len(lms_positions), self.index)
        sorted_lms.positions[:1] = lms_positions[reduced_sa.positions[:1]]
        for block in blocks(len(lms_positions) - 1, self.space.block):
            left = reduced_sa.positions[block]
            right = reduced_sa.positions[1:][block]
            reduced_lcp = reduced_sa.common[1:][block]
            sorted_lms.positions[1:][block] = start = lms_positions[right]
            mismatch_start = lms_positions[right + reduced_lcp]
            sorted_lms.common[1:][block] = (
                mismatch_start
                - start
                + _common_prefix_lengths(
                    self.text, lms_positions[left + reduced_lcp], mismatch_start
                )
            )
        return sorted_lms

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions in text order: where the symbol decreases and its next change is an increase."""
        text = self.text
        lms_positions = self.space.array(len(text) // 2, self.index)
        count = 0
        change_points = np.zeros(0, np.int64)
        for block in blocks(len(text) - 1, self.space.block):
            change_points = np.append(
                change_points[-1:],
                np.flatnonzero(text[block] != text[1:][block]) + block.start + 1,
            )
            is_decrease = text[change_points] < text[change_points - 1]
            block_lms = change_points[:-1][is_decrease[:-1] & ~is_decrease[1:]]
            lms_positions[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        return lms_positions[:count]

    def _name_stretches(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct LMS substrings."""
        text, allocator = self.text, self.space
        # The 1-based id of each LMS position, and where its substring ends. The last one ends past the text.
        lms_ids = allocator.array(len(text), self.index)
        ends = allocator.array(len(lms_positions), self.index)
        for block in blocks(len(lms_positions), allocator.block):
            lms_ids[lms_positions[block]] = np.arange(block.start + 1, block.stop + 1)
        ends[:-1], ends[-1:] = lms_positions[1:], len(text)

        # Inducing from LMS suffixes sorted only by their first symbol is enough to sort the LMS substrings.
        partially_sorted = self.induce(
            self._by_first_symbol(lms_positions), with_common=False
        ).positions
        ranks = allocator.array(len(lms_positions), self.index)
        max_rank = 0
        lms_order = np.zeros(0, self.index)
        for block in blocks(len(text), 2 * allocator.block):
            block_ids = lms_ids[partially_sorted[block]]
            lms_order = np.append(lms_order[-1:], block_ids[block_ids > 0] - 1)
            starts = lms_positions[lms_order]
            lengths = ends[lms_order] - starts + 1
            is_new = lengths[:-1] != lengths[1:]
            same_length = np.flatnonzero(~is_new)
            is_new[same_length] = (
                _common_prefix_lengths(
                    text,
                    starts[same_length],
                    starts[same_length + 1],
                    lengths[same_length],
                )
                < lengths[same_length]
            )
            ranks[lms_order[1:]] = max_rank + np.cumsum(is_new)
            max_rank += int(is_new.sum())
        return ranks, max_rank + 1

    def _by_first_symbol(self, positions: np.ndarray) -> SuffixArray:
        queue = BucketQueue(
            self.space, self.edges, self.capacities, [self.text.dtype, self.index]
        )
        for block in blocks(len(positions), self.space.block):
            symbols = self.text[positions[block]]
            order = _stable_argsort(symbols)
            queue.push(symbols[order], positions[block][order])
        sorted_suffixes = SuffixArray.allocate(self.space, len(positions), self.index)
        count = 0
        for bucket in range(len(self.capacities)):
            while queue.waiting(bucket):
                _, popped = queue.pop(bucket)
                sorted_suffixes.positions[count : count + len(popped)] = popped
                count += len(popped)
        return sorted_suffixes


class _InductionScan:
    """One induced-sorting pass. A downward scan runs as an upward scan over keys that reverse the symbol order."""

    def __init__(self, level: _RecursionLevel, upward: bool, with_common: bool):
        self.text = level.text
        self.space = level.space
        self.upward = upward
        self.with_common = with_common
        self.top = int(level.edges[-1]) - 1
        self.edges = level.edges if upward else level.edges[-1] - level.edges[::-1]
        self.capacities = level.capacities if upward else level.capacities[::-1]
        self.queue = BucketQueue(
            self.space,
            self.edges,
            self.capacities,
            [self.text.dtype, level.index, level.index],
        )
        self.output = SuffixArray.allocate(self.space, len(self.text), level.index)
        self.written = 0

        # A logical clock that counts scanned suffixes (the empty suffix is at 1), and when each key was last induced.
        self.now, self.induced_at = 2, self.space.array(self.top + 1, level.index)
        # Monotonic stack of the LCP values with no smaller value after them, and their timestamps.
        self.lows = np.zeros(0, level.index)
        self.low_times = np.zeros(0, np.int64)

    def keys_at(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.text.take(positions)
        return symbols if self.upward else self.top - symbols

    def run(self, seeds: SuffixArray) -> SuffixArray:
        """Return the induced suffixes. A downward scan also includes the seeds and returns them in descending order."""
        if self.upward:
            last_position = np.array([len(self.text) - 1])
            self.queue.push(self.keys_at(last_position), last_position, np.zeros(1))
            self.induced_at[self.keys_at(last_position)] = 1

        start = 0
        for bucket, end_key in enumerate(self.edges[1:].tolist()):
            stop = bisect_left(
                seeds.positions,
                end_key,
                start,
                key=lambda position: int(self.keys_at(position)),
            )
            positions = seeds.positions[start:stop]
            lcp = seeds.common[start:stop]
            start = stop
            if self.capacities[bucket] <= self.space.block:
                self._leave_small_bucket(
                    self.queue.pop(bucket), positions, lcp, end_key
                )
            else:
                self._leave_large_bucket(bucket, positions, lcp, end_key)
        return SuffixArray(
            self.output.positions[: self.written],
            self.output.common[: self.written + 1],
        )

    def _leave_large_bucket(
        self, bucket: int, seeds: np.ndarray, seed_lcp: np.ndarray, end_key: int
    ) -> None:
        """Drain a single-key bucket in FIFO order, including the suffixes it induces into itself."""
        positions = seeds[:0]
        while self.queue.waiting(bucket):
            keys, positions, lcp = self.queue.pop(bucket)
            self._induce_from(positions, lcp, int(keys[0]))
            self._write(positions, lcp)
        for block in blocks(len(seeds), self.space.block):
            lcp = seed_lcp[block].copy()
            if block.start == 0 and len(positions):
                lcp[:1] = _common_prefix_lengths(self.text, positions[-1:], seeds[:1])
            self._induce_from(seeds[block], lcp, end_key)
            if not self.upward:
                self._write(seeds[block], lcp)

    def _leave_small_bucket(
        self,
        queued: list[np.ndarray],
        seeds: np.ndarray,
        seed_lcp: np.ndarray,
        end_key: int,
    ) -> None:
        """Drain a bucket that fits in one block.

        It may have thousands of keys, so the suffixes it would induce into itself are sorted in a single batch.
        """
        keys = [np.append(queued[0], self.keys_at(seeds))]
        positions = [np.append(queued[1], seeds)]
        num_roots = len(positions[0])
        if not num_roots:
            return
        successors = [np.arange(num_roots)]
        num_visited = 0
        min_key = keys[0].astype(np.int64) + (successors[0] >= len(queued[0]))
        while len(min_key):
            prev_key = self.keys_at(positions[-1] - 1)
            extendable = np.flatnonzero(
                (prev_key >= min_key) & (prev_key < end_key) & (positions[-1] > 0)
            )
            successors.append(num_visited + extendable)
            num_visited += len(prev_key)
            positions.append(positions[-1][extendable] - 1)
            keys.append(min_key := prev_key[extendable])

        kinds = np.repeat(
            [_QUEUED, _GIVEN, _CHAINED],
            [len(queued[0]), len(seeds), num_visited - num_roots],
        )
        chains = _SuffixChains(np.concatenate(keys), kinds, np.concatenate(successors))
        positions = np.concatenate(positions)
        lcp = np.concatenate(
            [queued[2], seed_lcp, np.zeros(num_visited - num_roots, seed_lcp.dtype)]
        )
        if self.with_common:
            lcp = chains.common_prefixes(self.text, positions, lcp)
        positions = positions[chains.order]

        self._induce_from(positions, lcp, end_key)
        output_indices = (
            np.flatnonzero(kinds[chains.order] != _GIVEN)
            if self.upward
            else slice(None)
        )
        self._write(positions[output_indices], lcp[output_indices])

    def _induce_from(
        self, positions: np.ndarray, lcp: np.ndarray, min_key: int
    ) -> None:
        """Enqueue each suffix's predecessor in the text if its key is at least ``min_key``."""
        keys = self.keys_at(positions - 1)
        inducers = np.flatnonzero((keys >= min_key) & (positions > 0))
        inducers = inducers[_stable_argsort(keys[inducers])]
        keys = keys[inducers]
        lcp_fields = (
            [self._induced_common(keys, inducers, lcp)] if self.with_common else []
        )
        self.queue.push(keys, positions[inducers] - 1, *lcp_fields)

    def _induced_common(
        self, keys: np.ndarray, inducers: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return one plus the minimum LCP since the previous inducer of the same key, or 0 if there was none."""
        values = np.append(self.lows, lcp)
        stops = inducers + (len(self.lows) + 1)
        starts = np.roll(stops, 1)
        run_starts = np.flatnonzero(run_start_mask(keys))
        last_induced_at = self.induced_at[keys[run_starts]]
        starts[run_starts] = np.searchsorted(self.low_times, last_induced_at, "right")
        induced_lcp = _range_minima(values, starts, stops) + 1
        induced_lcp[run_starts[last_induced_at == 0]] = 0

        self.induced_at[keys[run_starts]] = (
            self.now + inducers[np.roll(run_starts, -1) - 1]
        )
        stays_on_stack = run_start_mask(np.minimum.accumulate(values[::-1]))[::-1]
        self.lows = values[stays_on_stack]
        self.low_times = np.append(self.low_times, self.now + np.arange(len(lcp)))[
            stays_on_stack
        ]
        self.now += len(lcp)
        return induced_lcp

    def _write(self, positions: np.ndarray, lcp: np.ndarray) -> None:
        write_slice = slice(self.written, self.written + len(positions))
        self.output.positions[write_slice] = positions
        if self.with_common:
            self.output.common[write_slice] = lcp
        self.written = write_slice.stop


class _SuffixChains:
    """Sorts the suffixes of a small bucket.

    Queued and seed suffixes are already sorted within their kind. A chained suffix is followed in the text by its
    successor in the same bucket, so ties between chained suffixes are broken by prefix doubling along those links.
    """

    def __init__(self, keys: np.ndarray, kinds: np.ndarray, successors: np.ndarray):
        self.keys, self.kinds = keys, kinds
        self.labels = 3 * keys.astype(np.int64) + kinds
        self.order = np.argsort(self.labels, kind="stable")
        # Step n holds ranks that are equal when the first 2^n keys match, and jump pointers that skip those keys.
        self.steps: list[tuple[np.ndarray, np.ndarray]] = []

        ranks = np.empty(len(keys), np.int64)
        ranks[self.order] = np.arange(len(keys))
        unresolved = np.flatnonzero(kinds[self.order] == _CHAINED)
        sort_keys = self.labels[self.order[unresolved]]
        while len(unresolved):
            is_run_start = run_start_mask(sort_keys)
            ranks = ranks.copy()
            ranks[self.order[unresolved]] = np.maximum.accumulate(
                unresolved * is_run_start
            )
            self.steps.append((ranks, successors))

            unresolved = unresolved[~(is_run_start & np.roll(is_run_start, -1))]
            tied = self.order[unresolved]
            sort_keys = ranks[tied] * len(keys) + ranks[successors[tied]]
            refined_order = np.argsort(sort_keys)
            self.order[unresolved], sort_keys = (
                tied[refined_order],
                sort_keys[refined_order],
            )
            successors = successors[successors]

    def common_prefixes(
        self, text: np.ndarray, positions: np.ndarray, same_kind_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the LCP array in sorted order, given each suffix's LCP with the previous suffix of the same kind."""
        lcp = same_kind_lcp[self.order]
        kinds = self.kinds[self.order]
        unresolved = np.flatnonzero(
            ~run_start_mask(self.keys[self.order])
            & (run_start_mask(kinds) | (kinds == _CHAINED))
        )
        left = self.order[unresolved - 1]
        right = self.order[unresolved]
        match_lengths = np.zeros(len(unresolved), np.int64)
        for step, (ranks, jumps) in reversed(list(enumerate(self.steps))):
            same_rank = np.flatnonzero(ranks[left] == ranks[right])
            left[same_rank], right[same_rank] = (
                jumps[left[same_rank]],
                jumps[right[same_rank]],
            )
            match_lengths[same_rank] += 2**step
        same_label = self.labels[left] == self.labels[right]
        match_lengths[same_label] += _range_minima(
            same_kind_lcp, left[same_label] + 1, right[same_label] + 1
        )
        match_lengths[~same_label] += _common_prefix_lengths(
            text, positions[left[~same_label]], positions[right[~same_label]]
        )
        lcp[unresolved] = match_lengths
        return lcp


def _compute_buckets(
    text: np.ndarray, alphabet_size: int, allocator: ArrayAllocator
) -> tuple[np.ndarray, np.ndarray]:
    """Return bucket edges and sizes, such that each bucket has a single symbol or at most one block of suffixes."""
    counts = allocator.array(alphabet_size, np.int64)
    for block in blocks(len(text), allocator.block):
        np.add.at(counts, text[block], 1)
    offsets = allocator.array(alphabet_size + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    edges = [0]
    while edges[-1] < alphabet_size:
        edges.append(
            max(
                edges[-1] + 1,
                int(
                    np.searchsorted(
                        offsets, offsets[edges[-1]] + allocator.block, "right"
                    )
                )
                - 1,
            )
        )
    return np.array(edges), np.diff(offsets[edges])


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    if keys.itemsize == 1:
        return np.argsort(keys, kind="stable")
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:stop]`` using a sparse table. Ranges must be non-empty."""
    levels = np.frexp(stops - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )


def _common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Compute LCPs by direct comparison, for suffixes known to diverge within one LMS substring or symbol run."""
    remaining = len(text) - np.maximum(left, right)
    limits = remaining if limits is None else np.minimum(remaining, limits)
    lcp = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(limits > 0)
    depth = 0
    while len(active_pairs):
        active_pairs = active_pairs[
            text[depth:].take(left[active_pairs])
            == text[depth:].take(right[active_pairs])
        ]
        depth += 1
        lcp[active_pairs] = depth
        active_pairs = active_pairs[limits[active_pairs] > depth]
    return lcp
