"""Arrays and a priority queue that spill to disk when a task's memory budget is exhausted."""

from __future__ import annotations

import tempfile
import weakref
from collections.abc import Sequence

import numpy as np
from numpy.typing import DTypeLike

from demandgrid.llm.batches import counts_to_offsets


class ArrayAllocator:
    """Allocates zeroed arrays: in memory up to ``memory_bytes``, then as memory-mapped files in ``folder``.

    The files are anonymous, so they are deleted when the array is freed or the process exits. Callers should process
    the arrays ``block`` items at a time. If ``folder`` is None, everything stays in memory.
    """

    def __init__(self, folder: str | None, memory_bytes: int, block: int = 2**16):
        self.folder = folder
        self.free_bytes = memory_bytes
        self.block = block

    def array(self, length: int, dtype: DTypeLike) -> np.ndarray:
        num_bytes = length * np.dtype(dtype).itemsize
        if self.folder is not None and num_bytes > max(self.free_bytes, 0):
            with tempfile.TemporaryFile(dir=self.folder) as spill_file:
                return np.asarray(np.memmap(spill_file, dtype, "w+", shape=(length,)))
        array = np.zeros(length, dtype)
        self.free_bytes -= num_bytes
        weakref.finalize(array, self._give_back, num_bytes)
        return array

    def _give_back(self, num_bytes: int) -> None:
        self.free_bytes += num_bytes


class BucketQueue:
    """A monotone priority queue of tuples whose first field is an integer key. Equal keys are popped in FIFO order.

    Bucket ``b`` holds up to ``capacities[b]`` tuples with keys in ``[edges[b], edges[b + 1])``. It is a contiguous
    array range that is written and read sequentially. Each bucket must either fit in one block or have a single key.
    """

    def __init__(
        self,
        allocator: ArrayAllocator,
        edges: np.ndarray,
        capacities: np.ndarray,
        dtypes: Sequence[DTypeLike],
    ):
        self._block = allocator.block
        self._edges = edges
        self._heads = counts_to_offsets(capacities)[:-1]
        self._tails = self._heads.copy()
        self._fields = [
            allocator.array(int(capacities.sum()), dtype) for dtype in dtypes
        ]

    def push(self, *fields: np.ndarray) -> None:
        """Enqueue tuples, given as one array per field. They must already be sorted by key."""
        bounds = np.searchsorted(fields[0], self._edges)
        counts = np.diff(bounds)
        write_indices = np.repeat(self._tails - bounds[:-1], counts) + np.arange(
            len(fields[0])
        )
        for buffer, field in zip(self._fields, fields):
            buffer[write_indices] = field
        self._tails += counts

    def waiting(self, bucket: int) -> int:
        return int(self._tails[bucket] - self._heads[bucket])

    def pop(self, bucket: int) -> list[np.ndarray]:
        """Dequeue up to one block of tuples from the bucket and return one array per field, sorted by key."""
        read_slice = slice(
            self._heads[bucket],
            self._heads[bucket] + min(self.waiting(bucket), self._block),
        )
        self._heads[bucket] = read_slice.stop
        order = np.argsort(self._fields[0][read_slice], kind="stable")
        return [buffer[read_slice][order] for buffer in self._fields]
