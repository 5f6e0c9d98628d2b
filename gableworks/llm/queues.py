"""External-memory priority queues that spill sorted runs of rows to files (Sanders 2000).

Rows are pushed and popped in batches. Spill files are written once and read once, sequentially,
so any storage shared by the cluster can hold them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gableworks.sources.files import read_bytes, resolve_filesystem, write_file

_FAN_IN = 64
_PAGES_PER_BATCH = 4


class SpillStorage:
    """Per-task batch storage that uses half of ``memory_bytes``, then spills to a new directory in ``parent_dir``.

    The other half is reserved for the batch being processed and for each run's read buffer.
    """

    def __init__(self, parent_dir: str, memory_bytes: int) -> None:
        self.batch_bytes = max(memory_bytes // 128, 1)
        self.n_files = 0
        self._room = memory_bytes // 2
        self._own_folder = f"{parent_dir}/queues-{uuid.uuid4().hex}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self.n_files:
            fs, path = resolve_filesystem(self._own_folder)
            fs.delete_dir(path)

    def park(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Buffer the batch, or spill it if it does not fit, and return a single-use iterator over its pages."""
        n_bytes = batch.nbytes
        if n_bytes <= self._room:
            self._room -= n_bytes
            return self._from_memory(batch, n_bytes)
        step = max(len(batch) * self.batch_bytes // (n_bytes * _PAGES_PER_BATCH), 1)
        return self._from_files(
            [self._write(batch.slice(i, step)) for i in range(0, len(batch), step)],
            batch.schema,
        )

    def _write(self, page: pa.RecordBatch) -> str:
        self.n_files += 1
        write_file(location := f"{self._own_folder}/{self.n_files}", [page.serialize()])
        return location

    def _from_memory(
        self, batch: pa.RecordBatch, n_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        yield batch
        self._room += n_bytes

    @staticmethod
    def _from_files(
        spill_files: list[str], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        for location in spill_files:
            page = pa.ipc.read_record_batch(pa.py_buffer(read_bytes(location)), schema)
            fs, path = resolve_filesystem(location)
            fs.delete_file(path)
            yield page


def _sort_by_priority(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and stably sort them by ``priority``.

    Binary keys use Arrow, which compares bytes quickly. Other keys use NumPy, which merges presorted input quickly.
    """
    combined = pa.concat_batches(batches)
    if pa.types.is_binary(combined["priority"].type):
        return combined.take(pc.sort_indices(combined["priority"]))
    return pc.take(
        combined,
        np.argsort(combined["priority"].to_numpy(), kind="stable"),
        boundscheck=False,
    )


class _SortedRun:
    """A sorted run with only its leading rows buffered. ``level`` is the number of merge passes that produced it."""

    def __init__(self, pages: Iterable[pa.RecordBatch], level: int) -> None:
        self.level = level
        self.goes_on = True
        self.row_bytes = 1.0
        self.keys = np.empty(0)
        self._pages, self._front = iter(pages), []

    def refill(self, min_bytes: float) -> bool:
        """Read pages until the buffer holds ``min_bytes`` or the run ends. Return whether any rows remain."""
        while self.goes_on and len(self.keys) * self.row_bytes < min_bytes:
            page = next(self._pages, None)
            self.goes_on = page is not None
            if batches := [batch for batch in (*self._front, page) if batch]:
                buffer = pa.concat_batches(batches) if self._front else page
                self._front, self.row_bytes = [buffer], buffer.nbytes / len(buffer)
                self.keys = buffer["priority"].to_numpy(zero_copy_only=False)
        return len(self.keys) > 0

    def take(self, count: int) -> pa.RecordBatch:
        """Remove and return the first ``count`` buffered rows."""
        [buffer] = self._front
        self._front, self.keys = [buffer.slice(count)], self.keys[count:]
        return buffer.slice(0, count)


class ExternalPriorityQueue:
    """A min-priority queue keyed on an integer or binary ``priority`` column. Ties within a run keep their order."""

    def __init__(self, storage: SpillStorage) -> None:
        self._scratch = storage
        self._runs: list[_SortedRun] = []

    def push(self, batch: pa.RecordBatch) -> None:
        """Add a batch of rows, which need not be sorted."""
        self.add_run(self._scratch.park(_sort_by_priority([batch])))

    def add_run(self, pages: Iterable[pa.RecordBatch], level: int = 0) -> None:
        """Add a presorted run to be read lazily. Merge the runs at its level once there are ``_FAN_IN`` of them."""
        self._runs.append(_SortedRun(pages, level))
        if (
            len(level_runs := [run for run in self._runs if run.level == level])
            >= _FAN_IN
        ):
            merge_queue = ExternalPriorityQueue(self._scratch)
            merge_queue._runs, self._runs = level_runs, [
                run for run in self._runs if run.level != level
            ]
            self.add_run(
                chain(*map(self._scratch.park, merge_queue.drain())), level + 1
            )

    def least(self) -> int | bytes | None:
        """Peek at the minimum priority, or return ``None`` if the queue is empty."""
        buffer_bytes = self._scratch.batch_bytes / _PAGES_PER_BATCH / 2
        self._runs = [run for run in self._runs if run.refill(buffer_bytes)]
        return min((run.keys[0] for run in self._runs), default=None)

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Pop batches in ascending priority order until the queue is empty. Rows may be added between batches."""
        while self.least() is not None:
            runs = self._runs
            n_rows = self._scratch.batch_bytes / max(run.row_bytes for run in runs)
            stride = max(int(n_rows) // (4 * len(runs)), 1)
            sampled_keys = np.sort(
                np.concatenate([run.keys[stride - 1 :: stride] for run in runs])
            )
            limits = [
                *sampled_keys[int(n_rows) // stride :][:1],
                *(run.keys[-1] for run in runs if run.goes_on),
            ]
            limit = np.array(
                [min(limits, default=max(run.keys[-1] for run in runs))],
                sampled_keys.dtype,
            )
            counts = [run.keys.searchsorted(limit, "right")[0] for run in runs]
            yield _sort_by_priority(
                [run.take(count) for run, count in zip(runs, counts) if count]
            )

    def pop_below(self, limit: int) -> pa.RecordBatch | None:
        """Pop all rows with a priority below ``limit``, or return ``None`` if there are none.

        The popped rows must fit in memory.
        """
        batches = []
        while (min_priority := self.least()) is not None and min_priority < limit:
            batches += [run.take(run.keys.searchsorted(limit)) for run in self._runs]
        return _sort_by_priority(batches) if batches else None
