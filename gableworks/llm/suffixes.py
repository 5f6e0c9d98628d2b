"""Build the suffix array and LCP array of one shard using external-memory induced sorting.

A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise. An S-type suffix that
follows an L-type suffix is *LMS* (leftmost S-type, called a "valley" in some names). LMS substrings are
named by rank, and the much shorter reduced text of those names is sorted recursively. One pass over a
priority queue induces all L-type suffixes from the sorted LMS suffixes, and a second pass induces all
S-type suffixes from the L-type ones (Nong et al. 2009; Bingmann et al. 2013).

The text is never accessed randomly. Each queued tuple carries the *chain* of symbols preceding its
suffix, and the range minima needed to compute its longest common prefix (``lcp``) once its neighbour is
known. A suffix's *key* is twice its first symbol, plus one if it is S-type.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gableworks.llm.arrays import RaggedArray, as_ragged_bytes, ragged_ranges
from gableworks.llm.queues import ExternalPriorityQueue, SpillStorage

_INFINITY = 1 << 30
# A tuple's priority packs its key in the high bits and the inducing batch's id in this many low bits.
_BATCH_BITS = 24
_BYTES_PER_SYMBOL = 8


class SuffixBatch(NamedTuple):
    """Consecutive sorted suffixes: start positions and LCP lengths with the previous and next suffix."""

    position: np.ndarray
    lcp_before: np.ndarray
    lcp_after: np.ndarray


class _InducedBatch(NamedTuple):
    """One batch of an induction pass. ``chains[chain_no]`` is a suffix's remaining chain for the next pass."""

    key: np.ndarray
    position: np.ndarray
    run: np.ndarray
    lcp: np.ndarray
    chain_no: np.ndarray
    chains: pa.Array


def _unpack_symbols(packed: pa.Array, kind: np.dtype) -> RaggedArray:
    data = as_ragged_bytes(packed)
    return RaggedArray(
        data.values.view(kind), data.bounds >> (kind.itemsize.bit_length() - 1)
    )


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Answer range minimum queries with the sparse table method. Empty ranges return ``_INFINITY``."""
    levels = np.frexp(ends - starts)[1].astype(np.uint8)
    order = np.argsort(levels, kind="stable")
    minima = np.full(len(levels), _INFINITY, np.int32)
    for level, (low, high) in enumerate(
        pairwise(np.cumsum(np.bincount(levels)).tolist())
    ):
        if half := 1 << level >> 1:
            values = np.minimum(values[:-half], values[half:])
        query_idx = order[low:high]
        minima[query_idx] = np.minimum(
            values[starts[query_idx]], values[ends[query_idx] - (1 << level)]
        )
    return minima


def _gap_starts(keys: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Return the index after the previous source with the same key, or 0. Input is sorted by key and source."""
    starts = np.zeros(len(keys), np.int64)
    np.multiply(sources[:-1] + 1, keys[1:] == keys[:-1], out=starts[1:])
    return starts


def _ranks(
    popped_keys: np.ndarray, induced_keys: np.ndarray, successors: np.ndarray
) -> np.ndarray:
    """Return the in-batch ranks of the sorted ``popped_keys``, followed by those of the ``induced_keys``.

    Suffixes induced within the batch that share a key are ordered by their successors. Those may be
    induced within the batch too, so prefix doubling is applied until no ties remain.
    """
    order = np.argsort(induced_keys)
    sort_keys = induced_keys[order]
    order = order + len(popped_keys)
    positions = np.arange(len(induced_keys)) + np.searchsorted(
        popped_keys, sort_keys, "right"
    )
    ranks = np.concatenate(
        [
            np.delete(np.arange(len(popped_keys) + len(induced_keys)), positions),
            positions,
        ]
    )
    lookahead = np.concatenate([np.arange(len(popped_keys)), successors])
    while True:
        is_group_start = np.diff(sort_keys, prepend=-1) != 0
        ranks[order] = np.maximum.accumulate(positions * is_group_start)
        if is_group_start.all():
            return ranks
        sort_keys = ranks[order] * len(ranks) + ranks[lookahead[order]]
        permutation = np.argsort(sort_keys, kind="stable")
        order = order[permutation]
        sort_keys = sort_keys[permutation]
        lookahead[order] = lookahead[lookahead[order]]


def _merge_self_induced(
    popped: dict[str, np.ndarray], induced: RaggedArray, batch_id: int
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Merge a batch with its self-induced suffixes, returning the sorted batch and each chain's new row index.

    ``source`` is the index of the inducing suffix for self-induced rows, and -1 for popped rows.
    """
    n_popped = len(popped["key"])
    owners = induced.owners
    indices = np.arange(len(induced.values))
    keys = induced.values.astype(np.int64)
    depth = induced.bounds[owners + 1] - indices
    successors = np.where(depth == 1, owners, n_popped + indices + 1)
    extends_run = keys >> 1 == np.concatenate([popped["key"], keys])[successors] >> 1
    run_end = np.minimum.accumulate(
        np.where(extends_run & (depth > 1), len(indices), indices)[::-1]
    )[::-1]
    ranks = _ranks(popped["key"], keys, successors)
    induced_columns = {
        "key": keys,
        "born": batch_id,
        "position": popped["position"][owners] - depth,
        "run": run_end - indices + 1 + extends_run[run_end] * popped["run"][owners],
        "head": _INFINITY,
        "tail": _INFINITY,
        "source": ranks[successors],
    }
    merged = {}
    for name, values in (popped | {"source": np.int64(-1)}).items():
        merged[name] = np.empty(len(ranks), values.dtype)
        merged[name][ranks[:n_popped]], merged[name][ranks[n_popped:]] = (
            values,
            induced_columns[name],
        )
    return (
        merged,
        ranks[
            np.where(
                induced.sizes > 0, n_popped + induced.bounds[:-1], np.arange(n_popped)
            )
        ],
    )


def _compute_lcp(
    batch: dict[str, np.ndarray],
    last_row: dict[str, np.ndarray],
    batch_minima: list[int],
) -> np.ndarray:
    """Compute each suffix's LCP with its predecessor. ``last_row`` is the previous batch's final suffix.

    For two induced suffixes with the same key, the LCP is one more than the minimum ``lcp`` between
    their sources, taken over the first one's ``tail``, the intervening ``batch_minima`` and the second
    one's ``head``. For an L-type and an S-type suffix with the same first symbol, it is the shorter
    ``run`` of that symbol.
    """
    key = batch["key"]
    batch_ids = batch["born"]
    run = batch["run"]
    previous = {
        name: np.concatenate([last_row[name], batch[name][:-1]]) for name in last_row
    }
    same_key = key == previous["key"]
    min_lcp = batch["head"].copy()
    cross_batch = np.flatnonzero(same_key & (batch_ids != previous["born"]))
    gap_minima = _range_min(
        np.array(batch_minima),
        previous["born"][cross_batch] + 1,
        batch_ids[cross_batch],
    )
    min_lcp[cross_batch] = np.minimum(
        np.minimum(min_lcp[cross_batch], previous["tail"][cross_batch]), gap_minima
    )
    boundary_lcp = np.minimum(run, previous["run"]) * (key >> 1 == previous["key"] >> 1)
    lcp = np.where(same_key, min_lcp + (key & 1 == 0), boundary_lcp)

    # The heads of self-induced suffixes depend on this batch's own LCPs, so propagate decreases until convergence.
    induced = np.flatnonzero(batch["source"] >= 0)
    starts = _gap_starts(key[induced], batch["source"][induced])[same_key[induced]]
    induced = induced[same_key[induced]]
    ends = batch["source"][induced] + 1
    pending = induced
    heads = _range_min(lcp, starts, ends)
    while len(decreased := np.flatnonzero(heads + 1 < lcp[pending])):
        updated = pending[decreased]
        lcp[updated] = heads[decreased] + 1
        low = np.searchsorted(updated, starts)
        high = np.searchsorted(updated, ends)
        affected = np.flatnonzero(low < high)
        pending = induced[affected]
        heads = _range_min(lcp[updated], low[affected], high[affected])
    return lcp


def _build_tuple_batch(
    priority: np.ndarray, position: np.ndarray, chains: pa.Array, **lengths: np.ndarray
) -> pa.RecordBatch:
    length_columns = {
        name: lengths.get(name, np.zeros(len(priority))).astype(np.int32)
        for name in ("run", "head", "tail")
    }
    return pa.record_batch(
        {"priority": priority, "position": position, "chain": chains, **length_columns}
    )


def _induce(
    seed_batches: Iterable[pa.RecordBatch],
    kind: np.dtype,
    flip_mask: int,
    storage: SpillStorage,
) -> Iterator[_InducedBatch]:
    """Run one induction pass, merging the sorted odd-key suffixes with the even-key suffixes that precede them.

    Chain keys are XORed with ``flip_mask`` so that both passes can use the same logic.
    """
    queue = ExternalPriorityQueue(storage)
    batch_minima = [0]
    queue.add_run(seed_batches, level=-1)
    last_row = dict.fromkeys(("key", "born", "run", "tail"), np.array([-1], np.int32))
    for rows in queue.drain():
        popped = {
            name: rows[name].to_numpy() for name in ("position", "run", "head", "tail")
        }
        priority = rows["priority"].to_numpy()
        popped |= {
            "key": priority >> _BATCH_BITS,
            "born": priority & ((1 << _BATCH_BITS) - 1),
        }
        chains = _unpack_symbols(rows["chain"], kind)
        keys = np.append(chains.values ^ flip_mask, kind.type(1))
        is_ready = keys & 1 == 0
        if (min_priority := queue.least()) is not None:
            is_ready &= keys < int(min_priority) >> _BATCH_BITS
        self_induced = RaggedArray(keys, chains.bounds).select(is_ready)
        batch, chain_rows = _merge_self_induced(popped, self_induced, len(batch_minima))
        lcp = _compute_lcp(batch, last_row, batch_minima)

        starts = chains.bounds[:-1]
        ends = chains.bounds[1:] - self_induced.sizes
        next_keys = keys[ends - 1]
        can_induce = (ends > starts) & (next_keys & 1 == 0)
        # Entry 0 is empty, and entry 2i + 1 is the remainder of chain i.
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends - can_induce]).ravel()]
        )
        remaining_chains = RaggedArray(chains.values, bounds).to_binary()
        chain_no = np.zeros(len(lcp), np.int64)
        chain_no[chain_rows] = np.arange(1, 2 * len(chain_rows), 2)

        shift = len(lcp).bit_length()
        packed_pairs = np.sort(
            (next_keys.astype(np.int64) << shift | chain_rows)[can_induce]
        )
        key = packed_pairs >> shift
        sources = packed_pairs & ((1 << shift) - 1)
        induced = _build_tuple_batch(
            key << _BATCH_BITS | len(batch_minima),
            batch["position"][sources] - 1,
            remaining_chains.take(chain_no[sources]),
            run=1 + batch["run"][sources] * (key >> 1 == batch["key"][sources] >> 1),
            head=_range_min(lcp, _gap_starts(key, sources), sources + 1),
            tail=np.minimum.accumulate(np.append(lcp, np.int32(_INFINITY))[::-1])[::-1][
                sources + 1
            ],
        )
        queue.add_run(storage.park(induced))
        chain_no[sources] = 0
        batch_minima.append(lcp.min())
        last_row = {name: batch[name][-1:] for name in last_row}
        yield _InducedBatch(
            batch["key"],
            batch["position"],
            batch["run"],
            lcp,
            chain_no,
            remaining_chains,
        )


def _with_next_lcp(
    batches: Iterable[_InducedBatch],
) -> Iterator[tuple[_InducedBatch, np.ndarray]]:
    for batch, next_batch in pairwise(chain(batches, [None])):
        yield batch, np.append(
            batch.lcp[1:], next_batch.lcp[0] if next_batch else np.int32(0)
        )


def _valleys(text: np.ndarray, offset: int) -> pa.RecordBatch:
    """Find a block's LMS suffixes, each with its ``chain`` and the LMS substring (``spelling``) used to name it.

    Each substring extends to the first increase after the next LMS position, so none is a prefix of another,
    and distinct substrings differ at the same offset as their suffixes. A terminator's substring is empty.
    """
    run_ends = np.flatnonzero(np.append(text[:-1] != text[1:], True) | (text == 0))
    symbols = text[run_ends]
    run_lengths = np.diff(run_ends, prepend=-1)
    is_s_type = np.append(symbols[:-1] < symbols[1:], True) | (symbols == 0)
    lms_runs = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    positions = run_ends[lms_runs] - run_lengths[lms_runs] + 1
    is_interior = symbols[lms_runs] != 0
    spans = ragged_ranges(
        positions,
        (np.roll(run_ends[lms_runs] + 1 + is_interior, -1) - positions) * is_interior,
    )
    keys = text << 1 | np.repeat(is_s_type, run_lengths)
    return pa.record_batch(
        {
            "key": keys[positions].astype(np.int64),
            "position": offset + positions,
            "run": run_lengths[lms_runs].astype(np.int32),
            "chain": RaggedArray(keys, np.append(0, positions))
            .select(text != 0)
            .to_binary(),
            "spelling": RaggedArray(
                text[spans.values].astype(text.dtype.newbyteorder(">")), spans.bounds
            ).to_binary(),
        }
    )


def _common_prefix_lengths(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the common prefix length of each pair of lists."""
    spans = ragged_ranges(left.bounds[:-1], np.minimum(left.sizes, right.sizes))
    offsets = np.repeat(right.bounds[:-1] - left.bounds[:-1], spans.sizes)
    mismatches = np.flatnonzero(
        np.append(
            left.values[spans.values] != right.values[spans.values + offsets], True
        )
    )
    return np.minimum(
        mismatches[np.searchsorted(mismatches, spans.bounds[:-1])] - spans.bounds[:-1],
        spans.sizes,
    )


def _rebatch_blocks(
    blocks: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for block in blocks:
        buffer.append(block)
        if (count := count + len(block)) >= min_size:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if buffer:
        yield np.concatenate(buffer)


class _RecursionLevel:
    """The LMS suffixes of one recursion level, held block by block in spill storage."""

    def __init__(
        self, blocks: Iterable[np.ndarray], kind: np.dtype, storage: SpillStorage
    ) -> None:
        self.n_valleys = 0
        self._kind, self._scratch = kind, storage
        self._valleys = []
        self._slots = []
        self._spellings = ExternalPriorityQueue(storage)
        n_symbols = n_slots = 0
        for block in _rebatch_blocks(blocks, storage.batch_bytes // _BYTES_PER_SYMBOL):
            if lms_batch := _valleys(block.astype(kind), n_symbols):
                encoded = lms_batch["spelling"].dictionary_encode()
                slots = n_slots + np.arange(len(encoded.dictionary))
                self._spellings.push(
                    pa.record_batch({"priority": encoded.dictionary, "slot": slots})
                )
                self._slots.append(
                    storage.park(
                        pa.record_batch({"slot": slots[encoded.indices.to_numpy()]})
                    )
                )
                self._valleys.append(storage.park(lms_batch))
                self.n_valleys = self.n_valleys + len(lms_batch)
                n_slots = n_slots + len(slots)
            n_symbols += len(block)

    def _names(self) -> Iterator[np.ndarray]:
        """Yield the reduced text for the next level: the rank of each LMS substring."""
        by_slot = ExternalPriorityQueue(self._scratch)
        last_name = 0
        previous = b""
        for rows in self._spellings.drain():
            substrings = rows["priority"].to_numpy(zero_copy_only=False)
            names = last_name + np.cumsum(
                np.append(substrings[0] != previous, substrings[1:] != substrings[:-1])
            )
            by_slot.push(pa.record_batch({"priority": rows["slot"], "name": names}))
            last_name, previous = names[-1], substrings[-1]
        for pages in self._slots:
            slots = np.concatenate([page["slot"].to_numpy() for page in pages])
            yield by_slot.pop_below(slots.max() + 1)["name"].to_numpy()[
                slots - slots[0]
            ]

    def _by_rank(self) -> ExternalPriorityQueue:
        """Return a queue of the LMS suffixes ordered by rank.

        ``lower`` and ``upper`` hold the first LMS substring at which a suffix differs from its lower and upper
        neighbour. ``matched`` counts the symbols before ``lower``. String terminators have rank 0.
        """
        by_position = ExternalPriorityQueue(self._scratch)
        by_rank = ExternalPriorityQueue(self._scratch)
        rank = self.n_valleys
        for positions, upper, lower in sort_suffixes(
            self._names(), self.n_valleys, self._scratch
        ):
            ranks = rank - np.arange(len(positions))
            rank = rank - len(positions)
            by_position.push(
                pa.record_batch(
                    {
                        "priority": positions,
                        "rank": ranks,
                        "lower": lower,
                        "upper": upper,
                    }
                )
            )
        offset = 0
        for pages in self._valleys:
            lms_batch = pa.concat_batches(list(pages))
            ranks = np.zeros(len(lms_batch), np.int64)
            lower = np.arange(len(lms_batch))
            upper = np.arange(len(lms_batch))
            if ranked := by_position.pop_below(offset + len(lms_batch)):
                indices = ranked["priority"].to_numpy() - offset
                ranks[indices] = ranked["rank"].to_numpy()
                lower[indices], upper[indices] = (
                    indices + ranked["lower"].to_numpy(),
                    indices + ranked["upper"].to_numpy(),
                )
            position = lms_batch["position"].to_numpy()
            substrings = lms_batch["spelling"]
            payload_columns = {
                name: lms_batch[name] for name in ("key", "position", "run", "chain")
            }
            mismatch_columns = {
                "lower": substrings.take(lower),
                "upper": substrings.take(upper),
            }
            rank_columns = {"priority": ranks, "matched": position[lower] - position}
            by_rank.push(
                pa.record_batch(rank_columns | payload_columns | mismatch_columns)
            )
            offset += len(lms_batch)
        return by_rank

    def sorted_valleys(self) -> Iterator[pa.RecordBatch]:
        """Yield the sorted LMS tuples that seed the first induction pass."""
        previous = pa.array([b""], pa.binary())
        for rows in self._by_rank().drain():
            predecessors = pa.concat_arrays([previous, rows["upper"][:-1]])
            previous = rows["upper"][-1:]
            extra_lcp = _common_prefix_lengths(
                _unpack_symbols(predecessors, self._kind),
                _unpack_symbols(rows["lower"], self._kind),
            )
            key, position, run, matched = (
                rows[name].to_numpy() for name in ("key", "position", "run", "matched")
            )
            yield _build_tuple_batch(
                key << _BATCH_BITS,
                position,
                rows["chain"],
                run=run,
                head=matched + extra_lcp,
            )


def sort_suffixes(
    blocks: Iterable[np.ndarray], alphabet_size: int, storage: SpillStorage
) -> Iterator[SuffixBatch]:
    """Yield all suffixes of a collection of strings in descending order, with ties in arbitrary order.

    Each block holds complete strings of symbols from 1 to ``alphabet_size``, each terminated by a 0. Common
    prefixes never extend past a terminator. Positions are global across blocks and include terminators.
    Memory use depends on the ``storage`` budget and the largest block, not on the number of blocks.
    """
    flip_mask = (2 << int(alphabet_size).bit_length()) - 1
    kind = np.min_scalar_type(flip_mask)
    level = _RecursionLevel(blocks, kind, storage)
    if not level.n_valleys:
        return
    l_type_runs = []
    for batch, lcp_after in _with_next_lcp(
        _induce(level.sorted_valleys(), kind, 0, storage)
    ):
        l_idx = np.flatnonzero(batch.key & 1 == 0)[::-1]
        priority = (batch.key[l_idx] ^ flip_mask) << _BATCH_BITS
        chains = batch.chains.take(batch.chain_no[l_idx])
        reversed_batch = _build_tuple_batch(
            priority,
            batch.position[l_idx],
            chains,
            run=batch.run[l_idx],
            head=lcp_after[l_idx],
        )
        l_type_runs.append(storage.park(reversed_batch))
    for batch, lcp_after in _with_next_lcp(
        _induce(chain(*reversed(l_type_runs)), kind, flip_mask, storage)
    ):
        yield SuffixBatch(batch.position, batch.lcp, lcp_after)
