"""Tests for external priority queues and induced suffix sorting against an in-memory sort."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gableworks.llm.queues import ExternalPriorityQueue, SpillStorage
from gableworks.llm.suffixes import sort_suffixes
from tests.llm.corpora import random_text


def assert_sorted(strings, spill_dir, memory_bytes):
    suffixes, offset = {}, 0
    for string in strings:
        suffixes |= {offset + pos: string[pos:] for pos in range(len(string))}
        offset += len(string) + 1
    with SpillStorage(str(spill_dir), memory_bytes) as storage:
        batches = list(
            sort_suffixes((np.array([*string, 0]) for string in strings), 255, storage)
        )
    positions, lcp_prev, lcp_next = (
        [value for batch in batches for value in batch[field]] for field in range(3)
    )
    assert sorted(positions) == sorted(suffixes)
    actual = [suffixes[position] for position in positions]
    assert actual == sorted(actual, reverse=True)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise([b"", *actual, b""])]
    assert (lcp_prev, lcp_next) == (expected_lcp[:-1], expected_lcp[1:])
    return storage


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("abc", max_size=30), max_size=6),
    st.sampled_from([1 << 14, 1 << 17, 1 << 24]),
)
def test_suffix_order_and_lcp_match_brute_force(
    tmp_path_factory, strings, memory_bytes
):
    assert_sorted(
        [string.encode() for string in strings],
        tmp_path_factory.getbasetemp(),
        memory_bytes,
    )


@pytest.mark.parametrize("memory_bytes", [1 << 20, 1 << 28])
def test_sorts_runs_duplicates_and_self_similar_strings(tmp_path, memory_bytes):
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    number_sequence = " ".join(map(str, range(900, 1200)))
    strings = [
        *fibonacci,
        "a" * 300,
        "a" * 300 + "b",
        "b" * 200 + "a",
        "ab" * 200,
        "",
        number_sequence,
        *[random_text(1, 150)] * 3,
    ]
    assert_sorted(
        [string.encode() for string in strings] + [bytes(range(1, 256))],
        tmp_path,
        memory_bytes,
    )


def test_sort_spills_to_disk_when_shard_exceeds_memory(tmp_path):
    strings = [random_text(seed % 30, 60).encode() for seed in range(40)]
    assert assert_sorted(strings, tmp_path, 1 << 19).n_files > 100
    assert not list(tmp_path.iterdir())


def test_queue_spills_to_disk_to_stay_within_memory_budget(tmp_path):
    rng, budget = np.random.default_rng(0), 4 << 20
    with SpillStorage(str(tmp_path), budget) as storage:
        queue, baseline_bytes, last_priority = (
            ExternalPriorityQueue(storage),
            pa.total_allocated_bytes(),
            0,
        )
        for _ in range(100):
            queue.push(
                pa.record_batch({"priority": rng.integers(1 << 40, size=15_000)})
            )
        assert sum(file.stat().st_size for file in tmp_path.glob("*/*")) > 2 * budget
        for batch in queue.drain():
            assert (
                pa.total_allocated_bytes() - baseline_bytes < budget
                and batch["priority"][0].as_py() >= last_priority
            )
            last_priority = batch["priority"][-1].as_py()


def test_queue_drains_in_priority_order_with_interleaved_pushes(tmp_path):
    rng, drained = random.Random(1), []
    pushed = [rng.randrange(1000) for _ in range(3000)]
    with SpillStorage(str(tmp_path), 40_000) as storage:
        queue = ExternalPriorityQueue(storage)
        for start in range(0, len(pushed), 20):
            queue.push(pa.record_batch({"priority": pushed[start : start + 20]}))
        for batch in queue.drain():
            drained += batch["priority"].to_pylist()
            if drained[-1] < 900:
                pushed.append(drained[-1] + 50)
                queue.push(pa.record_batch({"priority": pushed[-1:]}))
    assert drained == sorted(pushed) and storage.n_files
