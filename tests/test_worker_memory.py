"""Test that a Python worker releases memory after finishing a term join task."""

import multiprocessing
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa

from plaudit.operators import term_join

STATUS = Path("/proc/self/status")


def resident_kilobytes():
    return int(re.search(r"RssAnon:\s+(\d+)", STATUS.read_text())[1])


def growth_during_and_after_a_task():
    """Return peak RSS growth, post-task RSS growth and freed but unreleased memory, in kB."""
    # Synthetic tokens: w0, w1, etc.
    texts = pa.array(
        [" ".join(f"w{i * j % 99_991}" for j in range(40)) for i in range(20_000)]
    )
    batch = pa.record_batch({"id": range(len(texts)), "_text": texts})
    list(term_join._partition_comments(4, [batch[:10]]))
    baseline_rss = resident_kilobytes()
    peak_rss = max(
        resident_kilobytes() for _ in term_join._partition_comments(4, [batch, batch])
    )
    post_task_rss = resident_kilobytes()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return (
        peak_rss - baseline_rss,
        post_task_rss - baseline_rss,
        post_task_rss - resident_kilobytes(),
    )


def enter_first_task():
    term_join.TaskContext.get = lambda: SimpleNamespace(partitionId=lambda: 0)


def test_worker_releases_memory_after_task():
    with multiprocessing.get_context("spawn").Pool(1, enter_first_task) as worker_pool:
        peak_kb, retained_kb, reclaimable_kb = worker_pool.apply(
            growth_during_and_after_a_task
        )
    assert retained_kb < peak_kb / 2
    assert reclaimable_kb < peak_kb / 20
