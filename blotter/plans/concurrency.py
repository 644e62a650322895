"""Submitting independent Spark jobs together.

Building a dimension or counting a test's failures is a small job that
leaves most of a cluster idle; Spark runs jobs submitted from several driver
threads at the same time, so independent relations and tests are submitted
together and share the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(jobs: Sequence[Callable[[], T]], workers: int = 8) -> list[T]:
    """Run ``jobs`` on up to ``workers`` threads; results in submission order.

    The first failure is raised after every job has finished.
    """
    if not jobs:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(jobs)))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
