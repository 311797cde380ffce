"""Submitting independent Spark jobs together.

The four histories (and the four marts) are independent of one another;
submitting their jobs from separate driver threads lets the scheduler overlap
them instead of leaving executors idle between small jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: dict[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Run every task, each in its own thread; re-raise the first failure after all finish."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        results, first_error = {}, None
        for name, fut in futures.items():
            try:
                results[name] = fut.result()
            except Exception as err:
                first_error = first_error or err
    if first_error is not None:
        raise first_error
    return results
