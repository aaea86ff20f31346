"""Submit independent Spark jobs together.

Spark schedules jobs from several driver threads side by side, so tables that
do not depend on each other (the five dimensions, the reports of a pack) keep
the cluster busy instead of waiting for one another's tail tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(tasks: dict[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Run each task in its own driver thread; re-raise the first failure."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
