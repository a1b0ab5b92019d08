"""Thread pool for processing several tables concurrently, so that small tables do not leave the cluster idle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from queue import PriorityQueue
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")


@contextmanager
def lanes(
    spark: SparkSession, count: int, work: Callable[[Item], object]
) -> Iterator[Callable[[Item], None]]:
    """Yield a function that submits items to a priority queue, consumed smallest first by ``count`` threads.

    Exiting the block waits for all workers. If ``work`` raises or the block is interrupted, no further items
    are started and the first error propagates to the caller.
    """
    stop_event = threading.Event()
    pending_items: PriorityQueue[Item] = PriorityQueue()
    futures: list[Future] = []

    def process_next_item() -> None:
        if stop_event.is_set():
            return
        try:
            work(pending_items.get_nowait())
        except BaseException:
            stop_event.set()
            raise

    def submit(item: Item) -> None:
        pending_items.put(item)
        # Each item inherits the caller's job group, so that cancelling the caller cancels its Spark jobs.
        futures.append(pool.submit(inheritable_thread_target(spark)(process_next_item)))

    with ThreadPoolExecutor(count) as pool:
        try:
            yield submit
        except (KeyboardInterrupt, SystemExit):
            stop_event.set()
            raise
    for future in futures:
        future.result()
