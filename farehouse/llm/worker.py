"""Caching and memory management for Python workers, which Spark reuses across unrelated tasks."""

import gc
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

_worker_cache: dict[tuple, object] = {}
_used_by_task: set[tuple] = set()


def get_or_build_cached(factory: Callable[..., T], *args: Hashable) -> T:
    """Build an expensive object and cache it until the worker runs a task that does not use it."""
    key = (factory, *args)
    if key not in _worker_cache:
        _worker_cache[key] = factory(*args)
    _used_by_task.add(key)
    return _worker_cache[key]


def finish_task() -> None:
    """Evict cache entries that the task did not use and release their memory."""
    if unused_keys := _worker_cache.keys() - _used_by_task:
        for key in unused_keys:
            del _worker_cache[key]
        gc.collect()
    _used_by_task.clear()
    release_memory()


def release_memory() -> None:
    """Release unused memory from the Arrow memory pools to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
