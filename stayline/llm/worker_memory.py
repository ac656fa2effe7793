"""Limit the memory that Python workers retain between tasks.

Spark reuses its workers across tasks, and everything they retain counts against the executor's
memory, even during stages that run no Python.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable
from typing import Any, TypeVar

import pyarrow as pa

Tool = TypeVar("Tool")

_cache: dict[Hashable, Any] = {}
_used_keys: set[Hashable] = set()
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def get_or_create_cached(factory: Callable[..., Tool], *args: Hashable) -> Tool:
    """Return ``factory(*args)`` from a single-entry cache shared by a worker's tasks.

    The entry is evicted when a task requests a different resource or does not use the cache.
    """
    key = factory, args
    if key not in _cache:
        _cache.clear()
        _cache[key] = factory(*args)
    _used_keys.add(key)
    return _cache[key]


def release_memory() -> None:
    """Evict the cached resource if unused since the last call, and return free memory to the OS."""
    if _used_keys.isdisjoint(_cache):
        _cache.clear()
    _used_keys.clear()
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)
