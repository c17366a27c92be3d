"""Memory of Python workers, which Spark reuses for tasks of all kinds."""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa

_kept: list[Callable[[], None]] = []


def keep(clear: Callable[[], None]) -> None:
    """Say how to drop what this worker keeps for later tasks of the same kind."""
    if clear not in _kept:
        _kept.append(clear)


def release() -> None:
    """Drop what tasks of other kinds kept, and give unused memory back to the system.

    Called where a task of another kind begins, and after steps that held much at once.
    """
    while _kept:
        _kept.pop()()
    trim()


def trim() -> None:
    """Give unused memory back to the system. A worker that waits for its next task would hold it all the while."""
    pa.default_memory_pool().release_unused()
    if give_back := getattr(ctypes.CDLL(None), "malloc_trim", None):
        give_back(0)


def others_kept() -> bool:
    return bool(_kept)
