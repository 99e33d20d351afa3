"""Memory of a Python worker, which serves tasks of many jobs one after another."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

#: What stays from one task to the next, by what it is made from.
kept: dict[Hashable, Any] = {}
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def free_memory() -> None:
    """Give memory of earlier batches back to the system, which allocators otherwise hold on to."""
    pa.default_memory_pool().release_unused()
    if _trim:  # only the GNU C library has it
        _trim(0)


def keep_only(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, made once while tasks ask for the same ``key``. All else that was kept is let go.

    Call it once a task, so that functions that share a worker don't drive out each other's at every batch.
    """
    if key not in kept:
        kept.clear()
        free_memory()
        kept[key] = make()
        free_memory()
    return kept[key]
