"""Python worker memory management. Spark reuses workers, so memory retained by one step carries over to later ones."""

from __future__ import annotations

import functools
import gc
from collections.abc import Callable

import pyarrow as pa

# Per-process caches, keyed by the name of the current step. Holds at most one entry.
_caches: dict[str, dict[Callable, Callable]] = {"": {}}


def kept_for_step[Result](function: Callable[..., Result]) -> Callable[..., Result]:
    """Cache the most recent result of `function` across tasks, until the worker starts a different step."""

    @functools.wraps(function)
    def wrapper(*args: object) -> Result:
        (step_caches,) = _caches.values()
        return step_caches.setdefault(
            function, functools.lru_cache(maxsize=1)(function)
        )(*args)

    return wrapper


def begin_task(step: Callable) -> None:
    """Clear the caches and release unused memory if this worker last ran a different step."""
    step_name = f"{step.__module__}.{step.__qualname__}"
    if step_name not in _caches:
        _caches.clear()
        _caches[step_name] = {}
        gc.collect()
        # Share the system allocator so that NumPy and Arrow can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        pa.default_memory_pool().release_unused()
