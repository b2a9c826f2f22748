"""Utilities for reducing the memory footprint of Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

_BatchTransform = Callable[..., Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(step: _BatchTransform) -> _BatchTransform:
    """Decorate an Arrow batch transform to release unused memory after its last batch.

    An executor keeps more workers than it has cores and rotates through them. Each worker would
    otherwise stay at its peak memory usage.
    """

    @wraps(step)
    def wrapper(*args: object, **kwargs: object) -> Iterator[pa.RecordBatch]:
        yield from step(*args, **kwargs)
        release_memory()

    return wrapper
