"""Memory of Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def returns_memory(task: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Give freed Arrow memory back to the system when a task ends.

    Python workers outlive their tasks, and an idle one would keep it from
    the executor's next stage.
    """

    @wraps(task)
    def run(*args) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(*args)
        finally:
            pa.default_memory_pool().release_unused()

    return run
