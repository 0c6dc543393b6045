"""Python workers serve one task after another; what a task leaves behind adds up."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(work: Work) -> Work:
    """A task function that returns freed memory to the system when its task ends.

    Allocators otherwise keep it for later, so a worker stays as large as the largest
    task it ever ran. The search for objects that refer to each other waits until then
    too: tasks make few of these, but many others that it would go through again and again.
    """
    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()
        try:
            yield from work(batches)
        finally:
            gc.enable()
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
        if trim:
            trim(0)

    return run
