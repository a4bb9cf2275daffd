"""Memory of the Python workers, which Spark reuses from task to task."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Give memory that earlier tasks freed back to the system.

    Arrow's pool and the C library keep it for later arrays of the same sizes;
    over several kinds of tasks this adds up to more than any of them needs.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
