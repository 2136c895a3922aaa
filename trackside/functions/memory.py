"""Allocator tuning to reduce the cost of temporary numpy arrays in Python workers."""

import numpy as np

_ALLOCATOR_THRESHOLD_BYTES = 31 * 2**20


def reuse_freed_memory() -> None:
    """Raise glibc's dynamic mmap threshold so that memory from freed arrays of a few megabytes is reused.

    In a new process, glibc returns every such array to the OS, so a task can spend more time on page faults than on
    computation. glibc raises the threshold to the size of the largest block freed so far, up to 32 MiB, so allocating
    and freeing one untouched block is enough. Other allocators are unaffected.
    """
    np.empty(_ALLOCATOR_THRESHOLD_BYTES, np.uint8)
