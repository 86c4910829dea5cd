"""What Python workers keep between tasks.

Workers live through a whole application, so vocabularies and results that one operator has cached
would stay beside those of all later ones.
"""

from __future__ import annotations

import gc

import pyarrow as pa

_in_use: list = []


def keep_only(*caches) -> None:
    """Empty the caches (of ``lru_cache`` functions) that other operators filled in this process.

    Memory of earlier Arrow batches that is free by now also goes back to the system.
    """
    if _in_use != list(caches):
        for cache in _in_use:
            if cache not in caches:
                cache.cache_clear()
        _in_use[:] = caches
        gc.collect()
    pa.default_memory_pool().release_unused()
