"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType


def kept_by_worker(key: Hashable, make: Callable[[], object]) -> object:
    """The object under ``key`` in this Python process, made if no earlier task did.

    Spark reuses its Python processes, but functions that travel with a task bring
    new module variables each time. A module registered by name outlives them.
    """
    kept = sys.modules.setdefault("_kept_by_worker", ModuleType("_kept_by_worker")).__dict__.setdefault("objects", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]
