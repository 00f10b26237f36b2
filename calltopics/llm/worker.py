"""Objects that a Python worker keeps between tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any


def kept_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object for ``key``, made at its first use in this Python process.

    Functions reach the workers by value, so their module's variables start
    anew in each task; a module object of its own outlives them. One object is
    kept for each kind, which is the first item of ``key``.
    """
    kept = sys.modules.setdefault("_kept_in_worker", types.ModuleType("_kept_in_worker")).__dict__
    kind = key[0]
    if kind not in kept or kept[kind][0] != key:
        kept[kind] = key, make()
    return kept[kind][1]
