"""Objects that a Python worker keeps between its tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import SimpleNamespace


def _kept() -> dict:
    return sys.modules.setdefault("_sentrix_worker_objects", SimpleNamespace(objects={})).objects


def per_worker(key: tuple, make: Callable):
    """``make()``, called once per worker process and key.

    The package's functions reach tasks by value, with new module globals each
    time, so what should outlive a task hangs on the process's module table.
    """
    kept = _kept()
    if key not in kept:
        kept[key] = make()
    return kept[key]


def forget() -> None:
    """Drop what earlier tasks left in this worker, before a task that needs the memory itself."""
    _kept().clear()
