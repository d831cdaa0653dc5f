"""What a Python worker keeps from one task to the next.

Workers are reused, also by later stages. Each keeps one large object at a time, so stages that
follow each other don't add up in an executor's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def keep(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object kept under ``key``; a new one replaces whatever the worker kept before."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
