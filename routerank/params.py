"""Up-front checks of job parameters, so a bad value fails before any data is read."""

from __future__ import annotations

import re

_PART = r"(\d+)\s*(microseconds?|milliseconds?|seconds?|minutes?|hours?|days?|weeks?)"
_DURATION = re.compile(rf"^\s*(?:interval\s+)?{_PART}(?:\s+{_PART})*\s*$", re.IGNORECASE)
_PARTS = re.compile(_PART, re.IGNORECASE)
_UNIT_SECONDS = {
    "microsecond": 1e-6,
    "millisecond": 1e-3,
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "week": 604800,
}


def check_top_n(n: int | str) -> int:
    """Return N as an int; N must be a whole number of at least 0 (a digit string is accepted)."""
    if isinstance(n, bool):
        raise ValueError(f"N must be a whole number of at least 0, got {n!r}")
    if isinstance(n, str):
        if not n.strip().isdigit():
            raise ValueError(f"N must be a whole number of at least 0, got {n!r}")
        return int(n.strip())
    if isinstance(n, int) and n >= 0:
        return n
    raise ValueError(f"N must be a whole number of at least 0, got {n!r}")


def duration_seconds(text: str) -> float:
    """Length of a Spark interval string such as ``"10 seconds"``, ``"1 day"`` or ``"1 hour 30 minutes"``."""
    if isinstance(text, (int, float)) and not isinstance(text, bool):
        raise ValueError(f"give durations as strings such as '10 seconds', got {text!r}")
    if not _DURATION.match(str(text)):
        raise ValueError(f"not a duration: {text!r}")
    return sum(
        int(amount) * _UNIT_SECONDS[unit.lower().rstrip("s")] for amount, unit in _PARTS.findall(str(text))
    )


def check_window(size: str, slide: str | None = None) -> None:
    """A window must be longer than zero and its slide must satisfy 0 < slide <= size."""
    size_s = duration_seconds(size)
    if size_s <= 0:
        raise ValueError(f"window size must be positive, got {size!r}")
    if slide is not None:
        slide_s = duration_seconds(slide)
        if not 0 < slide_s <= size_s:
            raise ValueError(f"slide must satisfy 0 < slide <= size, got {slide!r} for {size!r}")


def check_delay(delay: str) -> None:
    """A watermark delay must be at least zero."""
    if duration_seconds(delay) < 0:
        raise ValueError(f"watermark delay must be >= 0, got {delay!r}")


def seconds_text(seconds: int) -> str:
    """Spell a whole number of seconds as a Spark interval string."""
    if isinstance(seconds, bool) or not isinstance(seconds, int) or seconds < 0:
        raise ValueError(f"seconds must be a whole number of at least 0, got {seconds!r}")
    return f"{seconds} seconds"
