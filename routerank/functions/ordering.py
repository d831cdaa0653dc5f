"""The one rank order every ranking uses.

Count descending, then each key column ascending by code point with NULLs first. Spark compares
strings by their UTF-8 bytes, which is code-point order, so no collation is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_order(count_col: str, keys: Sequence[str]) -> list[Column]:
    """Sort expressions: ``count_col`` descending, then ``keys`` ascending, NULLs first."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_first() for k in keys]
