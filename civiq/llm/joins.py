"""Joins that spare large tables a shuffle where the other side is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows of a few numbers each that are sent to every executor.
BROADCAST_ROWS = 500_000


def counted(small: DataFrame) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``BROADCAST_ROWS`` rows; beyond that, both
    sides of its join are shuffled.  Its rows should be narrow and cheap to read twice."""
    return F.broadcast(small) if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else small
