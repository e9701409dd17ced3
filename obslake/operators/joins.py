"""Join helpers: broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it provably holds at most ``max_rows`` rows, else ``dim``.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a large table,
    which then joins by shuffle instead.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
