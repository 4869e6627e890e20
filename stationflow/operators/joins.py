"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import checkpoint_root

# Largest number of rows a dimension may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
BROADCAST_ROWS_CONF = "stationflow.broadcast.maxRows"


def broadcast_limit(df: DataFrame) -> int:
    """Row limit for broadcasting, from the session setting or the default."""
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it is small, else ``df`` unchanged.

    Small means at most ``max_rows`` rows and ``MAX_BROADCAST_BYTES`` of values. Both are
    summed in the tasks that hold the rows, of which only the sums leave. ``df`` is
    checkpointed first, so it is computed once for the sums and the join. Above the limit the join falls
    back to a shuffle join, which adaptive execution may still turn into a broadcast
    once it has measured the real size, and whose hot keys it splits.
    """
    checkpoint_root(df.sparkSession)
    limit, df = broadcast_limit(df) if max_rows is None else max_rows, df.checkpoint()
    values = F.concat_ws("", *[F.col(f"`{c}`").cast("string") for c in df.columns])
    n, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(values)), F.lit(0))).first()
    return F.broadcast(df) if n <= limit and size <= MAX_BROADCAST_BYTES else df
