"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking its size.

    The check counts at most ``max_rows + 1`` rows.  A larger side is returned
    unmarked and joins by shuffle instead, with AQE still free to broadcast it
    if its measured size turns out small.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
