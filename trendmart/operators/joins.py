"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast to every
# executor: half a million short dimension rows are a few tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is one extra job over the lookup side; it is cheap because lookup
    sides are small or already materialised as Parquet (where the count comes
    from file footers). Above the limit the side is left to the planner, which
    shuffles both sides or picks a broadcast at run time through AQE.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
