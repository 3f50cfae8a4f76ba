"""Dimension tables: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size under which a dimension is shipped to every task.  Beyond it the join
# is left to the planner (sort-merge with adaptive skew handling).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# What a row takes in memory besides its values.
_ROW_BYTES = 32


def small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast if its rows take at most ``max_bytes``.

    The check measures the dimension only and stops at the number of rows that
    could not fit whatever they hold; a larger table is returned unhinted and
    joins by shuffle instead.
    """
    most = max_bytes // _ROW_BYTES
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns]))) + _ROW_BYTES
    taken = df.limit(most + 1).agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if taken <= max_bytes else df
