"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A table of fixed-width rows is broadcast only up to this many bytes.
BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, row_bytes: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast if its counted rows of at most ``row_bytes`` fit; else leave the join to shuffle."""
    most = max_bytes // row_bytes
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other alphabets stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content, so that rows with a repeated id but other content stay apart."""
    return F.xxhash64(*columns)


def in_order(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` sorted over all partitions, with ``place``: numbers that ascend in that order.

    Sampled splitters deal the rows to ranges.  The upper bits of ``place``,
    from the 34th, number the range; the others count its rows from 0.
    """
    columns = [F.asc(c) if isinstance(c, str) else c for c in order]
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("place", F.monotonically_increasing_id())
