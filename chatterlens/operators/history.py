"""Keyed tables: last write wins per key, as the stored tables behave.

Every "append" into a keyed store replaces the row with the same key, so
each stored table is the newest version of each key.  All operators here
are ``max_by`` aggregates, combined map-side: a key repeated a million
times shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.columns import event_time


def upsert_by_key(existing: DataFrame, updates: DataFrame, keys: list[str], version: list[Column | str],
                  ) -> DataFrame:
    """The newest row per key of ``existing`` and ``updates`` together.

    ``version`` orders rows (greatest wins) and must be available on both
    sides; applying the same updates twice changes nothing.
    """
    both = existing.unionByName(updates, allowMissingColumns=True)
    return latest_per_key(both, keys, version)


def latest_per_key(df: DataFrame, keys: list[str], version: list[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (a column list, compared in order)."""
    payload = F.struct(*[F.col(c) for c in df.columns])
    order = F.struct(*[F.col(v) if isinstance(v, str) else v for v in version])
    picked = df.groupBy(*keys).agg(F.max_by(payload, order).alias("__row"))
    return picked.select("__row.*")


def latest_comment_versions(history: DataFrame) -> DataFrame:
    """One current row per comment id: greatest ingest time, then greatest uuid."""
    return latest_per_key(history, ["id"], ["ingest_timestamp", "uuid"])


def merge_feed_into_history(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert parsed feed comments into the stored history by comment id.

    History rows are versioned by ingest time, feed rows by publish time; a
    tie goes to the feed, and among feed rows to the greatest offset.
    """
    cols = ["id", "author", "body", "subreddit", "upvotes", "downvotes", "over_18"]
    old = latest_comment_versions(history).select(
        *cols, "api_timestamp", F.lit("history").alias("source"),
        F.col("ingest_timestamp").alias("__version"), F.lit(0).alias("__feed"),
        F.lit(None).cast("bigint").alias("__offset"))
    new = feed.select(
        *cols, event_time("timestamp").alias("api_timestamp"), F.lit("feed").alias("source"),
        F.col("published_at").alias("__version"), F.lit(1).alias("__feed"),
        F.col("msg_offset").alias("__offset"))
    merged = upsert_by_key(old, new, ["id"], ["__version", "__feed", "__offset"])
    return merged.drop("__version", "__feed", "__offset")


def comments_by_reference_key(comments: DataFrame) -> DataFrame:
    """Which comments survive under the key (community, float32 event time), last offset wins."""
    keyed = comments.select("subreddit", event_time("timestamp", "float32").alias("slot_time"),
                            "id", "msg_offset")
    return latest_per_key(keyed, ["subreddit", "slot_time"], ["msg_offset"])
