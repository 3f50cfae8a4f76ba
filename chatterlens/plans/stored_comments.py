"""The comments table: stored, streamed and fetched comments, one current row for each.

All loaders write to the same table, in any order and as often as one likes:
the latest version of a comment wins.  A comment's text is scored only if that
version wins.  The panels are rebuilt from this table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.columns import strip_space
from chatterlens.operators.enrich import enrich_into
from chatterlens.operators.history import latest_comment_versions
from chatterlens.operators.ingest import filter_communities, normalize_comments
from chatterlens.session import store_dir
from chatterlens.sources.store import KeyedTable, new_folder
from chatterlens.sources.tables import Resources

# Where a comment's current version came from.  Of versions of the same time the later of these wins.
STORED, FETCHED, STREAMED = 0, 1, 2
_TEXT = ["author", "body", "subreddit", "upvotes", "downvotes", "over_18", "permalink"]
_SCHEMA = ("id string, author string, body string, subreddit string, upvotes int, downvotes int, over_18 boolean, permalink string, "
           "country string, keywords string, sentiment_score double, api_timestamp timestamp, "
           "withdrawn boolean, version timestamp, origin int, place bigint")
# What an author's or a moderator's deletion leaves of the text.
WITHDRAWN_BODIES = ["[deleted]", "[removed]"]


def comments_table(spark: SparkSession, tables_dir: str, name: str = "comments") -> KeyedTable:
    """The comments table kept for an input folder; ``place`` orders versions of one source and time."""
    return KeyedTable(spark, f"{store_dir(spark, tables_dir)}/{name}", _SCHEMA, "id", ["withdrawn", "version", "origin", "place"])


def _versions(rows: DataFrame, version: str, origin: int, place) -> DataFrame:
    return rows.withColumns({"withdrawn": F.lit(False), "version": F.col(version), "origin": F.lit(origin), "place": place})


def load_history(table: KeyedTable, history: DataFrame) -> int:
    """Load stored comments; they keep their country, phrases and score."""
    latest = latest_comment_versions(history).withColumn("sentiment_score", F.col("sentiment_score").cast("double"))
    rows = _versions(latest, "ingest_timestamp", STORED, F.lit(None).cast("bigint"))
    return table.merge(rows.select(*table.columns))


def _load_texts(table: KeyedTable, rows: DataFrame, res: Resources) -> int:
    folder = new_folder(table.path)
    wanted = rows.select("id", *_TEXT, "timestamp", *table.version)
    enrich_into(table.spark, table.newer(wanted), res, folder, key="id")
    return table.adopt(folder)


def load_messages(table: KeyedTable, comments: DataFrame, res: Resources) -> int:
    """Load parsed feed messages."""
    return _load_texts(table, _versions(comments, "published_at", STREAMED, F.col("msg_offset")), res)


def load_fetched(table: KeyedTable, raw: DataFrame, res: Resources) -> int:
    """Load fetched API records of the configured communities."""
    kept = filter_communities(raw, res.communities, F.col("subreddit.display_name"))
    return _load_texts(table, _versions(normalize_comments(kept, ["fetched_at"]), "fetched_at", FETCHED, F.col("fetch_seq")), res)


def is_withdrawn(body: str = "body"):
    """Whether a version's text says that its author or a moderator withdrew the comment."""
    return F.coalesce(strip_space(body).isin(WITHDRAWN_BODIES), F.lit(False))


def withdraw(table: KeyedTable, ids: DataFrame) -> int:
    """Take the comments of ``ids(id)`` out of the table for good.

    Of each, a row without author, text and score stays: it beats every later
    version, so the comment stays out when it is sent again.
    """
    gone = table.read().filter("NOT withdrawn").join(ids.select("id").distinct(), "id", "left_semi")
    blank = {c: F.lit(None).cast(t) for c, t in gone.dtypes if c in _TEXT or c == "sentiment_score"}
    return table.merge(gone.withColumns({**blank, "withdrawn": F.lit(True)}).select(*table.columns))
