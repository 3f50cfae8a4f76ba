"""Inputs shared by the jobs: parsed feed, current dictionary, relabelled history."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from chatterlens.operators.history import latest_comment_versions
from chatterlens.operators.ingest import parse_comments
from chatterlens.operators.topics import assign_topic_first, latest_version, topic_dictionary, topic_names
from chatterlens.sources.tables import read_table


def feed_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good messages of the comment feed, parsed (one row per message)."""
    return parse_comments(read_table(spark, tables_dir, "comment_messages"))


def distinct_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored comment rows, one per uuid (rows sharing a uuid are copies)."""
    return read_table(spark, tables_dir, "comment_history").dropDuplicates(["uuid"])


def current_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_dictionary(read_table(spark, tables_dir, "topic_versions"))


def current_topic(spark: SparkSession, tables_dir: str) -> str | None:
    """The first topic name of the latest saved dictionary (the default topic)."""
    versions = latest_version(read_table(spark, tables_dir, "topic_versions"))
    row = topic_names(versions).orderBy("topic_pos").select("topic").first()
    return row[0] if row else None


LABEL_COLUMNS = ("keywords", "country", "sentiment_score", "api_timestamp")


def current_comments(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """``id`` and ``columns`` of every stored comment's current version.

    Other columns, such as the text, are neither read nor shuffled.
    """
    history = read_table(spark, tables_dir, "comment_history").select("id", *columns, "ingest_timestamp", "uuid")
    return latest_comment_versions(history).select("id", *columns)


def relabelled_history(spark: SparkSession, tables_dir: str, dictionary: DataFrame | None = None,
                       latest: DataFrame | None = None) -> DataFrame:
    """Current comment versions labelled by the best-ranked-match rule.

    Stored country, score and event time are used as they are; text is not
    rescored.  ``latest`` may pass in the current versions already computed.
    """
    dictionary = dictionary if dictionary is not None else current_dictionary(spark, tables_dir)
    latest = latest if latest is not None else current_comments(spark, tables_dir)
    return assign_topic_first(latest, dictionary, key="id")


# The dashboard's period, both ends excluded (UTC).
PANEL_PERIOD = ("2026-03-01 00:00:00Z", "2026-03-31 00:00:00Z")
