"""Live jobs run over a folder of tables, the feed table read as a stream.

Each job replays the whole feed with an available-now trigger and returns
the table it maintains.  Tables and checkpoints live under the session's
store for that input folder, so running a job again resumes from its
checkpoint and leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.columns import event_time
from chatterlens.operators.ingest import parse_comments
from chatterlens.plans.sql_parts import GOOD_MESSAGES, with_ctes
from chatterlens.session import store_dir
from chatterlens.sources.tables import load_resources, read_table, table_path
from chatterlens.streaming.live import (FEED_FIRST_SCHEMA, FINITE, SUMMARY_TRIGGER, LiveTables, comments_table, late_messages, read_feed_stream,
                                        start_comment_sink, start_dedupe, start_feed_dedupe, start_labeller,
                                        start_quarantine, start_summaries)

COMMENT_COLUMNS = ["uuid", "id", "name", "author", "body", "subreddit", "permalink", "upvotes", "downvotes",
                   "over_18", "api_timestamp", "ingest_timestamp", "sentiment_score", "keywords", "country"]


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A folder is used as it is; a single file becomes a glob that matches
    only that file (its last character in a bracket class), since a stream
    source must list a folder or a pattern.
    """
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_stream(spark, stream_source_path(spark, table_path(tables_dir, "comment_messages")))


def live_tables(spark: SparkSession, tables_dir: str, name: str = "live") -> LiveTables:
    return LiveTables(f"{store_dir(spark, tables_dir)}/{name}")


def versions_reader(spark: SparkSession, tables_dir: str):
    return lambda: read_table(spark, tables_dir, "topic_versions")


def run_comment_sink(spark: SparkSession, tables_dir: str, feed: DataFrame, tables: LiveTables,
                     trigger: dict | None = None) -> None:
    query = start_comment_sink(feed, load_resources(spark, tables_dir), versions_reader(spark, tables_dir),
                               tables, trigger or FINITE)
    query.awaitTermination()


def stream_enrich_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live comment sink over the whole feed; returns the stored comments table."""
    tables = live_tables(spark, tables_dir)
    run_comment_sink(spark, tables_dir, feed_stream(spark, tables_dir), tables)
    return comments_table(spark, tables).read().select(*COMMENT_COLUMNS)


def run_summaries(spark: SparkSession, tables_dir: str, feed: DataFrame, tables: LiveTables,
                  trigger: dict | None = None) -> dict[str, DataFrame]:
    """Replay the feed through the sink, the dedupe and the four summary streams, in order."""
    trigger = trigger or FINITE
    run_comment_sink(spark, tables_dir, feed, tables, trigger)
    start_dedupe(spark, tables, trigger).awaitTermination()
    queries = start_summaries(spark, tables, read_table(spark, tables_dir, "country_codes"), trigger)
    for q in queries.values():
        q.awaitTermination()
    return {name: spark.read.parquet(tables.table(name)) for name in queries}


def run_live_jobs(spark: SparkSession, tables_dir: str, feed: DataFrame, tables: LiveTables,
                  sink_trigger: dict | None = None, summary_trigger: dict | None = None,
                  finite: bool = False):
    """Start the comment sink, the dedupe and the four summaries from one feed and watch them.

    Returns when any query stops; a failure is raised and the others are
    stopped.  With ``finite``, returns when every query has worked through all
    that is in the feed now.
    """
    spark.streams.resetTerminated()
    queries = [start_comment_sink(feed, load_resources(spark, tables_dir), versions_reader(spark, tables_dir),
                                  tables, sink_trigger or SUMMARY_TRIGGER),
               start_dedupe(spark, tables, sink_trigger or SUMMARY_TRIGGER)]
    queries += list(start_summaries(spark, tables, read_table(spark, tables_dir, "country_codes"),
                                    summary_trigger or SUMMARY_TRIGGER).values())
    try:
        if finite:
            for q in queries:  # each reads what the one before has written
                q.processAllAvailable()
        else:
            spark.streams.awaitAnyTermination()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return queries


def stream_quarantine_bad_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bad feed message, set aside by its own stream and checkpoint."""
    tables = live_tables(spark, tables_dir)
    start_quarantine(feed_stream(spark, tables_dir), tables, FINITE).awaitTermination()
    return spark.read.parquet(tables.table("bad_messages"))


def stream_dedupe_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first good message of each comment id in the feed stream."""
    tables = live_tables(spark, tables_dir)
    start_feed_dedupe(feed_stream(spark, tables_dir), tables, FINITE).awaitTermination()
    return spark.read.schema(FEED_FIRST_SCHEMA).parquet(f"{tables.table('feed_first')}/*")


def stream_label_topics_current_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message labelled with the dictionary in force when it was published."""
    tables = live_tables(spark, tables_dir)
    start_labeller(feed_stream(spark, tables_dir), versions_reader(spark, tables_dir),
                   read_table(spark, tables_dir, "stop_words"), tables, FINITE).awaitTermination()
    return spark.read.schema("msg_offset bigint, id string, version_id bigint, topic string, "
                             "matched_keyword string").parquet(f"{tables.table('labels')}/*")


def stream_late_comment_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good messages too late for the summaries under the one-minute allowance."""
    good = parse_comments(read_table(spark, tables_dir, "comment_messages")).select(
        "msg_offset", "id", event_time("timestamp").alias("api_timestamp"), "published_at")
    return late_messages(good).select("msg_offset", "id", "api_timestamp", "published_at",
                                      F.col("behind_seconds").cast("bigint"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs return (used by the tests)

_GOOD = with_ctes(GOOD_MESSAGES)

STREAM_QUARANTINE_BAD_MESSAGES_SQL = _GOOD + """
SELECT c.msg_offset, c.published_at, m.value
FROM checked c JOIN comment_messages m USING (msg_offset) WHERE NOT c.good"""

STREAM_DEDUPE_COMMENTS_SQL = _GOOD + """
SELECT id, min(msg_offset) AS msg_offset, arg_min(to_timestamp(floor("timestamp")), msg_offset) AS api_timestamp
FROM good GROUP BY id"""

STREAM_LATE_COMMENT_AUDIT_SQL = _GOOD + """,
timed AS (
  SELECT msg_offset, id, to_timestamp(floor("timestamp")) AS api_timestamp, published_at,
         CAST(floor("timestamp") AS BIGINT) AS t,
         max(CAST(floor("timestamp") AS BIGINT)) OVER (ORDER BY msg_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM good
)
SELECT msg_offset, id, api_timestamp, published_at, high - t AS behind_seconds FROM timed WHERE high - t > 60"""
