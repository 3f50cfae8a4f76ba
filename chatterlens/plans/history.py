"""Relabelling the stored history and rebuilding the four summary tables.

When the topic dictionary changes, every current comment is relabelled by
the best-ranked-match rule from its stored phrases (text is not rescored)
and the four summaries are rebuilt from those labels.  Each summary is
replaced whole, so no row of an earlier labelling survives, and rerunning
gives the same tables.  The applied dictionary is recorded only after all
four writes succeed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.functions.columns import count_class
from chatterlens.operators.history import latest_comment_versions
from chatterlens.operators.summaries import (country_sentiment, country_sentiment_summary, float32_slot,
                                             topic_comment_summary, topic_keyword_summary, utc_day)
from chatterlens.operators.topics import dictionary_by_version, topic_content
from chatterlens.plans.common import current_comments, current_dictionary, relabelled_history
from chatterlens.session import store_dir
from chatterlens.sources.store import current_state, files_state, new_folder, replace_table, set_state, write_table
from chatterlens.sources.tables import read_table, table_path
from chatterlens.plans.sql_parts import RELABELLED, TOPIC_ENTRIES, with_ctes

# Partition column of the stored summaries.
DAY_PARTITION = "day"

SUMMARY_TABLES = ("country_sentiment", "country_sentiment_summary", "topic_comment_summary",
                  "topic_matched_keyword_summary")


def summaries_of(rows: DataFrame, country_codes: DataFrame) -> dict[str, DataFrame]:
    """The four summaries of labelled comment rows, at the exact second."""
    per_country = country_sentiment(rows)
    return {
        "country_sentiment": per_country,
        "country_sentiment_summary": country_sentiment_summary(per_country, country_codes),
        "topic_comment_summary": topic_comment_summary(rows),
        "topic_matched_keyword_summary": topic_keyword_summary(rows),
    }


def by_day(summary: DataFrame) -> DataFrame:
    """A summary with its ``day`` partition column, gathered by day; a large day is split over several tasks."""
    return summary.withColumn(DAY_PARTITION, utc_day(F.col("api_timestamp"))).hint("rebalance", F.col(DAY_PARTITION))


def rebuild_summaries(spark: SparkSession, rows: DataFrame, country_codes: DataFrame, root: str,
                      applied: dict | None = None) -> dict[str, DataFrame]:
    """Replace the four summary tables under ``root`` with those of ``rows``, all at once.

    The labelled rows are persisted once (memory, spilling to disk) for the
    four aggregates.  Tables are partitioned by UTC day, so a dashboard
    period prunes partitions at the scan.  ``applied`` is what the summaries
    show, for :func:`applied_state`.
    """
    rows = rows.select("id", "country", "topic", "matched_keyword", "sentiment_score", "api_timestamp") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    folder = new_folder(f"{root}/summaries")
    try:
        rows.count()
        tables = summaries_of(rows, country_codes)
        # The four writes only read the persisted rows, so they run as
        # concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            for write in [pool.submit(write_table, by_day(df), f"{folder}/{name}", [DAY_PARTITION]) for name, df in tables.items()]:
                write.result()
    finally:
        rows.unpersist()
    set_state(spark, f"{root}/summaries", [folder], applied)
    return {name: df.drop(DAY_PARTITION) for name, df in stored_summaries(spark, root).items()}


def stored_summaries(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four current summary tables, with their ``day`` partition column."""
    folder = current_state(spark, f"{root}/summaries").folders[0]
    return {name: spark.read.parquet(f"{folder}/{name}") for name in SUMMARY_TABLES}


def current_summaries(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The stored summaries, rebuilt first unless they carry the latest dictionary and the present history."""
    root = store_dir(spark, tables_dir)
    latest = read_table(spark, tables_dir, "topic_versions").agg(F.max("version_id")).first()[0]
    if applied_state(spark, root) != {"version_id": latest, "history": history_state(spark, tables_dir)}:
        reclassify_history(spark, tables_dir, current_dictionary(spark, tables_dir), latest, root)
    return stored_summaries(spark, root)


def history_state(spark: SparkSession, tables_dir: str) -> str:
    """What tells one state of the stored comments from another."""
    return files_state(spark, table_path(tables_dir, "comment_history"))


def applied_state(spark: SparkSession, root: str) -> dict:
    """The dictionary version and the history that the current summaries show; empty before the first rebuild."""
    state = current_state(spark, f"{root}/summaries")
    return state.note if state else {}


def reclassify_history(spark: SparkSession, tables_dir: str, dictionary: DataFrame | None = None,
                       version_id=None, root: str | None = None, latest: DataFrame | None = None) -> DataFrame:
    """Relabel all current comments and rebuild the four summaries.

    Returns the labels ``(id, topic, matched_keyword)``.  ``latest`` may
    pass in the current comment versions already computed.
    """
    root = root or store_dir(spark, tables_dir)
    history = history_state(spark, tables_dir)
    rows = relabelled_history(spark, tables_dir, dictionary, latest)
    rebuild_summaries(spark, rows, read_table(spark, tables_dir, "country_codes"), root,
                      {"version_id": version_id, "history": history})
    return rows.select("id", "topic", "matched_keyword")


def reclassify_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relabel all current comments with the latest dictionary and rebuild the four summaries."""
    versions = read_table(spark, tables_dir, "topic_versions")
    latest = versions.agg(F.max("version_id")).first()[0]
    return reclassify_history(spark, tables_dir, current_dictionary(spark, tables_dir), latest)


def topic_changes(versions: DataFrame) -> DataFrame:
    """``(version_id, changed, name_changed)`` for every saved dictionary, in order.

    A version changed when its mapping or topic-name set differs from the
    previous version's; the first version always has.  ``name_changed``
    compares only the first topic names.  The window is over the version
    list itself, one row per saved dictionary.
    """
    content = topic_content(versions)
    order = Window.orderBy("version_id")
    prev = content.select("*", F.lag("mapping").over(order).alias("__pm"),
                          F.lag("names").over(order).alias("__pn"),
                          F.lag("first_name").over(order).alias("__pf"),
                          F.lag("version_id").over(order).alias("__pv"))
    first = F.col("__pv").isNull()
    changed = first | (F.col("mapping") != F.col("__pm")) | (F.col("names") != F.col("__pn"))
    name_changed = first | ~F.col("first_name").eqNullSafe(F.col("__pf"))
    return prev.select("version_id", changed.alias("changed"), name_changed.alias("name_changed"))


def refresh_if_topics_changed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply, in order, every changed dictionary newer than the one last applied.

    The last applied version is kept under ``root`` and survives restarts;
    each changed version runs :func:`reclassify_history` and is recorded
    only after its rebuild is written.
    """
    root = root or store_dir(spark, tables_dir)
    versions = read_table(spark, tables_dir, "topic_versions")
    changes = topic_changes(versions)
    done = applied_state(spark, root).get("version_id")
    pending = changes.filter(F.col("changed"))
    if done is not None:
        pending = pending.filter(F.col("version_id") > F.lit(done))
    todo = [r[0] for r in pending.select("version_id").orderBy("version_id").collect()]
    if not todo:
        return changes
    # The current comments and the dictionaries are computed once for all
    # pending rebuilds.
    by_version = dictionary_by_version(versions).persist()
    latest = current_comments(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for vid in todo:
            dictionary = by_version.filter(F.col("version_id") == F.lit(vid)).drop("version_id")
            reclassify_history(spark, tables_dir, dictionary, vid, root, latest)
    finally:
        latest.unpersist()
        by_version.unpersist()
    return changes


def refresh_if_topics_changed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide per saved dictionary whether it changed, and rebuild history for each changed one."""
    return refresh_if_topics_changed(spark, tables_dir)


def _summary_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    rows = relabelled_history(spark, tables_dir)
    df = summaries_of(rows, read_table(spark, tables_dir, "country_codes"))[name]
    return replace_table(spark, by_day(df), f"{store_dir(spark, tables_dir)}/{name}", [DAY_PARTITION]) \
        .drop(DAY_PARTITION)


def country_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second class counts and mean score by country and topic, written to its table."""
    return _summary_job(spark, tables_dir, "country_sentiment")


def country_sentiment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second class totals and mean score by country, topic and ISO code, written to its table."""
    return _summary_job(spark, tables_dir, "country_sentiment_summary")


def topic_comment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second comment counts by topic and matched keyword, written to its table."""
    return _summary_job(spark, tables_dir, "topic_comment_summary")


def topic_keyword_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second comment counts by topic, country and matched keyword, written to its table."""
    return _summary_job(spark, tables_dir, "topic_matched_keyword_summary")


def country_sentiment_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily class counts and mean score (a mean over comments, not of seconds)."""
    return country_sentiment(relabelled_history(spark, tables_dir), bucket=utc_day, out_time="day")


def country_sentiment_by_slot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country sentiment at the 128-second grain of single-precision epoch seconds."""
    return country_sentiment(relabelled_history(spark, tables_dir), bucket=float32_slot, out_time="slot_time")


def keyword_frequency_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of each matched keyword per topic, over all countries."""
    per_second = topic_keyword_summary(relabelled_history(spark, tables_dir))
    return per_second.groupBy("topic", "matched_keyword", utc_day(F.col("api_timestamp")).alias("day")) \
        .agg(F.sum("comment_count").alias("frequency"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs return (used by the tests)

_BASE = with_ctes(TOPIC_ENTRIES, RELABELLED)

RECLASSIFY_HISTORY_SQL = _BASE + "\nSELECT id, topic, matched_keyword FROM relabelled"

COUNTRY_SENTIMENT_SQL = _BASE + "\nSELECT * FROM country_sentiment"

COUNTRY_SENTIMENT_SUMMARY_SQL = _BASE + "\nSELECT * FROM country_summary"

TOPIC_COMMENT_SUMMARY_SQL = _BASE + """
SELECT topic, coalesce(matched_keyword, 'unknown') AS matched_keyword, api_timestamp,
       CAST(count(*) AS BIGINT) AS comment_count
FROM relabelled GROUP BY ALL"""

TOPIC_KEYWORD_SUMMARY_SQL = _BASE + "\nSELECT * FROM keyword_summary"

COUNTRY_SENTIMENT_DAILY_SQL = _BASE + """
SELECT country, topic, CAST(timezone('UTC', api_timestamp) AS DATE) AS day,
    CAST(count(*) FILTER (WHERE CAST(sentiment_score AS DOUBLE) >= 0.05) AS BIGINT) AS positive_count,
    CAST(count(*) FILTER (WHERE CAST(sentiment_score AS DOUBLE) <= -0.05) AS BIGINT) AS negative_count,
    CAST(count(*) FILTER (WHERE CAST(sentiment_score AS DOUBLE) > -0.05
                          AND CAST(sentiment_score AS DOUBLE) < 0.05) AS BIGINT) AS neutral_count,
    avg(CAST(sentiment_score AS DOUBLE)) AS sentiment_score_avg
FROM relabelled GROUP BY ALL"""

COUNTRY_SENTIMENT_BY_SLOT_SQL = _BASE + """
SELECT country, topic,
    to_timestamp(CAST(CAST(CAST(epoch(api_timestamp) AS DOUBLE) AS FLOAT) AS DOUBLE)) AS slot_time,
    CAST(count(*) FILTER (WHERE CAST(sentiment_score AS DOUBLE) >= 0.05) AS BIGINT) AS positive_count,
    CAST(count(*) FILTER (WHERE CAST(sentiment_score AS DOUBLE) <= -0.05) AS BIGINT) AS negative_count,
    CAST(count(*) FILTER (WHERE CAST(sentiment_score AS DOUBLE) > -0.05
                          AND CAST(sentiment_score AS DOUBLE) < 0.05) AS BIGINT) AS neutral_count,
    avg(CAST(sentiment_score AS DOUBLE)) AS sentiment_score_avg
FROM relabelled GROUP BY ALL"""

KEYWORD_FREQUENCY_DAILY_SQL = _BASE + """
SELECT topic, matched_keyword, CAST(timezone('UTC', api_timestamp) AS DATE) AS day,
       CAST(sum(comment_count) AS BIGINT) AS frequency
FROM keyword_summary GROUP BY ALL"""

REFRESH_IF_TOPICS_CHANGED_SQL = with_ctes(TOPIC_ENTRIES) + """,
content AS (
  SELECT v.version_id,
    coalesce((SELECT string_agg(keyword || chr(31) || topic, chr(30) ORDER BY keyword)
              FROM versioned_dictionary d WHERE d.version_id = v.version_id), '') AS mapping,
    coalesce((SELECT string_agg(DISTINCT topic, chr(30) ORDER BY topic)
              FROM topic_nodes n WHERE n.version_id = v.version_id), '') AS names,
    (SELECT topic FROM topic_nodes n WHERE n.version_id = v.version_id ORDER BY topic_pos LIMIT 1) AS first_name
  FROM topic_versions v
),
ordered AS (
  SELECT *, lag(mapping) OVER w AS pm, lag(names) OVER w AS pn, lag(first_name) OVER w AS pf,
         lag(version_id) OVER w AS pv
  FROM content WINDOW w AS (ORDER BY version_id)
)
SELECT version_id,
       pv IS NULL OR mapping <> pm OR names <> pn AS changed,
       pv IS NULL OR first_name IS DISTINCT FROM pf AS name_changed
FROM ordered"""


def community_sentiment_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily class counts and mean stored score per community (lower-cased).

    Communities without a country stay apart here, where the country
    summaries fold them into Unknown.
    """
    latest = latest_comment_versions(read_table(spark, tables_dir, "comment_history"))
    rows = latest.select(F.lower("subreddit").alias("community"), "sentiment_score",
                         utc_day(F.col("api_timestamp")).alias("day"))
    return rows.groupBy("community", "day").agg(
        count_class("sentiment_score", "positive").alias("positive_count"),
        count_class("sentiment_score", "negative").alias("negative_count"),
        count_class("sentiment_score", "neutral").alias("neutral_count"),
        F.avg(F.col("sentiment_score").cast("double")).alias("sentiment_score_avg"))


COMMUNITY_SENTIMENT_DAILY_SQL = _BASE + """
SELECT lower(subreddit) AS community, CAST(timezone('UTC', api_timestamp) AS DATE) AS day,
    CAST(count(*) FILTER (WHERE CAST(sentiment_score AS DOUBLE) >= 0.05) AS BIGINT) AS positive_count,
    CAST(count(*) FILTER (WHERE CAST(sentiment_score AS DOUBLE) <= -0.05) AS BIGINT) AS negative_count,
    CAST(count(*) FILTER (WHERE CAST(sentiment_score AS DOUBLE) > -0.05
                          AND CAST(sentiment_score AS DOUBLE) < 0.05) AS BIGINT) AS neutral_count,
    avg(CAST(sentiment_score AS DOUBLE)) AS sentiment_score_avg
FROM latest GROUP BY ALL"""
