"""Discovery jobs (related keywords, hot subjects) and the feed-to-share report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.columns import count_class
from chatterlens.operators.discovery import discover_topics, expand_topic, hot_topics, request_seeds
from chatterlens.operators.enrich import enrich_table
from chatterlens.operators.history import latest_per_key
from chatterlens.operators.topics import assign_topic_first
from chatterlens.plans.common import PANEL_PERIOD, current_comments, current_dictionary, feed_comments
from chatterlens.session import store_dir
from chatterlens.sources.tables import load_resources, read_table


def expand_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related keywords for each typed topic, mined from phrase co-occurrence in the stored comments."""
    comments = current_comments(spark, tables_dir, ("keywords",))
    return expand_topic(comments, request_seeds(read_table(spark, tables_dir, "topic_requests")), k=20)


def hot_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five one-word phrases in the most comments of the default period, capitalized."""
    return hot_topics(current_comments(spark, tables_dir, ("keywords", "api_timestamp")), *PANEL_PERIOD, k=5)


def discover_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five different subjects of the stored comments, each with its keywords, to suggest as topics."""
    return discover_topics(current_comments(spark, tables_dir, ("keywords",)), k=5)


def latest_feed_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comments table a live job leaves: the last good message of each id."""
    return latest_per_key(feed_comments(spark, tables_dir), ["id"], ["msg_offset"])


def topic_sentiment_share(comments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per country and topic: class shares of scored comments, in percent."""
    labelled = assign_topic_first(comments, dictionary, key="id")
    n = F.count(F.lit(1))
    return labelled.groupBy("country", "topic").agg(
        *[(count_class("sentiment_score", c).cast("double") * 100.0 / n).alias(name)
          for c, name in (("positive", "popularity"), ("negative", "disliked"), ("neutral", "neutral"))])


def topic_sentiment_share_from_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from the raw feed to the share of each class per country and topic."""
    comments = enrich_table(spark, latest_feed_comments(spark, tables_dir), load_resources(spark, tables_dir),
                            f"{store_dir(spark, tables_dir)}/feed_comments", key="id")
    return topic_sentiment_share(comments, current_dictionary(spark, tables_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs return (used by the tests)

_PAIRS = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_timestamp DESC, uuid DESC) AS rn
    FROM comment_history) WHERE rn = 1
),
lists AS (
  SELECT id, api_timestamp,
         list_filter(list_transform(string_split(coalesce(keywords, ''), ','),
                                    lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))), lambda x: x <> '') AS ps
  FROM latest
),
pairs AS (SELECT DISTINCT id, api_timestamp, unnest(ps) AS phrase FROM lists)"""

HOT_TOPICS_SQL = "WITH " + _PAIRS.strip() + """,
counts AS (
  SELECT phrase, CAST(count(DISTINCT id) AS BIGINT) AS comment_count FROM pairs
  WHERE api_timestamp > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND api_timestamp < TIMESTAMPTZ '2026-03-31 00:00:00+00'
    AND NOT regexp_matches(phrase, '\\s')
  GROUP BY phrase
)
SELECT CAST(row_number() OVER (ORDER BY comment_count DESC, phrase ASC) AS INTEGER) AS rank,
       upper(substr(phrase, 1, 1)) || lower(substr(phrase, 2)) AS topic, comment_count
FROM counts ORDER BY comment_count DESC, phrase ASC LIMIT 5"""

EXPAND_TOPIC_SQL = "WITH " + _PAIRS.strip() + """,
seeds AS (
  SELECT DISTINCT lower(regexp_replace(topic, '^\\s+|\\s+$', '', 'g')) AS seed FROM topic_requests
  WHERE lower(regexp_replace(topic, '^\\s+|\\s+$', '', 'g')) <> ''
),
idp AS (SELECT DISTINCT id, phrase FROM pairs),
about AS (
  SELECT DISTINCT s.seed, p.id FROM seeds s JOIN idp p ON contains(' ' || p.phrase || ' ', ' ' || s.seed || ' ')
),
about_n AS (SELECT seed, count(*) AS n FROM about GROUP BY seed),
having_n AS (SELECT phrase, count(*) AS n FROM idp GROUP BY phrase),
both_n AS (
  SELECT a.seed, p.phrase, count(*) AS n FROM about a JOIN idp p ON p.id = a.id
  WHERE p.phrase <> a.seed GROUP BY ALL HAVING count(*) >= 3
),
scored AS (
  SELECT b.seed, b.phrase, b.n / (a.n + h.n - b.n) AS score
  FROM both_n b JOIN about_n a ON a.seed = b.seed JOIN having_n h ON h.phrase = b.phrase
),
ranked AS (
  SELECT seed, phrase AS keyword, row_number() OVER (PARTITION BY seed ORDER BY score DESC, phrase ASC) + 1 AS rank,
         score
  FROM scored
)
SELECT seed, seed AS keyword, 1 AS rank, CAST(NULL AS DOUBLE) AS score FROM seeds
UNION ALL SELECT seed, keyword, CAST(rank AS INTEGER), score FROM ranked WHERE rank <= 20"""
