"""Comment-level jobs: parsing, enrichment and the rules applied to each comment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.columns import classify_sentiment, event_time, join_keywords, row_id, split_keywords
from chatterlens.operators.enrich import enrich_table
from chatterlens.operators.geo import classify_country
from chatterlens.operators.history import comments_by_reference_key, latest_comment_versions
from chatterlens.operators.ingest import flag_bad_records, parse_comments
from chatterlens.operators.keywords import extract_keywords
from chatterlens.operators.sentiment import score_sentiment
from chatterlens.operators.topics import assign_topic_first, assign_topics_all
from chatterlens.plans.common import current_dictionary, distinct_history, feed_comments
from chatterlens.plans.history import rebuild_summaries
from chatterlens.plans.sql_parts import GOOD_MESSAGES, TOPIC_ENTRIES, with_ctes
from chatterlens.plans.stored_comments import STREAMED, comments_table, load_history, load_messages
from chatterlens.session import store_dir
from chatterlens.sources.store import replace_table
from chatterlens.sources.tables import load_resources, read_table


def parse_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good feed messages flattened into the ten wire fields."""
    return feed_comments(spark, tables_dir)


def split_bad_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every message good or bad and write the bad ones to a quarantine table."""
    flagged = flag_bad_records(read_table(spark, tables_dir, "comment_messages"))
    path = f"{store_dir(spark, tables_dir)}/quarantine"
    bad = replace_table(spark, flagged.filter("is_bad").drop("is_bad"), path)
    good = flagged.filter(~F.col("is_bad")).select("msg_offset", F.lit(False).alias("is_bad"))
    return good.unionByName(bad.select("msg_offset", F.lit(True).alias("is_bad")))


def classify_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country of each good feed message's community."""
    comments = feed_comments(spark, tables_dir)
    return classify_country(comments, read_table(spark, tables_dir, "communities")).select("msg_offset", "country")


def comment_event_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event times of each good feed message, exact and at the float32 grain."""
    return feed_comments(spark, tables_dir).select(
        "msg_offset", event_time("timestamp").alias("api_timestamp"),
        event_time("timestamp", "float32").alias("api_timestamp_f32"))


def comment_row_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stable row id of each comment id in the feed."""
    return feed_comments(spark, tables_dir).select("id").distinct().select("id", row_id("id").alias("uuid"))


def enrich_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every good feed message enriched as the live job enriches it."""
    messages = read_table(spark, tables_dir, "comment_messages").repartition("msg_offset")
    enriched = enrich_table(spark, parse_comments(messages), load_resources(spark, tables_dir),
                            f"{store_dir(spark, tables_dir)}/enriched_feed", partitioned=True)
    return enriched.select("msg_offset", "id", "api_timestamp", "sentiment_score", "keywords", "country")


def score_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon sentiment score of every distinct stored comment, from its text."""
    res = load_resources(spark, tables_dir)
    return score_sentiment(distinct_history(spark, tables_dir).select("uuid", "body"),
                           res.lexicon, res.modifiers, key="uuid").select("uuid", "sentiment_score")


def extract_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked key phrases of every distinct stored comment, from its text."""
    res = load_resources(spark, tables_dir)
    return extract_keywords(distinct_history(spark, tables_dir).select("uuid", "body"),
                            res.stop_words, key="uuid").select("uuid", "keywords")


def classify_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment class of every distinct stored comment's stored score."""
    return distinct_history(spark, tables_dir).select(
        "uuid", classify_sentiment("sentiment_score").alias("sentiment_class"))


def split_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored comment's phrase list, cleaned, and joined back."""
    return distinct_history(spark, tables_dir).select("uuid", split_keywords("keywords").alias("keyword_list")) \
        .withColumn("keywords_joined", join_keywords("keyword_list"))


def assign_topics_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every-match topic labels of each distinct stored comment (the live rule)."""
    rows = distinct_history(spark, tables_dir).select("uuid", "keywords")
    return assign_topics_all(rows, current_dictionary(spark, tables_dir), key="uuid") \
        .select("uuid", "topic", "matched_keyword")


def assign_topic_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-ranked-match topic labels of each distinct stored comment (the relabelling rule)."""
    rows = distinct_history(spark, tables_dir).select("uuid", "keywords")
    return assign_topic_first(rows, current_dictionary(spark, tables_dir), key="uuid") \
        .select("uuid", "topic", "matched_keyword")


def latest_comment_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per stored comment id: the last landing wins."""
    return latest_comment_versions(read_table(spark, tables_dir, "comment_history"))


def find_comment(comments: DataFrame, row_uuid: str) -> DataFrame:
    """Every stored row whose uuid equals ``row_uuid`` (pushed into the scan)."""
    return comments.filter(F.col("uuid") == F.lit(row_uuid))


def find_comment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the rows of the smallest uuid in the history (a sample id)."""
    history = read_table(spark, tables_dir, "comment_history")
    first = history.agg(F.min("uuid")).first()[0]
    return find_comment(history, first)


def comments_by_reference_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed comments that survive under the original key (community, float32 event time)."""
    return comments_by_reference_key(feed_comments(spark, tables_dir))


def merge_feed_into_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the parsed feed into the comments table that holds the history, newest version first.

    Only changed comments are written; merging the same feed again writes nothing.
    """
    table = comments_table(spark, tables_dir)
    load_history(table, read_table(spark, tables_dir, "comment_history"))
    load_messages(table, feed_comments(spark, tables_dir), load_resources(spark, tables_dir))
    return table.read().select("id", "author", "body", "subreddit", "upvotes", "downvotes", "over_18", "api_timestamp",
                               F.when(F.col("origin") == STREAMED, "feed").otherwise("history").alias("source"))


def rescore_and_relabel_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute score, phrases, country and topic of every current comment from its text.

    The rescored comments and their four summaries are tables of their own:
    the panels go on showing stored scores and phrases.
    """
    res = load_resources(spark, tables_dir)
    latest = latest_comment_versions(read_table(spark, tables_dir, "comment_history")) \
        .drop("sentiment_score", "keywords", "country")
    root = f"{store_dir(spark, tables_dir)}/rescored"
    stored = enrich_table(spark, latest, res, f"{root}/comments", key="id")
    relabelled = assign_topic_first(stored, current_dictionary(spark, tables_dir), key="id")
    rebuild_summaries(spark, relabelled, read_table(spark, tables_dir, "country_codes"), root)
    return relabelled.select("id", "sentiment_score", "keywords", "country", "topic", "matched_keyword")


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs return (used by the tests)

_GOOD = with_ctes(GOOD_MESSAGES)

PARSE_COMMENTS_SQL = _GOOD + "\nSELECT * FROM good"

SPLIT_BAD_RECORDS_SQL = _GOOD + "\nSELECT msg_offset, NOT good AS is_bad FROM checked"

CLASSIFY_COUNTRY_SQL = _GOOD + """
SELECT g.msg_offset, coalesce(c.country, 'Unknown') AS country
FROM good g LEFT JOIN communities c ON c.community = lower(g.subreddit)"""

COMMENT_EVENT_TIMES_SQL = _GOOD + """
SELECT msg_offset, to_timestamp(floor("timestamp")) AS api_timestamp,
       to_timestamp(floor(CAST(CAST("timestamp" AS FLOAT) AS DOUBLE))) AS api_timestamp_f32
FROM good"""

COMMENT_ROW_IDS_SQL = _GOOD + """
SELECT id, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
           || '-' || substr(h, 21, 12) AS uuid
FROM (SELECT DISTINCT id, md5(id) AS h FROM good)"""

COMMENTS_BY_REFERENCE_KEY_SQL = _GOOD + """
SELECT subreddit, slot_time, arg_max(id, msg_offset) AS id, max(msg_offset) AS msg_offset
FROM (SELECT subreddit, to_timestamp(floor(CAST(CAST("timestamp" AS FLOAT) AS DOUBLE))) AS slot_time, id,
             msg_offset FROM good)
GROUP BY subreddit, slot_time"""

CLASSIFY_SENTIMENT_SQL = """
SELECT DISTINCT uuid, CASE WHEN CAST(sentiment_score AS DOUBLE) >= 0.05 THEN 'positive'
                           WHEN CAST(sentiment_score AS DOUBLE) <= -0.05 THEN 'negative'
                           WHEN sentiment_score IS NOT NULL THEN 'neutral' END AS sentiment_class
FROM comment_history"""

_KEYWORD_LISTS = """
WITH lists AS (
  SELECT DISTINCT uuid, keywords FROM comment_history
), cleaned AS (
  SELECT uuid, list_filter(list_transform(string_split(coalesce(keywords, ''), ','),
                                          lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))),
                           lambda x: x <> '') AS keyword_list
  FROM lists
)"""

SPLIT_KEYWORDS_SQL = _KEYWORD_LISTS + """
SELECT uuid, keyword_list, CASE WHEN len(keyword_list) > 0 THEN array_to_string(keyword_list, ',') END
       AS keywords_joined
FROM cleaned"""

_MATCHES = with_ctes(TOPIC_ENTRIES) + """,
lists AS (SELECT DISTINCT uuid, keywords FROM comment_history),
cleaned AS (
  SELECT uuid, list_filter(list_transform(string_split(coalesce(keywords, ''), ','),
                                          lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))),
                           lambda x: x <> '') AS keyword_list
  FROM lists
),
phr AS (SELECT uuid, unnest(keyword_list) AS phrase, unnest(range(len(keyword_list))) AS pos FROM cleaned),
matched AS (SELECT p.uuid, p.pos, p.phrase, d.topic FROM phr p JOIN dictionary d ON d.keyword = p.phrase)"""

ASSIGN_TOPICS_ALL_SQL = _MATCHES + """
SELECT c.uuid, coalesce(m.topics, 'other') AS topic, m.phrases AS matched_keyword
FROM cleaned c LEFT JOIN (
  SELECT uuid, string_agg(topic, ',' ORDER BY pos) AS topics, string_agg(phrase, ',' ORDER BY pos) AS phrases
  FROM matched GROUP BY uuid) m USING (uuid)"""

ASSIGN_TOPIC_FIRST_SQL = _MATCHES + """
SELECT c.uuid, coalesce(m.topic, 'other') AS topic, m.phrase AS matched_keyword
FROM cleaned c LEFT JOIN (
  SELECT uuid, arg_min(topic, pos) AS topic, arg_min(phrase, pos) AS phrase FROM matched GROUP BY uuid
) m USING (uuid)"""

LATEST_COMMENT_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_timestamp DESC, uuid DESC) AS rn
  FROM comment_history) WHERE rn = 1"""

FIND_COMMENT_SQL = "SELECT * FROM comment_history WHERE uuid = (SELECT min(uuid) FROM comment_history)"

MERGE_FEED_INTO_HISTORY_SQL = with_ctes(GOOD_MESSAGES) + """,
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_timestamp DESC, uuid DESC) AS rn
    FROM comment_history) WHERE rn = 1
),
candidates AS (
  SELECT id, author, body, subreddit, upvotes, downvotes, over_18, api_timestamp, 'history' AS source,
         ingest_timestamp AS version, 0 AS feed, NULL::BIGINT AS off FROM latest
  UNION ALL
  SELECT id, author, body, subreddit, upvotes, downvotes, over_18, to_timestamp(floor("timestamp")),
         'feed', published_at, 1, msg_offset FROM good
)
SELECT * EXCLUDE (rn, version, feed, off) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC, feed DESC, off DESC NULLS LAST) AS rn
  FROM candidates) WHERE rn = 1"""
