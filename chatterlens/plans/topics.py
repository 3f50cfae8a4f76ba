"""Topic dictionary jobs: saved versions, submissions and ISO codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators.geo import attach_iso_code
from chatterlens.operators.topics import define_topics, read_topics, submission_json, topic_dictionary
from chatterlens.plans.sql_parts import TOPIC_ENTRIES, with_ctes
from chatterlens.session import store_dir
from chatterlens.sources.store import replace_table
from chatterlens.sources.tables import read_table


def topic_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest saved dictionary inverted to keyword -> topic."""
    return topic_dictionary(read_table(spark, tables_dir, "topic_versions"))


def read_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved dictionary as rows of topic, position and keyword."""
    return read_topics(read_table(spark, tables_dir, "topic_versions")) \
        .select("version_id", "topic", F.col("topic_pos").cast("int"), F.col("keyword_pos").cast("int"),
                "keyword")


def save_submission(spark: SparkSession, requests: DataFrame, path: str) -> DataFrame:
    """Replace the saved dictionary with the newest request's topic and keywords."""
    return replace_table(spark, submission_json(requests), path)


def define_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic request as dictionary rows; the newest request is saved as the dictionary."""
    requests = read_table(spark, tables_dir, "topic_requests")
    save_submission(spark, requests, f"{store_dir(spark, tables_dir)}/saved_topics")
    return define_topics(requests).select("request_id", "topic", F.col("keyword_pos").cast("int"), "keyword")


def attach_iso_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ISO code of each country found in the stored comments."""
    countries = read_table(spark, tables_dir, "comment_history").select("country") \
        .filter(F.col("country").isNotNull()).distinct()
    return attach_iso_code(countries, read_table(spark, tables_dir, "country_codes"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs return (used by the tests)

TOPIC_DICTIONARY_SQL = with_ctes(TOPIC_ENTRIES) + "\nSELECT keyword, topic FROM dictionary"

READ_TOPICS_SQL = with_ctes(TOPIC_ENTRIES) + """
SELECT version_id, topic, CAST(topic_pos AS INTEGER) AS topic_pos, CAST(keyword_pos AS INTEGER) AS keyword_pos,
       keyword
FROM topic_entries"""

DEFINE_TOPICS_SQL = """
SELECT request_id, topic, CAST(i - 1 AS INTEGER) AS keyword_pos, string_split(reply, ',')[i] AS keyword
FROM topic_requests, range(1, len(string_split(reply, ',')) + 1) AS r(i)"""

ATTACH_ISO_CODE_SQL = """
SELECT h.country, c.iso_code
FROM (SELECT DISTINCT country FROM comment_history WHERE country IS NOT NULL) h
LEFT JOIN country_codes c ON c.country = h.country"""
