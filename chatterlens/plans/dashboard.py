"""Dashboard panels over the summary tables.

Every panel first cuts a summary to one topic (exact match) and a time
range with both ends excluded; Catalyst pushes these predicates into the
summary scan.  Panel operators take a summary DataFrame; the jobs below
build the summaries from the relabelled history and use the dashboard's
default parameters: the current topic, the country ``'Australia'`` and
``PANEL_PERIOD``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators.summaries import utc_day
from chatterlens.operators.topics import OTHER_TOPIC, latest_version, topic_names
from chatterlens.plans.common import PANEL_PERIOD, current_topic
from chatterlens.plans.history import current_summaries
from chatterlens.plans.sql_parts import PERIOD, RELABELLED, TOPIC_ENTRIES, with_ctes
from chatterlens.sources.tables import read_table

DEFAULT_COUNTRY = "Australia"


def slice_summary(summary: DataFrame, topic: str, start: str, end: str, country: str | None = None,
                  time_col: str = "api_timestamp") -> DataFrame:
    """Rows of ``summary`` for ``topic`` (and ``country``) with start < time < end.

    A stored summary partitioned by ``day`` also gets the matching day
    range, so only the period's partitions are read; the column is dropped.
    """
    t = F.col(time_col)
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    cond = (F.col("topic") == F.lit(topic)) & (t > lo) & (t < hi)
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    if "day" in summary.columns:
        cond = cond & (F.col("day") >= utc_day(lo)) & (F.col("day") <= utc_day(hi))
        return summary.filter(cond).drop("day")
    return summary.filter(cond)


def keyword_frequency(keyword_summary: DataFrame, topic: str, country: str, start: str, end: str) -> DataFrame:
    """How often each matched keyword of the topic occurs in one country's comments."""
    return slice_summary(keyword_summary, topic, start, end, country).groupBy("matched_keyword") \
        .agg(F.sum("comment_count").alias("frequency"))


def _shares(df: DataFrame, pos: str, neg: str, neu: str) -> list:
    total = F.col(pos) + F.col(neg) + F.col(neu)

    def share(c: str):
        return F.try_divide(F.col(c).cast("double") * 100.0, total.cast("double"))
    return [share(pos).alias("popularity"), share(neg).alias("disliked"), share(neu).alias("neutral")]


def sentiment_share(per_country: DataFrame, topic: str, start: str, end: str,
                    country: str | None = None) -> DataFrame:
    """Percentages of positive, negative and neutral comments per country (null if none)."""
    sums = slice_summary(per_country, topic, start, end, country).groupBy("country", "topic").agg(
        F.sum("positive_count").alias("__p"), F.sum("negative_count").alias("__n"),
        F.sum("neutral_count").alias("__u"))
    return sums.select("country", *_shares(sums, "__p", "__n", "__u"))


def positive_by_country(summary: DataFrame, topic: str, start: str, end: str) -> DataFrame:
    """Positive totals per country for the topic (no country filter), as int."""
    return slice_summary(summary, topic, start, end).groupBy(F.col("country").alias("label")) \
        .agg(F.sum("total_positive").cast("int").alias("size"))


def negative_by_country(summary: DataFrame, topic: str, start: str, end: str) -> DataFrame:
    """Negative totals per country for the topic (no country filter)."""
    return slice_summary(summary, topic, start, end).groupBy(F.col("country").alias("label")) \
        .agg(F.sum("total_negative").alias("size"))


def sentiment_count_series(per_country: DataFrame, topic: str, country: str, start: str, end: str) -> DataFrame:
    """Class counts over time, one row per summary row, ordered by time."""
    return slice_summary(per_country, topic, start, end, country).select(
        "country", "topic", F.col("api_timestamp").alias("time"), F.col("positive_count").alias("positive"),
        F.col("negative_count").alias("negative"), F.col("neutral_count").alias("neutral")).orderBy("time")


def sentiment_score_series(per_country: DataFrame, topic: str, country: str, start: str, end: str) -> DataFrame:
    """Mean score over time, one row per summary row, ordered by time."""
    return slice_summary(per_country, topic, start, end, country).select(
        "country", "topic", F.col("api_timestamp").alias("time"),
        F.col("sentiment_score_avg").alias("avg_score")).orderBy("time")


def filter_options(versions: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Legal picker values: current topic names (stripped) plus 'other', and the countries."""
    names = topic_names(latest_version(versions)).select(
        F.lit("topic").alias("variable"), F.regexp_replace("topic", r"(?U)^\s+|\s+$", "").alias("value"))
    other = versions.sparkSession.createDataFrame([("topic", OTHER_TOPIC)], "variable string, value string")
    countries = country_codes.select(F.lit("country").alias("variable"), F.col("country").alias("value"))
    return names.unionByName(other).unionByName(countries).distinct()


# ---------------------------------------------------------------------------
# Jobs with the dashboard's default parameters


class _Panel:
    """The stored summaries and the dashboard's default parameters."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.tables = current_summaries(spark, tables_dir)
        self.topic = current_topic(spark, tables_dir)
        self.start, self.end = PANEL_PERIOD

    @property
    def per_country(self) -> DataFrame:
        return self.tables["country_sentiment"]

    @property
    def summary(self) -> DataFrame:
        return self.tables["country_sentiment_summary"]

    @property
    def keywords(self) -> DataFrame:
        return self.tables["topic_matched_keyword_summary"]


def keyword_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each matched keyword of the current topic occurs in Australia's comments over the default period."""
    p = _Panel(spark, tables_dir)
    return keyword_frequency(p.keywords, p.topic, DEFAULT_COUNTRY, p.start, p.end)


def sentiment_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent positive, negative and neutral comments for the current topic in Australia over the default period."""
    p = _Panel(spark, tables_dir)
    return sentiment_share(p.per_country, p.topic, p.start, p.end, DEFAULT_COUNTRY)


def sentiment_share_all_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class shares for the current topic in every country over the default period."""
    p = _Panel(spark, tables_dir)
    return sentiment_share(p.per_country, p.topic, p.start, p.end)


def positive_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive comment totals per country for the current topic over the default period."""
    p = _Panel(spark, tables_dir)
    return positive_by_country(p.summary, p.topic, p.start, p.end)


def negative_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative comment totals per country for the current topic over the default period."""
    p = _Panel(spark, tables_dir)
    return negative_by_country(p.summary, p.topic, p.start, p.end)


def sentiment_count_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts per second for the current topic in Australia, in time order."""
    p = _Panel(spark, tables_dir)
    return sentiment_count_series(p.per_country, p.topic, DEFAULT_COUNTRY, p.start, p.end)


def sentiment_score_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per second for the current topic in Australia, in time order."""
    p = _Panel(spark, tables_dir)
    return sentiment_score_series(p.per_country, p.topic, DEFAULT_COUNTRY, p.start, p.end)


def slice_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country sentiment summary cut to the current topic and the default period."""
    p = _Panel(spark, tables_dir)
    return slice_summary(p.per_country, p.topic, p.start, p.end)


def filter_options_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal values of the topic and country pickers."""
    return filter_options(read_table(spark, tables_dir, "topic_versions"),
                          read_table(spark, tables_dir, "country_codes"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the panels return (used by the tests)

_BASE = with_ctes(TOPIC_ENTRIES, RELABELLED)

KEYWORD_FREQUENCY_SQL = _BASE + f"""
SELECT matched_keyword, CAST(sum(comment_count) AS BIGINT) AS frequency
FROM keyword_summary
WHERE topic = (SELECT topic FROM current_topic) AND country = 'Australia' AND {PERIOD}
GROUP BY matched_keyword"""

_SHARES = """
  CAST(sum(positive_count) AS DOUBLE) * 100.0 / nullif(sum(positive_count + negative_count + neutral_count), 0)
    AS popularity,
  CAST(sum(negative_count) AS DOUBLE) * 100.0 / nullif(sum(positive_count + negative_count + neutral_count), 0)
    AS disliked,
  CAST(sum(neutral_count) AS DOUBLE) * 100.0 / nullif(sum(positive_count + negative_count + neutral_count), 0)
    AS neutral"""

SENTIMENT_SHARE_SQL = _BASE + f"""
SELECT country, {_SHARES}
FROM country_sentiment
WHERE topic = (SELECT topic FROM current_topic) AND country = 'Australia' AND {PERIOD}
GROUP BY country, topic"""

SENTIMENT_SHARE_ALL_COUNTRIES_SQL = _BASE + f"""
SELECT country, {_SHARES}
FROM country_sentiment
WHERE topic = (SELECT topic FROM current_topic) AND {PERIOD}
GROUP BY country, topic"""

POSITIVE_BY_COUNTRY_SQL = _BASE + f"""
SELECT country AS label, CAST(sum(total_positive) AS INTEGER) AS size
FROM country_summary WHERE topic = (SELECT topic FROM current_topic) AND {PERIOD}
GROUP BY country"""

NEGATIVE_BY_COUNTRY_SQL = _BASE + f"""
SELECT country AS label, CAST(sum(total_negative) AS BIGINT) AS size
FROM country_summary WHERE topic = (SELECT topic FROM current_topic) AND {PERIOD}
GROUP BY country"""

SENTIMENT_COUNT_SERIES_SQL = _BASE + f"""
SELECT country, topic, api_timestamp AS time, positive_count AS positive, negative_count AS negative,
       neutral_count AS neutral
FROM country_sentiment
WHERE topic = (SELECT topic FROM current_topic) AND country = 'Australia' AND {PERIOD}
ORDER BY time"""

SENTIMENT_SCORE_SERIES_SQL = _BASE + f"""
SELECT country, topic, api_timestamp AS time, sentiment_score_avg AS avg_score
FROM country_sentiment
WHERE topic = (SELECT topic FROM current_topic) AND country = 'Australia' AND {PERIOD}
ORDER BY time"""

SLICE_SUMMARY_SQL = _BASE + f"""
SELECT * FROM country_sentiment WHERE topic = (SELECT topic FROM current_topic) AND {PERIOD}"""

FILTER_OPTIONS_SQL = with_ctes(TOPIC_ENTRIES) + """
SELECT DISTINCT 'topic' AS variable, regexp_replace(topic, '^\\s+|\\s+$', '', 'g') AS value
FROM topic_nodes WHERE version_id = (SELECT version_id FROM latest_version)
UNION SELECT 'topic', 'other'
UNION SELECT 'country', country FROM country_codes"""
