"""The four time-keyed summary tables.

Each groups labelled comments by its dimensions and a time key.  With
``bucket=None`` the key is the exact event second (``api_timestamp``); a
duration such as ``'1 day'`` groups on tumbling windows instead, and a
callable may derive any other time key.  All are plain ``groupBy``
aggregates, so Spark combines them map-side before the shuffle and a hot
group (every unmatched comment is ``'other'``) costs no more than any other.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.columns import count_class
from chatterlens.operators.geo import attach_iso_code

UNKNOWN_KEYWORD = "unknown"

TimeKey = str | Callable[[Column], Column] | None


def _time_key(time_col: str, bucket: TimeKey, out: str) -> Column:
    t = F.col(time_col)
    if bucket is None:
        return t.alias(out)
    if callable(bucket):
        return bucket(t).alias(out)
    return F.window(t, bucket)["start"].alias(out)


def country_sentiment(df: DataFrame, bucket: TimeKey = None, time_col: str = "api_timestamp",
                      out_time: str = "api_timestamp", score_col: str = "sentiment_score") -> DataFrame:
    """Class counts and mean score by country, topic and time.

    Scores compare as doubles; null scores are in no class and not in the
    mean, which is null when every score is null.
    """
    return df.groupBy("country", "topic", _time_key(time_col, bucket, out_time)).agg(
        count_class(score_col, "positive").alias("positive_count"),
        count_class(score_col, "negative").alias("negative_count"),
        count_class(score_col, "neutral").alias("neutral_count"),
        F.avg(F.col(score_col).cast("double")).alias("sentiment_score_avg"),
    )


def country_sentiment_summary(per_country: DataFrame, country_codes: DataFrame,
                              time_col: str = "api_timestamp") -> DataFrame:
    """Country sentiment with ISO codes, totalled per country, topic, code and time.

    The mean is weighted by each input row's number of scored comments
    (the three class counts), so it stays the mean over comments at any
    grain rather than a mean of means.
    """
    coded = attach_iso_code(per_country, country_codes)
    scored = F.col("positive_count") + F.col("negative_count") + F.col("neutral_count")
    return coded.groupBy("country", "topic", "iso_code", time_col).agg(
        F.sum("positive_count").alias("total_positive"),
        F.sum("negative_count").alias("total_negative"),
        F.sum("neutral_count").alias("total_neutral"),
        F.try_divide(F.sum(F.col("sentiment_score_avg") * scored), F.sum(
            F.when(F.col("sentiment_score_avg").isNotNull(), scored))).alias("sentiment_score_avg"),
    )


def _keyword_label() -> Column:
    return F.coalesce(F.col("matched_keyword"), F.lit(UNKNOWN_KEYWORD)).alias("matched_keyword")


def topic_comment_summary(df: DataFrame, bucket: TimeKey = None, time_col: str = "api_timestamp",
                          out_time: str = "api_timestamp") -> DataFrame:
    """Comment count by topic, matched keyword (null shown as 'unknown') and time."""
    return df.groupBy("topic", _keyword_label(), _time_key(time_col, bucket, out_time)) \
        .agg(F.count(F.lit(1)).alias("comment_count"))


def topic_keyword_summary(df: DataFrame, bucket: TimeKey = None, time_col: str = "api_timestamp",
                          out_time: str = "api_timestamp") -> DataFrame:
    """Comment count by topic, country, matched keyword and time."""
    return df.groupBy("topic", "country", _keyword_label(), _time_key(time_col, bucket, out_time)) \
        .agg(F.count(F.lit(1)).alias("comment_count"))


def float32_slot(t: Column) -> Column:
    """Epoch seconds rounded to the nearest single-precision float, as a timestamp."""
    return F.timestamp_seconds(F.unix_seconds(t).cast("double").cast("float").cast("double").cast("long"))


def utc_day(t: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))
