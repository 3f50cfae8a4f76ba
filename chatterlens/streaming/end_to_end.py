"""Jobs that carry comments all the way: from a fetch to the feed, from the feed to the panels.

Every job keeps its tables and checkpoints in a folder of its own under the
store of its input, so that none changes what another returns, and running a
job again resumes it and leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.functions.columns import count_class, event_time, split_keywords, strip_space
from chatterlens.operators.dims import small
from chatterlens.operators.enrich import enrich_into
from chatterlens.operators.ingest import (encode_comments, filter_communities, first_fetch_per_id, flag_bad_records,
                                          normalize_comments, parse_comments, with_checked)
from chatterlens.operators.topics import assign_topic_first, define_topics, topic_dictionary
from chatterlens.plans.common import current_comments, current_dictionary, relabelled_history
from chatterlens.plans.history import rebuild_summaries
from chatterlens.plans.sql_parts import GOOD_MESSAGES, with_ctes
from chatterlens.plans.stored_comments import (FETCHED, STORED, STREAMED, comments_table, is_withdrawn, load_fetched, load_history,
                                               load_messages, withdraw)
from chatterlens.plans.topics import save_submission
from chatterlens.sources.store import KeyedTable, read_if_exists
from chatterlens.sources.tables import Resources, load_resources, read_table
from chatterlens.streaming.jobs import feed_stream, live_tables
from chatterlens.streaming.live import FINITE, LiveTables, from_topic, late_messages

TOPIC_RECORDS = "key string, partition int, offset bigint, timestamp timestamp, value string"


def _class_counts() -> list:
    return [F.count("*").alias("comment_count"),
            *[count_class("sentiment_score", c).alias(f"{c}_count") for c in ("positive", "negative", "neutral")]]


# ---------------------------------------------------------------------------
# Fetched comments -> partitioned feed -> enriched comments


def with_offsets(comments: DataFrame, next_offsets: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Add ``offset``: the place of each row in its ``partition``, by ``fetch_seq``, from ``next_offsets`` on.

    Rows are numbered inside blocks of fetch numbers and the blocks' counts
    are added up, so a partition that holds most rows is numbered by many tasks.
    """
    rows = comments.withColumn("__block", F.floor(F.col("fetch_seq") / block))
    by_block = Window.partitionBy("partition").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("partition", "__block").agg(F.count("*").alias("__n"))
              .withColumn("__before", F.coalesce(F.sum("__n").over(by_block), F.lit(0))).drop("__n"))
    inside = F.row_number().over(Window.partitionBy("partition", "__block").orderBy("fetch_seq")) - 1
    return (rows.withColumn("__inside", inside).join(before, ["partition", "__block"]).join(small(next_offsets), "partition", "left")
            .withColumn("offset", F.coalesce("next_offset", F.lit(0)) + F.col("__before") + F.col("__inside"))
            .drop("__block", "__inside", "__before", "next_offset"))


def publish_comments(spark: SparkSession, raw: DataFrame, communities: DataFrame, feed_dir: str) -> None:
    """Append to the feed at ``feed_dir`` a message for each fetched comment that is not in it yet.

    The feed is laid out like a topic's records, one partition per configured
    community in code-point order, with the comment id as the message key.
    """
    names = communities.select("community").distinct()  # the window holds one row per community
    places = names.select("community", (F.row_number().over(Window.orderBy("community")) - 1).alias("partition"))
    kept = normalize_comments(filter_communities(raw, communities, F.col("subreddit.display_name")))
    first = first_fetch_per_id(kept, kept.columns)
    published = read_if_exists(spark, feed_dir)
    if published is None:
        published = spark.createDataFrame([], TOPIC_RECORDS)
    new = first.join(published.select(F.col("key").alias("id")), "id", "left_anti")
    new = new.withColumn("community", F.lower("subreddit")).join(small(places), "community")
    last = published.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    placed = with_offsets(new.select("fetch_seq", "id", "partition"), last)
    (encode_comments(new).join(placed, "fetch_seq")
     .select(F.col("id").alias("key"), "partition", "offset", F.current_timestamp().alias("timestamp"), "value")
     .write.mode("append").parquet(feed_dir))


def run_enrichment(feed: DataFrame, res: Resources, tables: LiveTables) -> None:
    """Enrich all messages now in ``feed``; each micro-batch replaces its own part of the table, so a replay lands once."""
    def land(batch: DataFrame, batch_id: int) -> None:
        enrich_into(batch.sparkSession, parse_comments(batch), res, f"{tables.table('enriched')}/batch={batch_id}")

    (feed.writeStream.foreachBatch(land).option("checkpointLocation", tables.checkpoint("enriched"))
     .trigger(**FINITE).start().awaitTermination())


def publish_and_read_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish fetched comments to a partitioned feed and enrich them from that feed, read as a stream."""
    tables = live_tables(spark, tables_dir, "published")
    res = load_resources(spark, tables_dir)
    publish_comments(spark, read_table(spark, tables_dir, "api_comments"), res.communities, tables.table("feed"))
    records = spark.readStream.schema(TOPIC_RECORDS).parquet(tables.table("feed"))
    run_enrichment(from_topic(records).withColumn("value", F.encode("value", "UTF-8")), res, tables)
    position = F.col("msg_offset")
    return spark.read.parquet(f"{tables.table('enriched')}/*").select(
        position.bitwiseAND(0xFFFF).cast("int").alias("feed_partition"), F.shiftright(position, 16).alias("feed_offset"),
        "id", "author", "upvotes", "api_timestamp", "sentiment_score", "keywords", "country")


# ---------------------------------------------------------------------------
# Comments of all sources -> one table -> panels


def run_landing(feed: DataFrame, res: Resources, table: KeyedTable, tables: LiveTables) -> None:
    """Load all messages now in ``feed`` into the comments table, bad ones into a quarantine table.

    A micro-batch that is run again after a stop changes nothing.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_bad_records(batch)
        flagged.filter("is_bad").drop("is_bad").write.mode("overwrite").parquet(f"{tables.table('quarantine')}/batch={batch_id}")
        load_messages(table, parse_comments(batch), res)

    (feed.writeStream.foreachBatch(land).option("checkpointLocation", tables.checkpoint("comments"))
     .trigger(**FINITE).start().awaitTermination())


def _panels(spark: SparkSession, tables_dir: str, table: KeyedTable, tables: LiveTables) -> DataFrame:
    """Label the comments table and rebuild the four summaries from it; returns the labelled comments."""
    labelled = assign_topic_first(table.read(), current_dictionary(spark, tables_dir), key="id")
    rebuild_summaries(spark, labelled.filter("NOT withdrawn"), read_table(spark, tables_dir, "country_codes"), tables.table("panels"))
    return labelled


def live_comments_to_panels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into the table that holds the history, relabel that table and count sentiment per country and topic."""
    tables, table = live_tables(spark, tables_dir, "live_comments"), comments_table(spark, tables_dir)
    load_history(table, read_table(spark, tables_dir, "comment_history"))
    run_landing(feed_stream(spark, tables_dir), load_resources(spark, tables_dir), table, tables)
    return _panels(spark, tables_dir, table, tables).groupBy("country", "topic").agg(*_class_counts())


def all_sources_to_panels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored, streamed and fetched comments in one table, and per country and topic how many came from each."""
    tables, table = live_tables(spark, tables_dir, "all_sources"), comments_table(spark, tables_dir, "comments_of_all_sources")
    res = load_resources(spark, tables_dir)
    load_history(table, read_table(spark, tables_dir, "comment_history"))
    load_fetched(table, read_table(spark, tables_dir, "api_comments"), res)
    run_landing(feed_stream(spark, tables_dir), res, table, tables)
    from_source = lambda origin, name: F.count_if(F.col("origin") == origin).alias(name)
    return _panels(spark, tables_dir, table, tables).groupBy("country", "topic").agg(
        *_class_counts(), from_source(STORED, "stored_count"), from_source(STREAMED, "streamed_count"), from_source(FETCHED, "fetched_count"))


def purge_withdrawn_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take withdrawn comments out of a comments table and its panels, and count them per country and topic.

    A comment is withdrawn if any version of it, stored or sent, says so.
    """
    tables, table = live_tables(spark, tables_dir, "purged"), comments_table(spark, tables_dir, "comments_not_withdrawn")
    history = read_table(spark, tables_dir, "comment_history")
    load_history(table, history)
    run_landing(feed_stream(spark, tables_dir), load_resources(spark, tables_dir), table, tables)
    sent = parse_comments(read_table(spark, tables_dir, "comment_messages"))
    withdraw(table, history.filter(is_withdrawn()).select("id").unionByName(sent.filter(is_withdrawn()).select("id")))
    return _panels(spark, tables_dir, table, tables).groupBy("country", "topic").agg(
        F.count_if(~F.col("withdrawn")).alias("comment_count"), *_class_counts()[1:], F.count_if("withdrawn").alias("withdrawn_count"))


# ---------------------------------------------------------------------------
# Submitted topics


def apply_submitted_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment per country on each submitted topic; the newest submission becomes the dictionary of the summaries.

    All submissions are matched in one pass over the comments, each as if its
    keywords were the whole dictionary.
    """
    root = live_tables(spark, tables_dir, "submitted").root
    requests = read_table(spark, tables_dir, "topic_requests")
    latest = current_comments(spark, tables_dir)
    saved = save_submission(spark, requests, f"{root}/saved_topics")
    rows = relabelled_history(spark, tables_dir, topic_dictionary(saved, "request_id"), latest)
    rebuild_summaries(spark, rows, read_table(spark, tables_dir, "country_codes"), root)

    keywords = (define_topics(requests).select("request_id", F.lower(strip_space("keyword")).alias("keyword"))
                .filter("keyword != ''").distinct())
    phrases = latest.select("id", "country", "sentiment_score", F.explode(F.array_distinct(split_keywords("keywords"))).alias("keyword"))
    matched = phrases.join(small(keywords), "keyword").select("request_id", "id", "country", "sentiment_score").distinct()
    counts = matched.groupBy("request_id", "country").agg(*_class_counts())
    return counts.join(small(requests.select("request_id", "topic")), "request_id").select(
        "request_id", "topic", "country", "comment_count", "positive_count", "negative_count", "neutral_count")


# ---------------------------------------------------------------------------
# Feed health


def feed_health(log: DataFrame) -> DataFrame:
    """Hourly figures of ``log(msg_offset, published_at, is_good, id, api_timestamp)``.

    First deliveries and late messages are counted on their own and added up
    by hour, so the log is never joined with itself.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("published_at") / 3600) * 3600).alias("hour")
    good = log.filter("is_good")
    lag = F.floor((F.unix_micros("published_at") - F.unix_micros("api_timestamp")) / 1_000_000)
    zero = F.lit(0).cast("bigint")
    messages = log.groupBy(hour).agg(F.count("*").alias("messages"), F.count_if(~F.col("is_good")).alias("bad"),
                                     F.max(F.when(F.col("is_good"), lag)).alias("lag")).withColumns({"firsts": zero, "late": zero})
    firsts = good.groupBy("id").agg(F.min_by("published_at", "msg_offset").alias("published_at")).groupBy(hour).agg(
        F.count("*").alias("firsts"))
    late = late_messages(good).groupBy(hour).agg(F.count("*").alias("late"))
    parts = messages.unionByName(firsts, allowMissingColumns=True).unionByName(late, allowMissingColumns=True)
    total = lambda c: F.sum(c).cast("bigint")
    return parts.groupBy("hour").agg(
        total("messages").alias("message_count"), total("bad").alias("bad_count"),
        (total("messages") - total("bad") - total("firsts")).alias("repeat_count"), total("late").alias("late_count"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"))


def feed_health_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly volume, broken, repeated and late messages and the longest delay of the live feed."""
    tables = live_tables(spark, tables_dir, "health")
    checked = with_checked(feed_stream(spark, tables_dir))
    log = checked.select("msg_offset", "published_at", F.col("__good").alias("is_good"), F.when(F.col("__good"), F.col("id")).alias("id"),
                         F.when(F.col("__good"), event_time("timestamp")).alias("api_timestamp"))
    (log.writeStream.format("parquet").option("checkpointLocation", tables.checkpoint("message_log"))
     .trigger(**FINITE).start(tables.table("message_log")).awaitTermination())
    return feed_health(spark.read.schema(log.schema).parquet(tables.table("message_log")))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs return (used by the tests)

APPLY_SUBMITTED_TOPICS_SQL = r"""
WITH latest AS (
  SELECT * FROM comment_history QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_timestamp DESC, uuid DESC) = 1
), wanted AS (
  SELECT DISTINCT request_id, topic, lower(trim(unnest(string_split(reply, ',')), E' \t\n\r')) AS keyword FROM topic_requests
), phrases AS (
  SELECT id, country, CAST(sentiment_score AS DOUBLE) AS score,
         lower(trim(unnest(string_split(keywords, ',')), E' \t\n\r')) AS keyword FROM latest
), matched AS (
  SELECT DISTINCT request_id, topic, id, country, score FROM phrases JOIN wanted USING (keyword) WHERE keyword != ''
)
SELECT request_id, topic, country, count(*) AS comment_count, count(*) FILTER (score >= 0.05) AS positive_count,
       count(*) FILTER (score <= -0.05) AS negative_count, count(*) FILTER (score > -0.05 AND score < 0.05) AS neutral_count
FROM matched GROUP BY ALL"""

FEED_HEALTH_HOURLY_SQL = with_ctes(GOOD_MESSAGES) + """,
timed AS (
  SELECT msg_offset, id, to_timestamp(floor("timestamp")) AS event,
         max(floor("timestamp")) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - floor("timestamp") AS behind,
         row_number() OVER (PARTITION BY id ORDER BY msg_offset) AS delivery
  FROM good
)
SELECT date_trunc('hour', m.published_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS message_count,
       count(*) FILTER (t.msg_offset IS NULL) AS bad_count, count(*) FILTER (t.delivery > 1) AS repeat_count,
       count(*) FILTER (t.behind > 60) AS late_count,
       CAST(max(floor((epoch_us(m.published_at) - epoch_us(t.event)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM comment_messages m LEFT JOIN timed t USING (msg_offset) GROUP BY 1"""
