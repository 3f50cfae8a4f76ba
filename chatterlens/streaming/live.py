"""The live pipeline: comment sink, quarantine, dedupe, labels and summaries."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.columns import join_keywords
from chatterlens.operators.dims import small
from chatterlens.operators.enrich import enrich_comments
from chatterlens.operators.ingest import flag_bad_records, parse_comments
from chatterlens.operators.keywords import ranked_phrases
from chatterlens.operators.summaries import (country_sentiment, country_sentiment_summary,
                                             topic_comment_summary, topic_keyword_summary)
from chatterlens.operators.topics import assign_topics_all, dictionary_by_version, topic_dictionary
from chatterlens.sources.store import KeyedTable
from chatterlens.sources.tables import Resources

MESSAGE_SCHEMA = "msg_offset bigint, published_at timestamp, value binary"
LATENESS = "1 minute"
SUMMARY_TRIGGER = {"processingTime": "10 seconds"}
FINITE = {"availableNow": True}

LANDED_COLUMNS = ["msg_offset", "published_at", "uuid", "id", "name", "author", "body", "subreddit",
                  "permalink", "upvotes", "downvotes", "over_18", "api_timestamp", "ingest_timestamp",
                  "sentiment_score", "keywords", "country", "topic", "matched_keyword"]
LANDED_SCHEMA = ("msg_offset bigint, published_at timestamp, uuid string, id string, name string, "
                 "author string, body string, subreddit string, permalink string, upvotes int, "
                 "downvotes int, over_18 boolean, api_timestamp timestamp, ingest_timestamp timestamp, "
                 "sentiment_score double, keywords string, country string, topic string, "
                 "matched_keyword string")
FIRST_SCHEMA = ("id string, msg_offset bigint, api_timestamp timestamp, country string, topic string, "
                "matched_keyword string, sentiment_score double")
FEED_FIRST_SCHEMA = "id string, msg_offset bigint, api_timestamp timestamp"


def read_feed_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> DataFrame:
    """The comment feed as a stream of ``(msg_offset, published_at, value)``.

    ``fmt='kafka'`` subscribes with ``options`` (``kafka.bootstrap.servers``,
    ``subscribe``); file formats read new files under ``path`` (a folder or a
    glob).
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**(options or {})).load()
        return from_topic(raw)
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


# A topic's partition number takes the lower bits of ``msg_offset``.
PARTITION_BITS = 16


def from_topic(records: DataFrame) -> DataFrame:
    """Records of a partitioned topic as feed messages.

    Offsets repeat across partitions, so ``msg_offset`` is made of both: it is
    unique, and orders messages by offset and then partition.
    """
    position = F.shiftleft(F.col("offset").cast("bigint"), PARTITION_BITS) + F.col("partition")
    return records.select(position.alias("msg_offset"), F.col("timestamp").alias("published_at"), "value")


@dataclass
class LiveTables:
    """Where the live pipeline keeps its tables and checkpoints."""

    root: str
    checkpoints: str = field(init=False)

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.checkpoints = f"{self.root}/_checkpoints"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"

    @property
    def landed_glob(self) -> str:
        return f"{self.root}/landed/*/*.parquet"


def label_live(enriched: DataFrame, versions: DataFrame) -> DataFrame:
    """Every-match labels under the dictionary saved last when the batch runs."""
    return assign_topics_all(enriched, topic_dictionary(versions), "keywords", key="msg_offset")


def land_whole(df: DataFrame, path: str, attempt: str) -> None:
    """Write ``df`` to the folder ``path`` so that readers see all of its files or none.

    The files are written to the new folder ``attempt``, which is then renamed;
    the shared storage must rename folders in one step.  A folder that is there
    already holds the same batch from before a restart and stays untouched, so
    streams that read it lose no file.
    """
    context = df.sparkSession.sparkContext
    target, source = (context._jvm.org.apache.hadoop.fs.Path(p) for p in (path, attempt))
    fs = target.getFileSystem(context._jsc.hadoopConfiguration())
    if fs.exists(target):
        return
    df.write.parquet(attempt)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"cannot rename {attempt} to {path}")


def land_batch(batch: DataFrame, batch_id: int, res: Resources, versions_reader: Callable[[], DataFrame],
               tables: LiveTables) -> None:
    """One micro-batch of the comment sink.

    Bad messages go to the quarantine partition of the batch; good ones are
    enriched, labelled with the dictionary read now, stamped with the
    processing time and written to the batch's partition of the landing
    log, and from there merged into the comments table.  A replayed batch
    lands once.
    """
    flagged = flag_bad_records(batch).persist()
    try:
        flagged.filter("is_bad").drop("is_bad").write.mode("overwrite") \
            .parquet(f"{tables.table('quarantine')}/batch={batch_id}")
        good = parse_comments(flagged.filter(~F.col("is_bad")).drop("is_bad")).repartition("msg_offset") \
            .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good.count()
            enriched = enrich_comments(good, res, key="msg_offset", with_row_id=True)
            labelled = label_live(enriched, versions_reader())
            out = labelled.withColumn("ingest_timestamp", F.current_timestamp()).select(*LANDED_COLUMNS)
            landed = f"{tables.table('landed')}/batch={batch_id}"
            land_whole(out, landed, f"{tables.table('landing')}/{batch_id}-{uuid.uuid4().hex[:12]}")
            comments_table(batch.sparkSession, tables).merge(batch.sparkSession.read.schema(LANDED_SCHEMA).parquet(landed))
        finally:
            good.unpersist()
    finally:
        flagged.unpersist()


def start_comment_sink(feed: DataFrame, res: Resources, versions_reader: Callable[[], DataFrame],
                       tables: LiveTables, trigger: dict | None = None) -> StreamingQuery:
    """Start the comment sink: parse, quarantine, enrich and land each micro-batch."""
    return (feed.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, res, versions_reader, tables))
            .option("checkpointLocation", tables.checkpoint("comments"))
            .trigger(**(trigger or {})).start())


def comments_table(spark: SparkSession, tables: LiveTables) -> KeyedTable:
    """The stored comments: the message with the greatest offset of each id."""
    return KeyedTable(spark, tables.table("comments"), LANDED_SCHEMA, "id", ["msg_offset"])


def first_messages(landed: DataFrame, cols: str = FIRST_SCHEMA) -> DataFrame:
    """The first message of each comment id, as a stream in update mode.

    The state of an id is its message of the lowest offset and the times of the
    first and the latest micro-batch that held the id.  An update of an id is
    its first only if the two are the same, so each id comes out once, also
    when one micro-batch holds several of its messages.
    """
    names = [c.split()[0] for c in cols.split(", ")]
    # The current time is one for each micro-batch, also when it runs again.
    seen = landed.select(*names, F.current_timestamp().alias("now")).groupBy("id").agg(
        F.min_by(F.struct(*names), "msg_offset").alias("first"), F.min("now").alias("since"), F.max("now").alias("latest"))
    return seen.filter("since = latest").select("first.*")


def _start_landing(first: DataFrame, name: str, tables: LiveTables, trigger: dict | None) -> StreamingQuery:
    """Start a stream that lands each micro-batch of ``first`` whole, in a folder of its own under the table ``name``."""
    def land(batch: DataFrame, batch_id: int) -> None:
        land_whole(batch, f"{tables.table(name)}/batch={batch_id}", f"{tables.table('landing')}/{name}-{batch_id}-{uuid.uuid4().hex[:12]}")

    return (first.writeStream.foreachBatch(land).outputMode("update").option("checkpointLocation", tables.checkpoint(name))
            .trigger(**(trigger or {})).start())


def start_dedupe(spark: SparkSession, tables: LiveTables, trigger: dict | None = None) -> StreamingQuery:
    """Start the first-message stream over the landing log."""
    landed = spark.readStream.schema(LANDED_SCHEMA).parquet(tables.landed_glob)
    return _start_landing(first_messages(landed), "first_messages", tables, trigger)


def first_message_stream(spark: SparkSession, tables: LiveTables, delay: str = LATENESS) -> DataFrame:
    """First messages with the event-time watermark the summaries use."""
    first = spark.readStream.schema(FIRST_SCHEMA).parquet(f"{tables.table('first_messages')}/*/*.parquet")
    return first.withWatermark("api_timestamp", delay)


def live_summaries(first: DataFrame, country_codes: DataFrame) -> dict[str, DataFrame]:
    """The four summaries of the watermarked first-message stream.

    The country summary chains an aggregate, a static ISO-code join and a
    second aggregate on the stream.
    """
    per_country = country_sentiment(first)
    return {
        "country_sentiment": per_country,
        "country_sentiment_summary": country_sentiment_summary(per_country, country_codes),
        "topic_comment_summary": topic_comment_summary(first),
        "topic_matched_keyword_summary": topic_keyword_summary(first),
    }


def start_summaries(spark: SparkSession, tables: LiveTables, country_codes: DataFrame,
                    trigger: dict | None = None, delay: str = LATENESS) -> dict[str, StreamingQuery]:
    """Start the four summary streams, each appending finished groups to its table."""
    trigger = trigger or SUMMARY_TRIGGER
    queries = {}
    for name, df in live_summaries(first_message_stream(spark, tables, delay), country_codes).items():
        queries[name] = (df.writeStream.format("parquet").outputMode("append")
                         .option("checkpointLocation", tables.checkpoint(name))
                         .trigger(**trigger).start(tables.table(name)))
    return queries


def start_quarantine(feed: DataFrame, tables: LiveTables, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that writes every bad feed message to the quarantine table."""
    bad = flag_bad_records(feed).filter("is_bad").select("msg_offset", "published_at", "value")
    return (bad.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", tables.checkpoint("bad_messages"))
            .trigger(**(trigger or {})).start(tables.table("bad_messages")))


def start_feed_dedupe(feed: DataFrame, tables: LiveTables, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream of the first good message of each id, straight from the feed."""
    good = parse_comments(feed).select("id", "msg_offset", F.timestamp_seconds(F.floor("timestamp"))
                                       .alias("api_timestamp"))
    return _start_landing(first_messages(good, FEED_FIRST_SCHEMA), "feed_first", tables, trigger)


def version_intervals(versions: DataFrame) -> DataFrame:
    """``(version_id, valid_from, valid_to)``: when each saved dictionary was in force.

    A version is in force from its save time until the next save (ties on
    save time go to the greater version id).  One row per saved version.
    """
    order = Window.orderBy("saved_at", "version_id")
    ranked = versions.select("version_id", "saved_at").withColumn(
        "valid_to", F.lead("saved_at").over(order))
    return ranked.select("version_id", F.col("saved_at").alias("valid_from"), "valid_to")


def version_in_force(messages: DataFrame, versions: DataFrame, time_col: str = "published_at") -> DataFrame:
    """Add ``version_id``: the saved dictionary in force at ``time_col`` (null before the first save).

    An as-of lookup written as an equi-join: each closed interval is
    exploded into the UTC days it covers (versions are few, so this table
    is small and broadcast), and a message joins it on its day with the
    exact bounds as an extra join condition; intervals do not overlap, so a
    message matches at most one.  The version saved last has an open
    interval and is found by one comparison with its save time.
    """
    intervals = version_intervals(versions)
    closed = intervals.filter(F.col("valid_to").isNotNull()).select(
        F.col("version_id").alias("__vid"), "valid_from", "valid_to",
        F.explode(F.sequence(F.to_date("valid_from"), F.to_date("valid_to"))).alias("__vday"))
    open_ended = intervals.filter(F.col("valid_to").isNull())
    open_id = open_ended.select(F.max("version_id")).scalar()
    open_from = open_ended.select(F.max("valid_from")).scalar()
    t = F.col(time_col)
    cond = (F.to_date(t) == F.col("__vday")) & (t >= F.col("valid_from")) & (t < F.col("valid_to"))
    joined = messages.join(small(closed), cond, "left")
    found = F.coalesce(F.col("__vid"), F.when(t >= open_from, open_id))
    return joined.select(*messages.columns, found.alias("version_id"))


def label_as_of(batch_comments: DataFrame, versions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Label messages with the dictionary in force at their publish time.

    Labels come from a join of each message's phrases with the inverted
    dictionaries on (version, phrase).
    """
    dated = version_in_force(batch_comments, versions)
    with_phrases = ranked_phrases(dated, "msg_offset", "body", stop_words)
    exploded = with_phrases.select("msg_offset", "version_id",
                                   F.posexplode(F.coalesce("__phrases", F.array().cast("array<string>")))
                                   .alias("__pos", "keyword"))
    dictionary = small(dictionary_by_version(versions))
    matched = exploded.join(dictionary, ["version_id", "keyword"]).groupBy("msg_offset").agg(
        F.sort_array(F.collect_list(F.struct("__pos", "topic", "keyword"))).alias("__m"))
    out = with_phrases.join(matched, "msg_offset", "left")
    has = F.coalesce(F.size("__m"), F.lit(0)) > 0
    return out.select(
        "msg_offset", "id", "version_id",
        F.when(has, F.array_join(F.transform("__m", lambda m: m["topic"]), ",")).otherwise(F.lit("other"))
        .alias("topic"),
        F.when(has, join_keywords(F.transform("__m", lambda m: m["keyword"]))).alias("matched_keyword"))


def start_labeller(feed: DataFrame, versions_reader: Callable[[], DataFrame], stop_words: DataFrame,
                   tables: LiveTables, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that labels each message under the dictionary in force when it arrived.

    The saved dictionaries are read again for every micro-batch.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        good = parse_comments(batch).persist(StorageLevel.MEMORY_AND_DISK)  # several branches read it
        try:
            label_as_of(good, versions_reader(), stop_words).write.mode("overwrite") \
                .parquet(f"{tables.table('labels')}/batch={batch_id}")
        finally:
            good.unpersist()
    return (feed.writeStream.foreachBatch(run).option("checkpointLocation", tables.checkpoint("labels"))
            .trigger(**(trigger or {})).start())


def with_lateness(comments: DataFrame, block: int = 1 << 20, step: int = 1, high_before: int | None = None) -> DataFrame:
    """Add ``behind_seconds``: how far a message's event time is behind the greatest of all messages before it.

    The greatest is a prefix maximum over the feed order, computed in blocks of
    ``block`` messages: each block's maximum, a running maximum over the (few)
    block rows, then a running maximum inside each block.  No task holds more
    than one block.  ``step`` is how far apart offsets are (a topic's hold the
    partition in their lower bits); ``high_before`` is the greatest event time,
    in seconds, of messages before these.  Null where no message came before.
    """
    t = F.unix_seconds(F.col("api_timestamp"))
    rows = comments.withColumn("__t", t).withColumn("__block", F.floor(F.col("msg_offset") / (block * step)))
    blocks = rows.groupBy("__block").agg(F.max("__t").alias("__bmax"))
    before = blocks.withColumn("__prior", F.max("__bmax").over(
        Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1))).select("__block", "__prior")
    inner = Window.partitionBy("__block").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of a million messages: a trillion messages make a million rows of 16 bytes.
    scored = rows.join(F.broadcast(before), "__block").withColumn("__inner", F.max("__t").over(inner))
    high = F.greatest(F.col("__prior"), F.col("__inner"), F.lit(high_before).cast("bigint"))
    return scored.withColumn("behind_seconds", high - F.col("__t")).drop("__t", "__block", "__prior", "__inner")


def late_messages(comments: DataFrame, delay_seconds: int = 60, **feed) -> DataFrame:
    """Messages whose event time is more than ``delay_seconds`` behind an earlier one; ``feed`` as in :func:`with_lateness`."""
    return with_lateness(comments, **feed).filter(F.col("behind_seconds") > delay_seconds)
