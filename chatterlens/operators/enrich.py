"""Enrichment of parsed comments: event time, sentiment, key phrases, country.

All text work happens inside the comment's row, so the only shuffle is the one
that deals the comments to tasks.  :func:`enrich_into` persists that copy while
it measures the texts and writes the result: the feed is parsed once and
shuffled once, and a lost executor only recomputes its own cached blocks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.columns import event_time, row_id
from chatterlens.operators.geo import classify_country
from chatterlens.operators.keywords import extract_keywords
from chatterlens.operators.sentiment import score_sentiment
from chatterlens.sources.store import new_folder, set_state
from chatterlens.sources.tables import Resources


# The text of one task.  Cut into words for the sorts and windows, it takes up to a hundred times as much memory.
TASK_TEXT_BYTES = 4 * 1024 * 1024


def in_small_tasks(df: DataFrame, key: str, text_col: str = "body", dealt: bool = False) -> DataFrame:
    """Deal ``df`` by ``key`` to so many tasks that the text of each stays small, however much there is.

    The texts are measured first, so ``df`` should be persisted or quick to
    read.  ``dealt`` says that it is dealt by ``key`` already; if there is
    little text, it then stays as it is.
    """
    tasks = (df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // TASK_TEXT_BYTES + 1
    cores = df.sparkSession.sparkContext.defaultParallelism
    if tasks > cores:  # a last round of a few tasks would leave the other cores idle
        return df.repartition(-(-tasks // cores) * cores, key)
    return df if dealt else df.repartition(key)


def enrich_text(df: DataFrame, res: Resources, key: str, text_col: str = "body") -> DataFrame:
    """Add ``sentiment_score`` and ``keywords`` computed from ``text_col``."""
    return extract_keywords(score_sentiment(df, res.lexicon, res.modifiers, key, text_col), res.stop_words, key, text_col)


def enrich_comments(comments: DataFrame, res: Resources, key: str = "msg_offset",
                    with_row_id: bool = False) -> DataFrame:
    """Parsed wire comments -> stored comment rows.

    Adds ``api_timestamp`` (floor of the epoch seconds, UTC, when the rows
    carry a raw ``timestamp``, which is then dropped), ``sentiment_score``,
    ``keywords``, ``country`` and, if asked, the stable ``uuid`` row id.
    ``key`` must be unique.  ``comments`` are read several times, so they
    should be persisted.
    """
    return _enriched(in_small_tasks(comments, key), res, key, with_row_id)


def _enriched(staged: DataFrame, res: Resources, key: str, with_row_id: bool) -> DataFrame:
    enriched = enrich_text(staged, res, key)
    enriched = classify_country(enriched, res.communities, "subreddit")
    if "timestamp" in staged.columns:
        enriched = enriched.withColumn("api_timestamp", event_time("timestamp")).drop("timestamp")
    if with_row_id:
        enriched = enriched.withColumn("uuid", row_id("id"))
    return enriched


def enrich_into(spark: SparkSession, comments: DataFrame, res: Resources, path: str, key: str = "msg_offset",
                with_row_id: bool = False, mode: str = "overwrite", partitioned: bool = False) -> DataFrame:
    """Enrich ``comments`` into the Parquet table at ``path`` and return a reader of it.

    The key-partitioned input is persisted (memory, then disk) for the
    duration of the write and released afterwards.  ``partitioned=True``
    says the input is already hash partitioned by ``key`` (for instance,
    raw messages repartitioned before parsing, so the parse runs on every
    partition), and no second shuffle is added.
    """
    staged = (comments if partitioned else comments.repartition(key)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Measuring the texts fills the cache: the branches below would
        # otherwise each compute it when they start side by side.
        _enriched(in_small_tasks(staged, key, dealt=True), res, key, with_row_id).write.mode(mode).parquet(path)
    finally:
        staged.unpersist()
    return spark.read.parquet(path)


def enrich_table(spark: SparkSession, comments: DataFrame, res: Resources, path: str, key: str = "msg_offset",
                 partitioned: bool = False) -> DataFrame:
    """Make the enriched ``comments`` the new content of the stored table at ``path`` and return a reader of it."""
    folder = new_folder(path)
    enriched = enrich_into(spark, comments, res, folder, key, partitioned=partitioned)
    set_state(spark, path, [folder])
    return enriched
