"""What each saved change of the topic dictionary did: comments that moved from topic to topic.

A comment's topic depends only on its country's panels and on which of its
phrases some dictionary knows.  So comments are first counted by that list of
phrases.  Lists are then labelled anew only under the versions that changed one
of their phrases: the work grows with the changes, not with comments times
versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.functions.columns import split_keywords
from chatterlens.operators.dims import small
from chatterlens.operators.topics import OTHER_TOPIC, dictionary_by_version
from chatterlens.plans.common import current_comments
from chatterlens.plans.sql_parts import RELABELLED, TOPIC_ENTRIES, with_ctes
from chatterlens.sources.store import saved
from chatterlens.sources.tables import read_table


def keyword_changes(versions: DataFrame, entries: DataFrame) -> DataFrame:
    """``(version_id, keyword, old_topic, topic)``: each keyword's topic under a version and the one before it.

    A null topic means that the keyword is not in that dictionary.  The window is
    over the version list, one row per saved dictionary.
    """
    following = versions.select("version_id", F.lead("version_id").over(Window.orderBy("version_id")).alias("__next"))
    old = (entries.join(following.filter("__next IS NOT NULL"), "version_id")
           .select(F.col("__next").alias("version_id"), "keyword", F.col("topic").alias("old_topic")))
    return entries.join(old, ["version_id", "keyword"], "full_outer").select("version_id", "keyword", "old_topic", "topic")


def topic_moves(comments: DataFrame, versions: DataFrame) -> DataFrame:
    """``(version_id, country, old_topic, new_topic, comment_count)`` of the comments that a saved dictionary moved.

    ``comments`` has a unique ``id``, ``country`` and ``keywords``.  Before the
    first version every comment is in the topic 'other'.
    """
    entries = saved(dictionary_by_version(versions), "dictionaries")
    changes = saved(keyword_changes(versions, entries), "keyword-changes")
    known = small(entries.select(F.col("keyword").alias("phrase")).distinct())
    phrases = comments.select("id", "country", F.posexplode(split_keywords("keywords")).alias("pos", "phrase")).join(known, "phrase")
    lists = phrases.groupBy("id", "country").agg(F.sort_array(F.collect_list(F.struct("pos", "phrase")))["phrase"].alias("phrases"))
    counted = saved(lists.groupBy("country", F.array_distinct("phrases").alias("phrases")).agg(F.count("*").alias("n")), "phrase-lists")

    each = counted.select("phrases").distinct().select("phrases", F.posexplode("phrases").alias("pos", "keyword"))
    touched = (each.join(changes.filter(~F.col("topic").eqNullSafe(F.col("old_topic"))), "keyword")
               .select("phrases", "version_id").distinct())

    def first(topic: str):
        match = F.min(F.when(F.col(topic).isNotNull(), F.struct("pos", topic)))
        return F.coalesce(match[topic], F.lit(OTHER_TOPIC))

    moved = (touched.join(each, "phrases").join(changes, ["version_id", "keyword"]).groupBy("phrases", "version_id")
             .agg(first("old_topic").alias("old_topic"), first("topic").alias("new_topic")).filter("old_topic <> new_topic"))
    return (counted.join(moved, "phrases").groupBy("version_id", "country", "old_topic", "new_topic")
            .agg(F.sum("n").alias("comment_count")))


def topic_change_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored comments each saved dictionary moved from which topic to which, per country."""
    return topic_moves(current_comments(spark, tables_dir, ("country", "keywords")), read_table(spark, tables_dir, "topic_versions"))


# DuckDB statement of what the job returns: every comment labelled under every version (used by the tests).
TOPIC_CHANGE_IMPACT_SQL = with_ctes(TOPIC_ENTRIES, RELABELLED) + """,
matches AS (
  SELECT d.version_id, p.id, arg_min(d.topic, p.pos) AS topic
  FROM phrases p JOIN versioned_dictionary d ON d.keyword = p.phrase GROUP BY ALL
),
labels AS (
  SELECT v.version_id, l.id, l.country, coalesce(m.topic, 'other') AS new_topic
  FROM topic_versions v CROSS JOIN latest l LEFT JOIN matches m ON m.version_id = v.version_id AND m.id = l.id
),
steps AS (
  SELECT version_id, country, lag(new_topic, 1, 'other') OVER (PARTITION BY id ORDER BY version_id) AS old_topic, new_topic FROM labels
)
SELECT version_id, country, old_topic, new_topic, count(*) AS comment_count FROM steps WHERE old_topic <> new_topic GROUP BY ALL"""
