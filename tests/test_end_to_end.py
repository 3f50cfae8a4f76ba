"""The jobs from fetch to feed and from feed to panels, against the batch rules they must agree with."""

from functools import reduce

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatterlens.functions.columns import count_class
from chatterlens.plans import comments
from chatterlens.plans.common import current_dictionary
from chatterlens.operators.enrich import enrich_comments
from chatterlens.operators.ingest import filter_communities, parse_comments
from chatterlens.operators.topics import assign_topic_first
from chatterlens.plans.stored_comments import comments_table, load_messages
from chatterlens.sources.store import current_state
from chatterlens.sources.tables import load_resources, read_table
from chatterlens.streaming import end_to_end
from data_folders import data_dir

rows = lambda df: sorted(map(str, df.collect()))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_published_comments_are_enriched_once_each(spark, tables):
    d = data_dir(tables)
    found = end_to_end.publish_and_read_feed_job(spark, d).collect()
    known = {r.community: i for i, r in enumerate(read_table(spark, d, "communities").distinct().orderBy("community").collect())}
    first = {}
    for r in read_table(spark, d, "api_comments").orderBy("fetch_seq").collect():
        name = (r.subreddit.display_name or "").lower() if r.subreddit else ""
        if name in known:
            first.setdefault(r.id, (known[name], r.author.name if r.author else "deleted", r.ups))
    offsets, want = {}, set()
    for key, (place, author, ups) in first.items():
        offsets[place] = offsets.get(place, -1) + 1
        want.add((place, offsets[place], key, author, ups))
    assert want and len(found) == len(want)
    assert {(r.feed_partition, r.feed_offset, r.id, r.author, r.upvotes) for r in found} == want
    assert sorted(map(str, found)) == rows(end_to_end.publish_and_read_feed_job(spark, d))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_streamed_comments_reach_the_panels(spark, tables):
    d = data_dir(tables)
    panels = end_to_end.live_comments_to_panels_job(spark, d)
    merged = comments.merge_feed_into_history_job(spark, d).select("id", "source")
    stored = comments.latest_comment_versions_job(spark, d).select("id", "country", "keywords", F.col("sentiment_score").cast("double"))
    live = comments.enrich_comments_job(spark, d).join(
        read_table(spark, d, "comment_messages").select("msg_offset", "published_at"), "msg_offset")
    live = live.groupBy("id").agg(F.max_by(F.struct("country", "keywords", "sentiment_score"), F.struct("published_at", "msg_offset"))
                                  .alias("r")).select("id", "r.*")
    both = (merged.filter("source = 'history'").join(stored, "id").unionByName(merged.filter("source = 'feed'").join(live, "id")))
    want = assign_topic_first(both, current_dictionary(spark, d), key="id").groupBy("country", "topic").agg(
        F.count("*").alias("comment_count"),
        *[count_class("sentiment_score", c).alias(f"{c}_count") for c in ("positive", "negative", "neutral")])
    first = rows(panels)
    assert first and first == rows(want)
    assert rows(end_to_end.live_comments_to_panels_job(spark, d)) == first


def _winners(spark, d, fetched=True):
    """Of every comment id in all sources its newest version, by sorting: stored labels for stored ones, else from the text."""
    res = load_resources(spark, d)
    api = filter_communities(read_table(spark, d, "api_comments"), res.communities, F.col("subreddit.display_name"))
    sent = parse_comments(read_table(spark, d, "comment_messages"))
    text = ["id", "body", "subreddit"]
    stored = read_table(spark, d, "comment_history")
    versions = [stored.select(*text, "country", "keywords", F.col("sentiment_score").cast("double").alias("sentiment_score"),
                              F.col("ingest_timestamp").alias("at"), F.lit(0).alias("origin"), F.lit(0).cast("bigint").alias("n"), "uuid"),
                sent.select(*text, F.col("published_at").alias("at"), F.lit(2).alias("origin"), F.col("msg_offset").alias("n"))]
    if fetched:
        versions.append(api.select("id", "body", F.col("subreddit.display_name").alias("subreddit"), F.col("fetched_at").alias("at"),
                                   F.lit(1).alias("origin"), F.col("fetch_seq").alias("n")))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), versions)
    order = Window.partitionBy("id").orderBy(F.desc("at"), F.desc("origin"), F.desc("n"), F.desc("uuid"))
    best = every.withColumn("r", F.row_number().over(order)).filter("r = 1")
    fresh = enrich_comments(best.filter("origin > 0").select(*text, "origin"), res, key="id")
    both = best.filter("origin = 0").unionByName(fresh, allowMissingColumns=True)
    return assign_topic_first(both.select("id", "origin", "country", "keywords", "sentiment_score"), current_dictionary(spark, d), key="id")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_comments_of_all_sources_meet_once_in_one_table(spark, tables):
    d = data_dir(tables)
    found = end_to_end.all_sources_to_panels_job(spark, d)
    want = _winners(spark, d).groupBy("country", "topic").agg(
        F.count("*").alias("comment_count"),
        *[count_class("sentiment_score", c).alias(f"{c}_count") for c in ("positive", "negative", "neutral")],
        *[F.count_if(F.col("origin") == i).alias(n) for i, n in ((0, "stored_count"), (2, "streamed_count"), (1, "fetched_count"))])
    assert rows(found) == rows(want) and found.agg(F.min(F.col("stored_count") + F.col("streamed_count") + F.col("fetched_count") - F.col("comment_count"))).first()[0] == 0
    table = comments_table(spark, d, "comments_of_all_sources")
    state = current_state(spark, table.path)
    again = end_to_end.all_sources_to_panels_job(spark, d)
    assert rows(again) == rows(found) and current_state(spark, table.path) == state
    assert load_messages(table, parse_comments(read_table(spark, d, "comment_messages")), load_resources(spark, d)) == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_withdrawn_comments_leave_the_table_and_stay_out(spark, tables):
    d = data_dir(tables)
    found = end_to_end.purge_withdrawn_comments_job(spark, d)
    bodies = read_table(spark, d, "comment_history").select("id", "body").union(
        parse_comments(read_table(spark, d, "comment_messages")).select("id", "body"))
    gone = {r.id for r in bodies.collect() if r.body is not None and r.body.strip() in ("[deleted]", "[removed]")}
    rows_of = _winners(spark, d, fetched=False).collect()
    counts = {}
    for r in rows_of:
        c = counts.setdefault((r.country, r.topic), [0, 0, 0, 0, 0])
        c[0 if r.id not in gone else 4] += 1
        if r.id not in gone and r.sentiment_score is not None:
            c[1 if r.sentiment_score >= 0.05 else 2 if r.sentiment_score <= -0.05 else 3] += 1
    assert gone and {(r.country, r.topic): list(r)[2:] for r in found.collect()} == counts
    table = comments_table(spark, d, "comments_not_withdrawn")
    load_messages(table, parse_comments(read_table(spark, d, "comment_messages")), load_resources(spark, d))
    left = table.read().filter(F.col("id").isin(list(gone))).collect()
    assert left and all(r.withdrawn and r.body is None and r.author is None for r in left)
