"""Laws the operators must keep, and the shape of the plans they produce."""

import json

import pytest
from pyspark.sql import functions as F

from chatterlens.operators.history import latest_comment_versions, merge_feed_into_history, upsert_by_key
from chatterlens.operators.ingest import (encode_comments, newest_per_group, normalize_comments,
                                          parse_comments)
from chatterlens.operators.summaries import country_sentiment, topic_comment_summary, topic_keyword_summary
from chatterlens.operators.topics import assign_topic_first, assign_topics_all
from chatterlens.plans import dashboard
from chatterlens.plans.common import current_dictionary, feed_comments, relabelled_history
from chatterlens.operators.enrich import enrich_comments
from chatterlens.sources.tables import load_resources, read_table
from chatterlens.streaming.live import late_messages
from data_folders import data_dir


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_keyword_summary_summed_over_countries_is_the_topic_summary(spark, odd):
    labelled = relabelled_history(spark, odd)
    by_country = topic_keyword_summary(labelled).groupBy("topic", "matched_keyword", "api_timestamp") \
        .agg(F.sum("comment_count").alias("comment_count"))
    assert rows(by_country) == rows(topic_comment_summary(labelled), by_country.columns)


def test_class_counts_cover_every_scored_comment(spark, odd):
    labelled = relabelled_history(spark, odd)
    per = country_sentiment(labelled).agg(F.sum(F.col("positive_count") + F.col("negative_count")
                                                + F.col("neutral_count"))).first()[0]
    assert per == labelled.filter(F.col("sentiment_score").isNotNull()).count()
    classes = country_sentiment(labelled).agg(F.sum("positive_count"), F.sum("negative_count"),
                                              F.sum("neutral_count")).first()
    assert all(c > 0 for c in classes)


def test_first_match_is_the_head_of_all_matches(spark, odd):
    h = read_table(spark, odd, "comment_history").dropDuplicates(["uuid"]).select("uuid", "keywords")
    d = current_dictionary(spark, odd)
    every = {r.uuid: r for r in assign_topics_all(h, d).collect()}
    first = {r.uuid: r for r in assign_topic_first(h, d).collect()}
    assert any(r.topic != "other" for r in first.values())
    for u, r in first.items():
        e = every[u]
        assert r.topic == e.topic.split(",")[0]
        assert r.matched_keyword == (e.matched_keyword.split(",")[0] if e.matched_keyword else None)


def test_latest_versions_is_idempotent(spark, odd):
    once = latest_comment_versions(read_table(spark, odd, "comment_history"))
    assert rows(latest_comment_versions(once)) == rows(once)
    assert once.select("id").distinct().count() == once.count()


def test_upserting_the_same_updates_twice_changes_nothing(spark):
    existing = spark.createDataFrame([("a", 1, "old"), ("b", 5, "keep")], "id string, v int, x string")
    updates = spark.createDataFrame([("a", 2, "new"), ("a", 2, "new"), ("c", 1, "add"), ("b", 4, "stale")],
                                    "id string, v int, x string")
    once = upsert_by_key(existing, updates, ["id"], ["v"])
    twice = upsert_by_key(once, updates, ["id"], ["v"])
    assert rows(once) == rows(twice) == [("a", 2, "new"), ("b", 5, "keep"), ("c", 1, "add")]


def test_feed_merge_keeps_one_row_per_id_and_prefers_the_feed_on_ties(spark, odd):
    history = read_table(spark, odd, "comment_history")
    merged = merge_feed_into_history(history, feed_comments(spark, odd))
    assert merged.count() == merged.select("id").distinct().count()
    assert {r.source for r in merged.select("source").distinct().collect()} == {"history", "feed"}
    h = spark.createDataFrame([("u1", "c1", "b-old", "2026-03-01 00:00:00", "2026-03-02 00:00:00")],
                              "uuid string, id string, body string, api_timestamp string, ingest_timestamp string") \
        .select("uuid", "id", F.lit(None).cast("string").alias("author"), "body",
                F.lit(None).cast("string").alias("subreddit"), F.lit(1).alias("upvotes"), F.lit(0).alias("downvotes"),
                F.lit(False).alias("over_18"), F.to_timestamp("api_timestamp").alias("api_timestamp"),
                F.to_timestamp("ingest_timestamp").alias("ingest_timestamp"))
    f = spark.createDataFrame([(7, "2026-03-02 00:00:00", "c1", "b-new", 1772323200.0)],
                              "msg_offset bigint, published_at string, id string, body string, timestamp double") \
        .select("msg_offset", F.to_timestamp("published_at").alias("published_at"), "id",
                F.lit(None).cast("string").alias("author"), "body", F.lit(None).cast("string").alias("subreddit"),
                F.lit(2).alias("upvotes"), F.lit(0).alias("downvotes"), F.lit(False).alias("over_18"), "timestamp")
    out = merge_feed_into_history(h, f).collect()
    assert [(r.body, r.source) for r in out] == [("b-new", "feed")]


def test_shares_add_up_to_one_hundred(spark, odd):
    out = dashboard.sentiment_share_all_countries_job(spark, odd).collect()
    assert out
    for r in out:
        assert r.popularity + r.disliked + r.neutral == pytest.approx(100.0)


def test_repartitioning_changes_nothing(spark):
    d = data_dir("sf0.001")
    res = load_resources(spark, d)
    feed = feed_comments(spark, d)
    a = enrich_comments(feed, res)
    b = enrich_comments(feed.repartition(7, "id"), res)
    cols = ["msg_offset", "sentiment_score", "keywords", "country", "api_timestamp"]
    assert rows(a, cols) == rows(b, cols)


def test_two_round_top_n_is_exact(spark, odd):
    raw = read_table(spark, odd, "api_comments").withColumn("community", F.lower("subreddit.display_name"))
    order = [F.col("created_utc").desc(), F.col("id").asc(), F.col("fetch_seq").asc()]
    got = rows(newest_per_group(raw, "community", order, 3, ["id", "fetch_seq"], buckets=4),
               ["community", "fetch_seq", "rank"])
    pdf = raw.select("community", "created_utc", "id", "fetch_seq").toPandas()
    pdf = pdf.sort_values(["community", "created_utc", "id", "fetch_seq"], ascending=[True, False, True, True])
    pdf["rank"] = pdf.groupby("community", dropna=False).cumcount() + 1
    want = sorted((r.community, r.fetch_seq, r.rank) for r in pdf[pdf["rank"] <= 3].itertuples())
    assert [(str(a), b, c) for a, b, c in got] == [(str(a), b, c) for a, b, c in want]


def test_blocked_prefix_maximum_matches_a_running_maximum(spark, odd):
    good = parse_comments(read_table(spark, odd, "comment_messages")).select(
        "msg_offset", F.timestamp_seconds(F.floor("timestamp")).alias("api_timestamp"))
    got = rows(late_messages(good, block=7), ["msg_offset", "behind_seconds"])
    pdf = good.toPandas().sort_values("msg_offset")
    t = (pdf["api_timestamp"].astype("int64") // 10**9) if str(pdf["api_timestamp"].dtype).startswith("datetime64[ns") \
        else pdf["api_timestamp"].map(lambda x: int(x.timestamp()))
    high, want = None, []
    for off, sec in zip(pdf["msg_offset"], t):
        if high is not None and high - sec > 60:
            want.append((off, high - sec))
        high = sec if high is None else max(high, sec)
    assert got == sorted(want)
    assert want


def test_encoded_messages_parse_back_to_the_same_rows(spark, odd):
    normalized = normalize_comments(read_table(spark, odd, "api_comments"))
    encoded = encode_comments(normalized)
    for r in encoded.limit(50).collect():
        obj = json.loads(r.value)
        assert set(obj) == {"id", "author", "body", "subreddit", "upvotes", "downvotes", "over_18", "timestamp",
                            "permalink"}
    back = parse_comments(encoded.withColumnRenamed("fetch_seq", "msg_offset"), keep=("msg_offset",))
    cols = ["id", "author", "body", "subreddit", "upvotes", "downvotes", "over_18", "timestamp", "permalink"]
    assert rows(back.withColumnRenamed("msg_offset", "fetch_seq"), ["fetch_seq"] + cols) == \
        rows(normalized, ["fetch_seq"] + cols)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan_stays_in_the_jvm_and_broadcasts_dimensions(spark):
    d = data_dir("sf0.001")
    plan = _plan(enrich_comments(feed_comments(spark, d), load_resources(spark, d)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_panel_filters_reach_the_summary_scan(spark):
    import re
    d = data_dir("sf0.001")
    df = dashboard.sentiment_share_job(spark, d)
    df.collect()
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[[^\]]*day", plan), plan
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(topic", plan), plan


def test_a_dictionary_change_leaves_no_rows_of_the_old_labels(spark, tmp_path):
    from chatterlens.plans.history import reclassify_history, stored_summaries
    from chatterlens.operators.topics import topic_dictionary
    d = data_dir("sf0.001")
    root = str(tmp_path / "store")
    # A made-up earlier dictionary built from phrases the stored comments carry.
    phrases = [r.phrase for r in read_table(spark, d, "comment_history")
               .select(F.explode(F.split(F.lower("keywords"), ",")).alias("phrase"))
               .filter(F.length(F.trim("phrase")) > 0).limit(5).collect()]
    topic_json = json.dumps({"zzz-only-old": [p.strip() for p in phrases]})
    old = spark.createDataFrame([(1, topic_json)], "version_id bigint, topic_json string")
    reclassify_history(spark, d, topic_dictionary(old), 1, root)
    before = {r.topic for r in stored_summaries(spark, root)["country_sentiment"].select("topic").distinct().collect()}
    assert "zzz-only-old" in before
    reclassify_history(spark, d, current_dictionary(spark, d), 2, root)
    for name in ("country_sentiment", "topic_comment_summary", "topic_matched_keyword_summary"):
        topics = {r.topic for r in stored_summaries(spark, root)[name].select("topic").distinct().collect()}
        assert "zzz-only-old" not in topics
