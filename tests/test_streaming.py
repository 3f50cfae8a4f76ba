"""Live jobs: stream results against DuckDB statements and against batch results."""

import pytest
from pyspark.sql import functions as F

from finite_feed import staged_feed_with_end
from chatterlens.functions.columns import row_id
from chatterlens.operators.enrich import enrich_comments
from chatterlens.operators.history import latest_per_key
from chatterlens.operators.ingest import parse_comments
from chatterlens.operators.summaries import country_sentiment, topic_keyword_summary
from chatterlens.operators.topics import assign_topics_all, topic_dictionary
from chatterlens.plans.discovery import latest_feed_comments
from chatterlens.sources.tables import load_resources, read_table
from chatterlens.streaming import jobs
from chatterlens.streaming.live import LiveTables, land_batch, read_feed_stream
from compare import assert_same, duck
from data_folders import data_dir

STATEMENTS = {
    "quarantine": (jobs.stream_quarantine_bad_messages_job, jobs.STREAM_QUARANTINE_BAD_MESSAGES_SQL),
    "dedupe": (jobs.stream_dedupe_comments_job, jobs.STREAM_DEDUPE_COMMENTS_SQL),
    "late": (jobs.stream_late_comment_audit_job, jobs.STREAM_LATE_COMMENT_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_stream_job_matches_statement(spark, name):
    job, sql = STATEMENTS[name]
    d = data_dir("odd")
    assert_same(job(spark, d), duck(d), sql)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_comment_sink_equals_batch_and_survives_restart(spark):
    d = data_dir("sf0.001")
    first = jobs.stream_enrich_comments_job(spark, d)
    cols = ["uuid", "id", "api_timestamp", "sentiment_score", "keywords", "country", "body"]
    streamed = _rows(first, cols)
    batch = enrich_comments(latest_feed_comments(spark, d), load_resources(spark, d), key="id")
    expected = _rows(batch.withColumn("uuid", row_id("id")), cols)
    assert streamed == expected
    again = _rows(jobs.stream_enrich_comments_job(spark, d), cols)
    assert again == streamed
    assert len({r[1] for r in streamed}) == len(streamed)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_live_summaries_equal_batch_on_time_input(spark, tmp_path, tables):
    d = data_dir(tables)
    feed_glob, end_epoch = staged_feed_with_end(spark, d, str(tmp_path))
    tables = LiveTables(str(tmp_path / "live"))
    got = jobs.run_summaries(spark, d, read_feed_stream(spark, feed_glob), tables)
    first = latest_per_key(parse_comments(read_table(spark, d, "comment_messages"))
                           .withColumn("__neg", -F.col("msg_offset")), ["id"], ["__neg"]).drop("__neg")
    enriched = enrich_comments(first, load_resources(spark, d), key="msg_offset")
    labelled = assign_topics_all(enriched, topic_dictionary(read_table(spark, d, "topic_versions")),
                                 key="msg_offset")
    real = F.col("api_timestamp") < F.timestamp_seconds(F.lit(end_epoch))
    cols = ["country", "topic", "api_timestamp", "positive_count", "negative_count", "neutral_count"]
    assert _rows(got["country_sentiment"].filter(real), cols) == _rows(country_sentiment(labelled), cols)
    kcols = ["topic", "country", "matched_keyword", "api_timestamp", "comment_count"]
    assert _rows(got["topic_matched_keyword_summary"].filter(real), kcols) == \
        _rows(topic_keyword_summary(labelled), kcols)


def test_a_replayed_batch_leaves_the_landed_files_alone(spark, tmp_path):
    d = data_dir("odd")
    tables = LiveTables(str(tmp_path / "live"))
    batch = read_table(spark, d, "comment_messages")
    land = lambda: land_batch(batch, 0, load_resources(spark, d), lambda: read_table(spark, d, "topic_versions"), tables)
    files = lambda: sorted((tmp_path / "live" / "landed").rglob("*.parquet"))
    land()
    before = files()
    land()
    assert before and files() == before
    assert spark.read.parquet(tables.landed_glob).count() == parse_comments(batch).count()


def _dictionary_of(topic_json):
    import json
    out = {}
    for topic, keywords in json.loads(topic_json).items():
        for k in keywords:
            key = k.strip().lower()
            if key:
                out[key] = topic
    return out


def test_labels_use_the_dictionary_in_force_when_published(spark):
    import brute_force as bf
    d = data_dir("odd")
    got = {r.msg_offset: (r.version_id, r.topic, r.matched_keyword)
           for r in jobs.stream_label_topics_current_dictionary_job(spark, d).collect()}
    versions = sorted((r.saved_at, r.version_id, r.topic_json)
                      for r in read_table(spark, d, "topic_versions").collect())
    stops = {r.word for r in read_table(spark, d, "stop_words").collect()}
    good = parse_comments(read_table(spark, d, "comment_messages")).collect()
    assert len(got) == len(good)
    seen_versions = set()
    for m in good:
        in_force = [v for v in versions if v[0] <= m.published_at]
        vid, dictionary = (in_force[-1][1], _dictionary_of(in_force[-1][2])) if in_force else (None, {})
        phrases = (bf.keywords(m.body, stops) or "").split(",") if m.body else []
        hits = [(dictionary[p], p) for p in phrases if p in dictionary]
        want = (vid, ",".join(t for t, _ in hits) if hits else "other", ",".join(p for _, p in hits) or None)
        assert got[m.msg_offset] == want, m.msg_offset
        seen_versions.add(vid)
    assert len(seen_versions) > 1
