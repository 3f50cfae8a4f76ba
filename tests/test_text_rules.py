"""Worked cases and brute-force comparisons for the text and labelling rules."""

import brute_force as bf
import pytest
from pyspark.sql import functions as F

from chatterlens.functions.columns import classify_sentiment, event_time, join_keywords, row_id, split_keywords
from chatterlens.operators import keywords, topics, words
from chatterlens.operators.dims import small
from chatterlens.operators.keywords import extract_keywords
from chatterlens.operators.sentiment import score_sentiment
from chatterlens.operators.topics import assign_topic_first, assign_topics_all, topic_dictionary
from chatterlens.sources.tables import read_table
from data_folders import data_dir


@pytest.fixture(scope="module")
def resources(spark):
    lexicon = spark.createDataFrame([("good", 1.9), ("bad", -2.5)], "word string, valence double")
    modifiers = spark.createDataFrame(
        [("very", "booster"), ("ly", "booster"), ("slightly", "dampener"), ("sh", "dampener"),
         ("not", "negator"), ("never", "negator"), ("nt", "negator"), ("but", "contrast"), ("wh", "contrast")],
        "word string, kind string")
    return lexicon, modifiers


SENTIMENT_CASES = [
    ("good", 0.4404), ("bad", -0.5423), ("not good", -0.3412), ("very good", 0.4927),
    ("GOOD day", 0.5622), ("good but bad", -0.5859), ("good!", 0.4926), ("good day!!!!!", 0.6209),
    ("good??", 0.5040), ("table!", 0.0), ("", 0.0), (None, 0.0), ("   ", 0.0),
]


def test_sentiment_worked_cases(spark, resources):
    lexicon, modifiers = resources
    df = spark.createDataFrame(list(enumerate(t for t, _ in SENTIMENT_CASES)), "k int, body string")
    got = {r.k: r.sentiment_score for r in score_sentiment(df, lexicon, modifiers, "k").collect()}
    for k, (_, want) in enumerate(SENTIMENT_CASES):
        assert got[k] == pytest.approx(want, abs=1e-9), SENTIMENT_CASES[k]


def test_sentiment_modifier_order_and_caps(spark, resources):
    lexicon, modifiers = resources
    texts = ["VERY good stuff", "very not good", "not very good", "SLIGHTLY good here", "good, really?!? ???",
             "isn't good", "never so bad but good", "bad BAD bad", "x good", "good good good good!!!!!!"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, body string")
    got = {r.k: r.sentiment_score for r in score_sentiment(df, lexicon, modifiers, "k").collect()}
    lex = {"good": 1.9, "bad": -2.5}
    kinds = {r.word: r.kind for r in modifiers.collect()}
    for k, t in enumerate(texts):
        assert got[k] == pytest.approx(bf.sentiment(t, lex, kinds), abs=1e-9), t


def test_keyword_worked_case(spark):
    stops = spark.createDataFrame([("is",), ("and",), ("are",)], "word string")
    df = spark.createDataFrame([(1, "Solar power is cheap, and solar panels are everywhere. Power!"),
                                (2, "is and, are."), (3, None), (4, "  ")], "k int, body string")
    got = {r.k: r.keywords for r in extract_keywords(df, stops, "k").collect()}
    assert got[1] == "solar panels,solar power,power,everywhere,cheap"
    assert got[2] is None and got[3] is None and got[4] is None


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_text_rules_match_brute_force_on_stored_bodies(spark, tables):
    d = data_dir(tables)
    bodies = read_table(spark, d, "comment_history").dropDuplicates(["uuid"]).select("uuid", "body")
    lexicon = read_table(spark, d, "sentiment_lexicon")
    modifiers = read_table(spark, d, "word_modifiers")
    stops = read_table(spark, d, "stop_words")
    out = extract_keywords(score_sentiment(bodies, lexicon, modifiers, "uuid"), stops, "uuid").collect()
    lex = {r.word: r.valence for r in lexicon.collect()}
    kinds = {r.word: r.kind for r in modifiers.collect()}
    stop = {r.word for r in stops.collect()}
    assert out
    for r in out:
        assert r.sentiment_score == pytest.approx(bf.sentiment(r.body, lex, kinds), abs=1e-9), r.body
        assert r.keywords == bf.keywords(r.body, stop), r.body
    classes = {classify_sentiment_py(r.sentiment_score) for r in out}
    assert {"positive", "negative", "neutral"} <= classes


def classify_sentiment_py(s):
    return "positive" if s >= 0.05 else "negative" if s <= -0.05 else "neutral"


def test_classes_at_the_threshold(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0499,), (-0.0499,), (None,)], "s float")
    got = [r.c for r in df.select(classify_sentiment("s").alias("c")).collect()]
    assert got == ["positive", "negative", "neutral", "neutral", None]


def test_topic_worked_cases(spark):
    versions = spark.createDataFrame([(1, '{"energy": ["power", " cheap"]}')], "version_id bigint, topic_json string")
    dictionary = topic_dictionary(versions)
    rows = spark.createDataFrame([(1, "solar panels,power,cheap"), (2, "power, POWER"), (3, "solar power"),
                                  (4, "  "), (5, None)], "k int, keywords string")
    every = {r.k: (r.topic, r.matched_keyword) for r in assign_topics_all(rows, dictionary).collect()}
    first = {r.k: (r.topic, r.matched_keyword) for r in assign_topic_first(rows, dictionary).collect()}
    assert every == {1: ("energy,energy", "power,cheap"), 2: ("energy,energy", "power,power"),
                     3: ("other", None), 4: ("other", None), 5: ("other", None)}
    assert first == {1: ("energy", "power"), 2: ("energy", "power"), 3: ("other", None), 4: ("other", None),
                     5: ("other", None)}


def test_a_dictionary_too_long_for_the_rows_is_joined(spark, monkeypatch):
    versions = spark.createDataFrame([(1, '{"energy": ["power", "solar"], "food": ["bread"]}')], "version_id bigint, topic_json string")
    rows = spark.createDataFrame([(1, "bread,power,x"), (2, "power,power"), (3, "x"), (4, None)], "k int, keywords string")
    dictionary = topic_dictionary(versions)
    labels = lambda assign: {r.k: (r.topic, r.matched_keyword) for r in assign(rows, dictionary, key="k").collect()}
    inline = labels(assign_topics_all), labels(assign_topic_first)
    assert inline[0][1] == ("food,energy", "bread,power") and inline[1][1] == ("food", "bread")
    monkeypatch.setattr(topics, "INLINE_DICTIONARY_MAX", 2)
    assert (labels(assign_topics_all), labels(assign_topic_first)) == inline
    with pytest.raises(ValueError):
        assign_topics_all(rows, dictionary)


def test_later_topic_wins_a_repeated_keyword(spark):
    versions = spark.createDataFrame([(1, '{"a": ["x", "y"], "b": [" X ", ""]}'), (0, '{"old": ["x"]}')],
                                     "version_id bigint, topic_json string")
    assert sorted(tuple(r) for r in topic_dictionary(versions).collect()) == [("x", "b"), ("y", "a")]


def test_event_time_precisions(spark):
    df = spark.createDataFrame([(1704067200.0,), (1704067263.0,), (1704067264.0,), (1704067391.0,),
                                (1704067392.0,), (1704067263.9,)], "e double")
    out = df.select(F.date_format(event_time("e"), "HH:mm:ss").alias("x"),
                    F.date_format(event_time("e", "float32"), "HH:mm:ss").alias("f")).collect()
    assert [r.f for r in out] == ["00:00:00", "00:00:00", "00:02:08", "00:02:08", "00:02:08", "00:00:00"]
    assert [r.x for r in out] == ["00:00:00", "00:01:03", "00:01:04", "00:03:11", "00:03:12", "00:01:03"]


def test_row_ids_are_stable_md5(spark):
    import hashlib
    df = spark.createDataFrame([("abc",), ("ü",)], "id string")
    for r in df.select("id", row_id("id").alias("u")).collect():
        h = hashlib.md5(r.id.encode()).hexdigest()
        assert r.u == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_phrase_list_round_trip(spark):
    df = spark.createDataFrame([(" Solar Power, ,wind,", ), (None,), ("a,a",)], "k string")
    out = df.select(split_keywords("k").alias("l")).select("l", join_keywords("l").alias("j")).collect()
    assert [list(r.l) for r in out] == [["solar power", "wind"], [], ["a", "a"]]
    assert [r.j for r in out] == ["solar power,wind", None, "a,a"]


def test_a_long_stop_list_gives_the_same_phrases(spark):
    d = data_dir("odd")
    bodies = read_table(spark, d, "comment_history").dropDuplicates(["uuid"]).select("uuid", "body")
    stops = read_table(spark, d, "stop_words")
    unused = spark.range(20_000).select(F.concat(F.lit("unusedword"), "id").alias("word"))
    short = {r.uuid: r.keywords for r in extract_keywords(bodies, stops, "uuid").collect()}
    long = {r.uuid: r.keywords for r in extract_keywords(bodies, stops.select("word").union(unused), "uuid").collect()}
    assert any(short.values()) and short == long


def test_texts_are_enriched_inside_their_rows(spark, resources):
    """Words are neither shuffled nor sorted with those of other texts; long dictionaries are joined and give the same."""
    lexicon, modifiers = resources
    stops = spark.createDataFrame([("is",), ("a",), ("not",)], "word string")
    texts = ["A good day is a GOOD day, not bad", "isn't  good\n. . . day day day", "\u0001 good-bad x", "a", None]  # made up for the test
    df = spark.createDataFrame(list(enumerate(texts)), "k int, body string")
    enriched = lambda: extract_keywords(score_sentiment(df, lexicon, modifiers, "k"), stops, "k")
    inside = enriched()
    plan = inside._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Exchange", "Window", "Aggregate", "Join"))
    want = sorted(map(tuple, inside.select("k", "sentiment_score", "keywords").collect()))
    most, words.INLINE_WORDS_MAX = words.INLINE_WORDS_MAX, 1
    keywords_max, keywords.INLINE_WORDS_MAX = keywords.INLINE_WORDS_MAX, 1
    try:
        assert sorted(map(tuple, enriched().select("k", "sentiment_score", "keywords").collect())) == want
    finally:
        words.INLINE_WORDS_MAX, keywords.INLINE_WORDS_MAX = most, keywords_max


def test_only_tables_of_few_bytes_are_broadcast(spark):
    rows = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(small(rows)) and not hinted(small(rows, max_bytes=50_000)) and not hinted(small(rows, max_bytes=1_000))


def test_collapsed_dictionary_uses_the_first_topic_name(spark):
    versions = spark.createDataFrame([(1, '{"a": ["x"], "b": ["y"]}')], "version_id bigint, topic_json string")
    got = sorted(tuple(r) for r in topic_dictionary(versions, collapse_to_first=True).collect())
    assert got == [("x", "a"), ("y", "a")]


def test_topic_file_round_trip(spark, tmp_path):
    from chatterlens.sources.tables import read_topic_file
    path = tmp_path / "topics.json"
    path.write_text('{\n  "energy": ["power", " cheap"]\n}\n')
    got = sorted(tuple(r) for r in topic_dictionary(read_topic_file(spark, str(path))).collect())
    assert got == [("cheap", "energy"), ("power", "energy")]


def test_row_and_ingest_time_helpers(spark):
    from chatterlens.functions.columns import with_event_time, with_ingest_time, with_row_id
    df = spark.createDataFrame([("a", 1704067263.0)], "id string, timestamp double")
    out = with_ingest_time(with_event_time(with_row_id(df)), at="2026-01-01 00:00:00").first()
    assert out.uuid == "0cc175b9-c0f1-b6a8-31c3-99e269772661"
    assert str(out.api_timestamp) == "2024-01-01 00:01:03" and str(out.ingest_timestamp) == "2026-01-01 00:00:00"
    assert with_row_id(df, deterministic=False).first().uuid != out.uuid


def test_random_texts_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    lex = {"good": 1.9, "bad": -2.5, "great": 3.1, "awful": -2.0, "nice": 1.2}
    kinds = {"very": "booster", "really": "booster", "slightly": "dampener", "kinda": "dampener",
             "not": "negator", "never": "negator", "but": "contrast", "however": "contrast"}
    vocab = list(lex) + list(kinds) + ["the", "a", "of", "and", "is", "isn't", "don't", "x", "table", "day",
                                       "42", "ünïcode", "日本"]
    stops = {"the", "a", "of", "and", "is", "but", "not"}
    texts = []
    for _ in range(400):
        words = []
        for _ in range(rnd.randint(0, 14)):
            w = rnd.choice(vocab)
            r = rnd.random()
            if r < 0.15:
                w = w.upper()
            elif r < 0.25:
                w = w.capitalize()
            if rnd.random() < 0.2:
                w = w + rnd.choice(["!", "?", ",", ".", "...", "!!", "?!"])
            if rnd.random() < 0.05:
                w = "(" + w
            words.append(w)
        texts.append(rnd.choice([" ", "  ", "\n"]).join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "k int, body string")
    lexicon = spark.createDataFrame(list(lex.items()), "word string, valence double")
    modifiers = spark.createDataFrame(list(kinds.items()), "word string, kind string")
    stop_df = spark.createDataFrame([(w,) for w in stops], "word string")
    out = extract_keywords(score_sentiment(df, lexicon, modifiers, "k"), stop_df, "k").collect()
    assert len(out) == len(texts)
    for r in out:
        assert r.sentiment_score == pytest.approx(bf.sentiment(r.body, lex, kinds), abs=1e-9), repr(r.body)
        assert r.keywords == bf.keywords(r.body, stops), repr(r.body)
