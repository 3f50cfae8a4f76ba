import random

from chatterlens.operators.discovery import discover_topics

# Made up for the test: each comment's phrases come from one of these subjects.
SUBJECTS = ["sun panel roof watt", "goal match coach league", "bread flour oven yeast", "vote party poll senate",
            "train rail ticket station"]


def test_subjects_are_told_apart(spark):
    draw = random.Random(3)
    rows = [(str(i), ",".join(draw.sample(SUBJECTS[i % 5].split(), 3))) for i in range(200)]
    rows += [("empty", ""), ("null", None), ("alone", "once")]
    found = {}
    for r in discover_topics(spark.createDataFrame(rows, "id string, keywords string")).collect():
        found.setdefault(r.topic, []).append(r.keyword)
    assert all(words[0] == topic for topic, words in found.items())
    assert sorted(sorted(words) for words in found.values()) == sorted(sorted(s.split()) for s in SUBJECTS)


def test_keywords_come_from_all_phrases(spark):
    # Made up for the test: a rarer phrase than 400 others goes with one subject alone.
    rows = [(str(i), SUBJECTS[i % 5].split()[0]) for i in range(2000)]
    rows += [(f"p{i}", "sun,solar") for i in range(4)]
    rows += [(f"f{i}", f"filler{i % 400}") for i in range(2000)]
    found = discover_topics(spark.createDataFrame(rows, "id string, keywords string")).collect()
    assert ("sun", "solar") in {(r.topic, r.keyword) for r in found}


def test_few_comments_give_no_subjects(spark):
    assert discover_topics(spark.createDataFrame([("a", "x,y")], "id string, keywords string")).count() == 0
