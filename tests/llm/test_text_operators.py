"""Personal data, licenses and benchmark questions against plain-Python versions, on made-up rows."""

import math
import random
import re

from pyspark.sql import functions as F

from chatterlens.llm import decontaminate, licenses, personal_data

# Invented addresses and numbers; none belongs to anyone.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain_spans(text):
    spans = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                spans.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(spans))


def test_base_spans_equal_plain_regular_expressions(table):
    rng = random.Random(3)
    pieces = ["a@b.c", "_d@x.y", "@", ".", "+1 (555) 010-1234", "4111 1111 1111 1111", "1.2.3.4", "999.1.1.1", "\U0001F600", "é",
              " ", "-", "7", "12", "\n", "x", "+", "%", "5500-0000-0000-0004"]
    texts = [None, "", " ", "9" * 3000, "a." * 3000 + "@", *("".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(400))]
    rows = table(list(enumerate(texts)), "id int, text string")
    got = rows.select("id", personal_data.listed(F.coalesce(personal_data.base_spans(F.col("text")), F.array().cast(personal_data._SPAN))))
    assert dict(map(tuple, got.collect())) == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_judge_adds_wide_candidates_and_text_is_redacted(spark, table):
    judge = personal_data.train(personal_data.examples(spark))
    text = "mail me: anna.b(at)web.org, call (030) 555-0142 or +1 (555) 010-1234; order 123-45-67"
    rows = table([(1, text, "x"), (1, text, "x"), (2, None, None), (3, "version 2.0 of 2024-05-17", "y")], "doc_id int, text string, spans string")
    found = personal_data.find_spans(rows, judge)
    out = [r[0] for r in found.orderBy("doc_id").select(personal_data.redact(F.col("text"), F.col("spans"))).collect()]
    hidden = "mail me: [EMAIL], call [PHONE] or [PHONE]; order 123-45-67"
    assert out == [hidden, hidden, None, "version 2.0 of 2024-05-17"]
    assert personal_data.find_spans(rows.filter("false"), judge).count() == 0


# Lines made up for this test, in formats and words that no training example has. The data is nobody's.
PERSONAL = [
    "write to lena.k (at) posteo (dot) net today", "jürgen@müller-bau.de", "my mail: tom_w[at]uni-x.edu", "ask sara(at)shop.co.uk",
    "phone: (0)30 5550 142", "Tel. 030-555-01-42", "mobile 0170 555 01 42", "fax (212) 555 0142", "call me: 212 555-0142", "reach us at 020.5550.0142",
    "card 4111/1111/1111/1111", "visa: 5500.0000.0000.0004",
]
OTHER = [
    "in the years 1998 1999 2000 2001", "invoice 020-555-0142", "tracking number 212 555 0142", "order 0170 555014", "parcel 0034/5550142",
    "ISBN 978-3-16-148410-0", "sold 3 @ 4.50 each", "version 100.200.300", "date 020-05-17", "item 4000 1234 5678 9012", "part 030 11 22 33",
    "total 100 200 300 400", "seasons 2011/2012/2013/2014", "serial 555-010-4242",
]


def test_unseen_formats_are_told_apart(spark, table):
    judge = personal_data.train(personal_data.examples(spark))
    rows = table([(t, 1) for t in PERSONAL] + [(t, 0) for t in OTHER], "text string, label int")
    got = [(r.label, r.text) for r in personal_data.find_spans(rows, judge).filter("size(spans) > 0").collect()]
    right = sum(label for label, _ in got)
    assert right >= 0.9 * len(got) and right >= 0.6 * len(PERSONAL), got


def test_overlapping_candidates_leave_strict_spans_alone(spark, table):
    judge = personal_data.train(personal_data.examples(spark))
    text = "call 030 555 0142 or +49 30 555 0142, " * 3000
    found = personal_data.find_spans(table([(text,)], "text string"), judge).select("base", "spans").first()
    places = [(s.start, s.end) for s in found.spans]
    assert len(found.base) == 3000 and set(found.base) <= set(found.spans)
    assert len(places) == 6000 and all(a[1] <= b[0] for a, b in zip(places, places[1:]))


def plain_licenses(text):
    up = {c: c + 32 for c in range(65, 91)}
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(up))
    places, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        phrase = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_license_places_equal_plain_search(spark, table):
    rng = random.Random(4)
    pieces = ["MIT", "license", "the", "Apache", "general", "public", "Lizenz", "é", "x"]
    texts = [None, "", "MIT\n\nLicense.", "mit-license mit license", " ".join(["word"] * 500 + ["MIT License"]),
             *(rng.choice(" \n-").join(rng.choices(pieces, k=rng.randint(1, 150))) for _ in range(120))]
    rows = table([(i, t, "extra") for i, t in enumerate(texts)] + [(0, "another row of this id: MIT license", ""), (None, "no id, MIT license", "")], "doc_id long, text string, words string")
    got = licenses.scan_licenses(rows, licenses.template_table(spark)).collect()
    plain = [(i, *plain_licenses(t)) for i, t in [*enumerate(texts), (0, "another row of this id: MIT license"), (None, "no id, MIT license")]]
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got), key=key) == sorted(plain, key=key)
    assert licenses.scan_licenses(rows.filter("false"), licenses.template_table(spark)).count() == 0


def test_license_blocks_equal_a_comparison_of_every_block(spark, table):
    rng = random.Random(5)
    vocabulary = sorted({w for notice in licenses.NOTICES for w in notice.split()}) + ["filler"] * 20
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 200))) for _ in range(60)] + list(licenses.NOTICES)
    templates = licenses.template_table(spark, threshold=0.6).filter("NOT phrase")
    docs = table([(i, t.split()) for i, t in enumerate(texts)], "key long, words array<string>")
    got = licenses.matching_blocks(docs, templates, licenses.rare_prefixes(docs, templates), step=8)
    wanted = set()
    for t in templates.collect():
        for i, text in enumerate(texts):
            words = text.split()
            step = max(8, len(t.words))
            for block in range(len(words) // step + 1):
                if len(set(words[block * step:(block + 2) * step]) & set(t.words)) >= t.need:
                    wanted.add((i, t.template, block))
    assert {(r.key, r.template, r.block) for r in got.collect()} == wanted


def test_templates_of_any_length_are_found_wherever_they_stand(spark, table):
    rng = random.Random(6)
    made_up = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (10, 33, 50, 64, 100, 170, 300)]
    templates = table([(str(len(t)), t, str(len(t)), False, math.ceil(0.9 * len(set(t)))) for t in made_up],
                      "template string, words array<string>, label string, phrase boolean, need int")
    texts, want = [], []
    for t in made_up:
        for _ in range(6):
            copy = [w if rng.random() > 0.03 else "other" for w in t]
            before = ["filler"] * rng.randrange(400)
            texts.append(" ".join(before + copy + ["filler"] * rng.randrange(90)))
            want.append(len(set(copy) & set(t)) >= 0.9 * len(set(t)))
    found = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(table(list(enumerate(texts)), "doc_id long, text string"), templates).collect()}
    assert sum(want) > 30 and all(str(len(made_up[i // 6])) in found[i] for i, w in enumerate(want) if w)


def test_whole_license_texts_are_recognised(spark, table):
    rows = [(None if i == 0 else i, "some code " * 23 + text + " more code" * 9) for i, text in enumerate(licenses.TEXTS)]
    found = licenses.scan_licenses(table(rows, "doc_id long, text string"), licenses.template_table(spark)).collect()
    labels = {r.doc_id: set(r.labels.split(",")) for r in found}
    assert all(label in labels[i or None] for i, label in enumerate(licenses.TEXTS.values()))


def test_questions_are_found_with_other_values(table):
    question = ("A train leaves the station with Anna at 12 km and passes the old bridge, then Anna walks 12 km "
                "through the quiet forest before the evening comes")
    other = question.replace("Anna", "Boris").replace("12", "3,500")
    mixed = question.replace("Anna", "Boris", 1)
    filler = "nothing of the kind stands here and " * 30
    rows = table([(1, filler + question + filler, 0), (2, other, 0), (3, mixed, 0), (4, filler, 0), (5, None, 0), (6, "", 0), (2, other, 0)],
                 "doc_id long, text string, item_id int")
    questions = table([(7, question), (7, question), (8, "Too short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontaminate.find_questions(rows, questions).collect()}
    assert found == {(1, 7): True, (2, 7): False}
    assert decontaminate.find_questions(rows.filter("false"), questions).count() == 0
    assert decontaminate.find_questions(rows, questions.filter("false")).count() == 0


def test_questions_are_found_wherever_they_stand(table):
    short = "which small river runs past the old mill"
    long = "the tall keeper of the white lighthouse counts eleven grey ships that sail slowly towards the northern harbour every morning"
    changed = long.replace("grey", "green")
    texts = [" ".join(["filler"] * before + [text, "end"]) for text in (short, changed) for before in range(4)]
    # A phrase of the question that a document repeats is no more of the question.
    texts.append("and ".join(["the tall keeper of the white lighthouse counts "] * 4))
    questions = table([(1, short), (2, long)], "item_id long, text string")
    found = decontaminate.find_questions(table(list(enumerate(texts)), "doc_id long, text string"), questions).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 1 + i // 4) for i in range(8)}
    assert {r.coverage for r in found if r.item_id == 2} == {19 / 20}


def test_names_that_begin_a_sentence_may_differ(table):
    question = "Anna has 12 apples. Ben has 7 pears. Carla has 3 plums. Who has most fruit?"
    texts = [question.replace("Anna", "Dora").replace("Ben", "Emil").replace("Carla", "Fay"), f"Task: {question}",
             question.replace("Ben", "Anna"), "WHO HAS MOST OF THE FRUIT IN THIS TOWN TODAY"]
    found = decontaminate.find_questions(table(list(enumerate(texts)), "doc_id long, text string"),
                                         table([(1, question)], "item_id long, text string"))
    assert {r.doc_id: r.verbatim for r in found.collect()} == {0: False, 1: True, 2: False}


def test_short_questions_are_found_whole_and_rows_are_judged_alone(table):
    short = ["Why is ice cold?", "What is the capital of France?", "How many legs has a common spider?"]
    long = "Anna buys 12 red apples and 7 green pears, then Anna gives 12 of them away to friends"
    questions = table([*enumerate(short), (9, long), (8, "Too short")], "item_id long, text string")
    texts = [f"{'x ' * i}He asked: {q} Nobody knew." for i, q in enumerate(short)]
    rows = [*enumerate(texts), (3, "What is the capital of Spain?"), (4, "Why is ice so cold?"), (5, "too short"),
            # A copy and one with other values, under one id and without any.
            (6, long), (6, long.replace("Anna", "Ben").replace("12", "30")), (None, long), (None, long.replace("Anna", "Ben").replace("12", "30"))]
    found = decontaminate.find_questions(table(rows, "doc_id long, text string"), questions).collect()
    assert sorted(((str(r.doc_id), r.item_id, r.verbatim) for r in found)) == sorted(
        [*((str(i), i, True) for i in range(3)), ("6", 9, True), ("6", 9, False), ("None", 9, True), ("None", 9, False)])
