"""Near duplicates, mixing, neighbours, languages, pages, URLs and revisits, on made-up rows."""

import os
from datetime import datetime, timedelta

import numpy as np
import pytest
import xxhash
from data_folders import data_dir
from pyspark.sql import functions as F

import corpus_pipeline
from chatterlens.llm import language, mixing, neighbours, page_text, revisits, simhash, url_filter


def plain_fingerprint(text):
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_definition():
    for text in (None, "", " \n", "one", "one two", "a b c", "a  b\tc\nd e f", " x é \U0001F600 y z", "w " * 300):
        assert simhash.fingerprint(text, 3, 42) % (1 << 64) == plain_fingerprint(text)


def groups_by_search(values, bits):
    values = np.array(values, dtype=np.int64).view(np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= bits
    label = np.arange(len(values))
    while True:
        least = np.array([label[row].min() for row in near])
        if (least == label).all():
            return label
        label = least


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_give_the_same_groups_as_all_pairs(table, bits):
    rng = np.random.default_rng(bits)
    centres = rng.integers(-2 ** 63, 2 ** 63 - 1, 6, dtype=np.int64)
    values = {0, -1}
    for c, size in zip(centres, (2, 3, 10, 60, 150, 1)):  # some are crowded, some are not
        for _ in range(size):
            flips = rng.choice(64, rng.integers(0, 4), replace=False)
            values.add(int(np.uint64(c.view(np.uint64) ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64), initial=np.uint64(0))).view(np.int64)))
    values = sorted(values)
    edges = simhash.near_links(table([(v,) for v in values], "fp long"), bits).collect()
    at = {v: i for i, v in enumerate(values)}
    label = np.arange(len(values))
    for _ in values:
        before = label.copy()
        for a, b in edges:
            label[at[a]] = label[at[b]] = min(label[at[a]], label[at[b]])
        if (before == label).all():
            break
    assert (label == groups_by_search(values, bits)).all()


def test_near_duplicate_groups_take_the_smallest_id(table):
    text = " ".join(f"w{i}" for i in range(400))
    rows = table([(5, text, 1), (3, text, 1), (9, "else", 1), (8, None, 1), (7, "", 1), (9, "else", 1)], "doc_id long, text string, fp int")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(rows).collect()}
    assert found == {(5, 3), (3, 3), (9, 9), (8, 7), (7, 7)}
    assert simhash.near_duplicates(rows.filter("false")).count() == 0


def test_mix_meets_every_target(table):
    rng = np.random.default_rng(1)
    sources = ["a", "b", "c", "é", None]
    rows = [(i, sources[min(4, int(rng.exponential(1)))], " x" * int(rng.integers(0, 60)), "old") for i in range(6000)]
    docs = table([*rows, (1, "a", None, ""), (1, "a", None, "")], "doc_id long, source string, text string, taken string")
    got = mixing.mix_documents(docs).toPandas()
    assert len(got) == len(rows) + 2 and (got.taken <= 2 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (by.taken == np.floor(by.target)).all()
    assert by.target.sum() == pytest.approx(1.5 * by["size"].sum())
    level = [t / w for t, w, s in zip(by.target, (3, 1, 2, 3, 1), by["size"]) if t < 2 * s]
    assert max(level) == pytest.approx(min(level))  # sources below their cap share by weight
    assert all(t / w <= min(level) + 1e-6 for t, w in zip(by.target, (3, 1, 2, 3, 1)))
    again = mixing.mix_documents(docs.repartition(7)).toPandas()
    key = ["doc_id", "size", "taken"]
    assert got[key].sort_values(key).values.tolist() == again[key].sort_values(key).values.tolist()
    assert mixing.mix_documents(docs.filter("false")).count() == 0


def test_neighbours_find_nearly_all_of_the_nearest(table):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 32))
    vectors[7] = vectors[3]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 32), (2003, [float("nan")] * 32), (2004, [None] * 32), (2005, [1.0, 2.0]), (2006, [2.0, 1.0])]
    rows = table([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, vector array<double>")
    found = neighbours.search(neighbours.build_index(rows), rows.filter("vec_id % 25 = 0 OR vec_id > 1999"), k=5).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 25):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score))[:5]
        mine = found[found.query_id == q].sort_values("rank")
        hits += len(set(best) & set(mine.vec_id))
        assert np.allclose(mine.score, score[mine.vec_id], atol=1e-12)
    assert hits >= 0.95 * 5 * 60
    assert found[found.query_id > 1999][["query_id", "vec_id"]].values.tolist() == [[2005, 2006], [2006, 2005]] or \
        sorted(found[found.query_id > 1999].vec_id) == [2005, 2006]
    assert neighbours.search(neighbours.build_index(rows.filter("false")), rows.filter("false")).count() == 0


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).withColumn("held", language.held_out(F.col("doc_id")))
    model = language.train(docs.filter("NOT held").select("text", "lang"), per_language=150)
    found = language.identify(docs.filter("held AND lang IS NOT NULL"), model)
    assert found.filter("lang_pred = lang").count() >= 0.95 * found.count()
    assert model.predict(None) == model.predict("12 + 7 = 19!") == ("und", 0.0)


def test_languages_without_enough_labels(table):
    rows = table([("some text", "en"), (None, "en"), ("text", None)], "text string, lang string")
    assert language.train(rows.filter("lang IS NULL")).predict("abc") == ("und", 0.0)
    model = language.train(rows)
    assert model.predict("abc") == ("en", 1.0)
    assert model.predict("² ½ ①") == ("und", 0.0)


def test_a_language_of_one_much_copied_text_is_learned(table):
    copied = "jeden tag scheint die sonne auf das kleine haus am see"
    rows = [(copied, "de")] * 900 + [(f"every day the sun shines on house number {i} by the lake", "en") for i in range(300)]
    model = language.train(table(rows, "text string, lang string"), per_language=100)
    assert model.predict(copied)[0] == "de" and model.predict("the sun shines on the lake every day")[0] == "en"


PAGE = """<html><head><title>T</title><body class="has-sidebar"><div class=menu><a href=1>Home</a></div>
<div><a href=3>one</a> <a>two</a> <a>three</a></div>
<div id=x><h2>Headline</h2><p>A long first paragraph of running text that says a lot &amp; more, with <b>bold</b>words.<p>Short.</p>
<p>Another long paragraph of running text follows here, and it also says\n quite a lot of things.</div>
<div id="comments"><p>A reader says a very long thing that is not part of the article at all, and goes on about it.</p></div>"""
TEXT = ["Headline", "A long first paragraph of running text that says a lot & more, with boldwords.", "Short.",
        "Another long paragraph of running text follows here, and it also says quite a lot of things."]


def test_page_text_keeps_the_article_alone(table):
    marked = f"<nav>Menu</nav><article><h1>H</h1><p>{'word ' * 50}</p><div class='ad'>Buy</div><p>End</article><footer>F</footer>"
    rows = table([(1, PAGE), (2, marked), (3, None), (4, ""), (5, "<script>x"), (6, "just text")], "page_id int, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(rows).collect()}
    assert got == {1: "\n\n".join(TEXT), 2: "\n\n".join(["H", ("word " * 50).strip(), "End"]), 3: "", 4: "", 5: "", 6: "just text"}


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "elementor-widget-container", "post comments-open"])
def test_names_of_layout_wrappers_do_not_hide_the_article(name):
    long = "word " * 60
    page = f"<body><div class='{name}'><h2>H</h2><p>{long}</p><p>{long}</p><div class='sidebar'>Other</div></div></body>"
    assert page_text.main_text(page).split("\n\n") == ["H", long.strip(), long.strip()]


def test_long_comments_of_readers_are_left_out():
    page = f"<body><h1>H</h1><p>{'word ' * 60}</p><div class='comments'>{('<p>' + 'reader ' * 60) * 5}</div></body>"
    assert page_text.main_text(page).split("\n\n") == ["H", ("word " * 60).strip()]


@pytest.mark.parametrize("page", [
    "<div id=story><div><p>{long}</p><p>{long}</p></div><p>Short end.</p></div>",
    "<div><div>{long}</div><div>{long}</div><div>Short end.</div></div>",
    "<p>{long}</p><p>{long}</p><p>Short end.</p>",
])
def test_short_paragraphs_next_to_the_running_text_stay(page):
    long = "word " * 60
    found = page_text.main_text(f"<body><nav>Menu</nav><ul><li><a>Home</a></ul>{page.format(long=long)}<footer>F</footer><p>Imprint</p>")
    assert found.split("\n\n") == [long.strip(), long.strip(), "Short end."]


def test_one_very_long_paragraph_does_not_hide_the_others():
    texts = ["First words.", "A few more words of the text.", "word " * 2000 + "end", "The last words."]
    assert page_text.main_text("<body>" + "".join(f"<div>{t}</div>" for t in texts)).split("\n\n") == texts


LONG = ("word " * 60).strip()


@pytest.mark.parametrize("page, kept", [
    # One form around the whole page, with a search form in it.
    (f"<form id=aspnetForm><nav>Menu</nav><h1>H</h1><p>{LONG}</p><p>{LONG}</p><p>End.</p></form>", ["H", LONG, LONG, "End."]),
    (f"<form><div><form><p>Search here</form></div><article><p>{LONG}</article></form>", [LONG]),
    (f"<article><p>{LONG}</p><form><p>Leave your name</p><input></form></article>", [LONG]),
    # Names of inline elements within a block.
    (f"<article><p>{LONG}</p><pre><span class='hljs-comment'># adds</span></pre><pre>a + b <i class=comment># sum</i></pre></article>",
     [LONG, "# adds", "a + b # sum"]),
    (f"<article><p>{LONG} see <a class=related href=1>this page</a> too.</p><p><a class=related href=2>Read on</a></p></article>",
     [f"{LONG} see this page too."]),
    # Anchors that are no links, or are never closed.
    (f"<a name=top><h1>H</h1><p>{LONG}</p><p>{LONG}</p><p>Short end.</p><p>Bye.</p>", ["H", LONG, LONG, "Short end.", "Bye."]),
    (f"<p>{LONG} <a href=1>one <a href=2>two</a> end.</p><p>{LONG}</p><p>Short end.</p>", [f"{LONG} one two end.", LONG, "Short end."]),
    # Further articles, and text beside the only one.
    (f"<article><p>{LONG * 20}</p></article><article><h2>Next</h2><p>Short.</p></article>", [LONG * 20, "Next", "Short."]),
    (f"<main><h1>H</h1><p>Intro.</p><article><p>{LONG}</p></article><ul><li><a href=1>More</a></ul></main>", ["H", "Intro.", LONG]),
    (f"<h1>H</h1><article><p>{LONG * 20}</p></article><div><p>{LONG * 2}</p></div><footer>F</footer>", ["H", LONG * 20, LONG * 2]),
])
def test_all_of_the_article_stays(page, kept):
    assert page_text.main_text(f"<html><body>{page}</body></html>").split("\n\n") == kept


def test_url_rules_and_judgement(spark, table):
    urls = ["http://EXAMPLE.org/es/1", "http://a.example.org/en/12", "https://example.org", "http://x.com/de/1?q", "http://notorg/", None, "no url",
            "http://cheap-casino-pills.example.net/win", "http://www.botanics.example.net/en/4"]
    rows = table(list(enumerate(urls)), "page_id int, url string")
    judge = url_filter.train(url_filter.labelled_urls(spark))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(rows, url_filter.RULES, judge).collect()}
    assert got[0] == ("example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][:3] == ("example.org", "", None)
    assert got[3] == ("x.com", "/de/1", "com/de/", "block")
    assert got[4][2] is None and got[5][:3] == got[6][:3] == ("", "", None)
    assert got[7][3] == "block" and got[8][3] == "allow"


# Hosts made up for this test; none is in the table that the judgement is learned from.
UNWANTED = ["betarena.test/odds", "mega-casino-slots.test", "xxxcams.test/live", "cheap-pills-shop.test", "replica-handbags.test/buy", "instant-payday-cash.test",
            "sexchat-now.test", "free-jackpot-spins.test/bonus", "online-viagra.test", "ad-clicks.test/banner", "fake-diploma-order.test", "win-big-poker.test"]
WANTED = ["flightsdirect.test/rome", "spamhistory.test/museum", "betty-bakes.test/bread", "city-library.test/books", "oakwood-school.test", "essex-news.test/local",
          "mountain-weather.test", "physics-notes.test/waves", "railfans.test/stations", "gardenclub.test/tulips", "openmaps.test", "choir-and-organ.test/concerts"]


def test_hosts_never_seen_are_judged(spark, table):
    judge = url_filter.train(url_filter.labelled_urls(spark))
    rows = table([(f"https://{u}", b) for b, urls in ((1, UNWANTED), (0, WANTED)) for u in urls], "url string, unwanted int")
    blocked = [(r.unwanted, r.url) for r in url_filter.judge_urls(rows, {}, judge).filter("verdict = 'block'").collect()]
    right = sum(b for b, _ in blocked)
    print("right, blocked, unwanted:", right, len(blocked), len(UNWANTED))
    assert right >= 0.9 * len(blocked) and right >= 0.7 * len(UNWANTED), blocked


def test_pipeline_passes_other_columns_through(spark, table):
    docs = table([(i, f"the sun shines on house number {i} by the lake every single day", "en", "web", 60, i * 10, f"r{i}", "b", {"a": i}) for i in range(8)],
                 "doc_id long, text string, lang string, source string, n_chars long, score int, row string, base string, `a.b` map<string,int>")
    for name, stage in corpus_pipeline.STAGES:
        if name == "benchmark decontamination":
            continue
        kept = stage(spark, docs, "")
        assert kept.columns[:9] == docs.columns, name
        assert kept.count() and all((r.score, r.row, r.base, r["a.b"]) == (r.doc_id * 10, f"r{r.doc_id}", "b", {"a": r.doc_id}) for r in kept.collect()), name


def test_revisits_equal_a_search_through_all_records(table):
    rng = np.random.default_rng(6)
    start = datetime(2026, 1, 1)
    records = []
    for i in range(600):
        page = "hot" if rng.random() < 0.4 else f"p{rng.integers(40)}"
        records.append((i, f"http://www.Site.example/{page}/?utm_source=x#f" if i % 2 else f"https://site.example:443/{page}",
                        start + timedelta(hours=int(rng.integers(200))), int(rng.choice([200, 304, 404])), {"ETag": str(rng.integers(2)), "Content-Length": str(i), "Date": str(i)}))
    records += [(900, None, start, 304, None), (901, "http://site.example/hot", None, 304, {})]
    rows = table(records, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(rows).collect()}
    page = lambda url: url.split("example")[1].split("/")[1] if url else None
    for i, url, at, status, headers in records:
        if status != 304:
            assert i not in got
            continue
        before = [r for r in records if r[3] == 200 and at and url and page(r[1]) == page(url) and r[2] < at]
        if not before:
            assert got[i].outcome == "orphan"
            continue
        stored = max(before, key=lambda r: (r[2], r[0]))
        same = stored[4]["ETag"] == headers["ETag"]
        assert got[i].outcome == ("resolved" if same else "changed")
        if same:
            assert got[i].refers_to == stored[0]
            assert got[i].headers == {"etag": headers["ETag"], "content-length": str(stored[0]), "date": str(i)}


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_on_rows_with_nulls_and_repeats(spark, folder):
    docs = spark.read.parquet(os.path.join(data_dir(folder), "documents.parquet")).limit(300)
    docs = docs.unionByName(docs.limit(20))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, data_dir(folder))
        assert kept.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.filter("false"), data_dir(folder)).count() == 0
        if name == "SimHash near-dedup":
            assert kept.count() == kept.select("doc_id").distinct().count()


def test_near_duplicates_are_dropped_by_row(spark, table):
    a, b, c = (" ".join(f"{word}{i}" for i in range(60)) for word in ("alpha", "beta", "gamma"))
    docs = table([(1, a), (2, a), (2, b), (2, b), (None, a), (None, c), (None, c)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(a, 1), (b, 2), (c, None)]
