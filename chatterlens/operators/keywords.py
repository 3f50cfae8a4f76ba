"""Key phrases of each comment, ranked by word degree over frequency.

The method is rapid automatic keyword extraction (Rose, Engel, Cramer and
Cowley, 2010), with stop words given as a table:

1. Lower-case the text and split it into words (maximal runs of letters,
   digits and underscore) and punctuation (runs of other non-space
   characters).
2. A phrase is a maximal run of words holding no stop word and broken by no
   punctuation.
3. Within one comment, a word's frequency is its number of occurrences in
   phrases and its degree the summed length of the phrases around those
   occurrences; its score is degree / frequency.
4. A phrase scores the sum of its words' scores, rounded to six places.
   Phrases are listed by score descending, then phrase descending, repeats
   kept; a comment without phrases gets null.

Plan: all of it happens inside the comment's row.  Words are looked up in the
stop list, which turns stop words and punctuation into break marks; the text
between marks is a phrase.  Sorted, the occurrences of a word stand together,
which gives frequencies and degrees; sorted back, those of a phrase do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.words import INLINE_WORDS_MAX, look_up, per_run, settled

_LETTER = r"[\p{L}\p{N}_]"
_TOKEN = rf"(?U){_LETTER}+|[^\p{{L}}\p{{N}}_\s]+"
# A break mark between phrases; it cannot occur inside a word token.
_BREAK = "\u0001"


def _any_of(words: list[str]) -> str:
    """A pattern of exactly these words; those of one first letter stand together, so most are passed over at once."""
    by_letter: dict[str, list[str]] = {}
    for word in sorted(words):
        by_letter.setdefault(word[0], []).append(word[1:])
    return "|".join(f"{letter}(?:{'|'.join(rests)})" for letter, rests in by_letter.items())


def _marked(df: DataFrame, key: str, text_col: str, stop_words: DataFrame) -> DataFrame:
    """Add ``__marked``: the lower-cased text with one space between words and break marks for stop words and punctuation."""
    text = F.lower(F.col(text_col))
    stops = stop_words.filter(F.col("word").rlike(f"^{_LETTER}+$")).select("word").distinct()
    listed = [r.word for r in stops.limit(INLINE_WORDS_MAX + 1).collect()]
    if len(listed) > INLINE_WORDS_MAX:
        found = look_up(df.withColumn("__toks", F.regexp_extract_all(text, F.lit(_TOKEN), 0)), key, "__toks", stops, "__found", lambda t: F.lit(True))
        return found.withColumn("__marked", F.array_join(F.transform("__found", lambda t: F.when(
            t["entry"].isNull() & t["word"].rlike(f"^{_LETTER}"), t["word"]).otherwise(F.lit(_BREAK))), " "))
    stop = f"|(?<!{_LETTER})(?:{_any_of(listed)})(?!{_LETTER})" if listed else ""
    spaced = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    return df.withColumn("__marked", F.regexp_replace(spaced, rf"[^\p{{L}}\p{{N}}_ ]+{stop}", _BREAK))


def ranked_phrases(df: DataFrame, key: str, text_col: str, stop_words: DataFrame, out: str = "__phrases") -> DataFrame:
    """Add ``out``, the ranked phrases of ``text_col`` as an array, null if there are none."""
    phrases = F.filter(F.split("__marked", f" ?{_BREAK}[ {_BREAK}]*"), lambda p: p != "")
    found = _marked(df, key, text_col, stop_words).withColumn("__texts", phrases).withColumn("__all", F.split(F.array_join("__texts", " "), " "))
    cut = F.transform("__texts", lambda p, i: F.struct(i.alias("at"), F.split(p, " ").alias("words")))
    words = F.flatten(F.transform(cut, lambda p: F.transform(p["words"], lambda w: F.struct(
        w.alias("word"), F.size(p["words"]).alias("length"), p["at"].alias("at")))))
    # Where no word comes twice, a word scores the length of its phrase, and the steps below have nothing to do.
    found = found.withColumn("__words", F.when(F.size(F.array_distinct("__all")) < F.size("__all"), F.sort_array(words)))

    def word_scores(array, run, count):
        score = F.aggregate(run, F.lit(0.0), lambda total, i: total + F.get(array, i)["length"]) / count
        # The score stands in an array of one, so that it is computed once for all occurrences.
        return F.flatten(F.transform(F.array(score), lambda s: F.transform(run, lambda i: F.struct(F.get(array, i)["at"].alias("at"), s.alias("score")))))

    def phrase_score(array, run, count):
        return F.round(F.aggregate(run, F.lit(0.0), lambda total, i: total + F.get(array, i)["score"]), 6)

    found = per_run(found, "__words", "word", word_scores, "__scored").withColumn("__scored", F.sort_array(F.flatten("__scored")))
    found = per_run(found, "__scored", "at", phrase_score, "__scores")
    squares = F.transform("__texts", lambda p: F.pow(F.size(F.split(p, " ")), F.lit(2)))
    scored = F.arrays_zip(F.coalesce("__scores", squares).alias("score"), F.col("__texts").alias("phrase"))
    return settled(found, df.columns, F.when(F.size("__texts") > 0, F.sort_array(scored, asc=False)["phrase"]), out)


def extract_keywords(df: DataFrame, stop_words: DataFrame, key: str, text_col: str = "body",
                     out: str = "keywords") -> DataFrame:
    """Add ``out``, the comma-joined ranked key phrases of ``text_col`` (null if none).

    ``key`` must identify rows uniquely.
    """
    return ranked_phrases(df, key, text_col, stop_words).withColumn(out, F.array_join("__phrases", ",")).drop("__phrases")
