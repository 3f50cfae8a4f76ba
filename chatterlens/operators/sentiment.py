"""Lexicon sentiment score in [-1, 1] for each comment, as a Spark job.

The rules follow the rule-based valence model of Hutto and Gilbert (ICWSM
2014), with the lexicon and modifier words given as tables:

1. Split the text on white space, strip non-letter, non-digit characters at
   both ends of each token, and drop tokens shorter than two characters.
2. A token's valence ``v`` is its lower-cased lexicon entry (else 0).  An
   all-capitals token, when some token is not all capitals, moves 0.733
   away from zero.
3. For the tokens 1, 2 and 3 places back (factor 1, 0.95, 0.9) that are not
   in the lexicon, in that order: a booster moves ``v`` 0.293*factor away
   from zero (a dampener toward it), plus 0.733*factor away if it is in
   capitals; a negator, or a token containing ``n't``, multiplies by -0.74.
4. Before the first contrast word ``v`` is halved; after it, times 1.5.
5. ``s`` is the sum; if non-zero it moves away from zero by 0.292 per ``!``
   (at most four) and by 0.18 per ``?`` when there are two or three, or by
   0.96 when there are more.
6. The score is ``round(s / sqrt(s*s + 15), 4)``; empty text scores 0.0.

Plan: all of it happens inside the comment's row.  Its tokens are looked up in
one dictionary (lexicon and modifiers together); only those that matter -
lexicon words and modifiers - are looked at again, each with the tokens up to
three places back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.words import look_up, settled

# Constants of the scoring rules.
CAPS_BOOST = 0.733        # all-capitals emphasis
BOOSTER_STEP = 0.293      # booster (+) or dampener (-) step
NEGATION_FACTOR = -0.74   # negator multiplier
BEFORE_CONTRAST = 0.5     # weight of valences before the first contrast word
AFTER_CONTRAST = 1.5      # weight of valences after it
EXCLAMATION_STEP = 0.292  # per '!', at most EXCLAMATION_MAX of them
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18      # per '?' when there are two or three
QUESTION_MANY = 0.96      # when there are more than three
NORMALIZE_ALPHA = 15.0
DISTANCE_FACTORS = {1: 1.0, 2: 0.95, 3: 0.9}

# From the first letter or digit between white space to the last.
_TOKEN = r"(?U)[\p{L}\p{N}]\S*[\p{L}\p{N}]"


def sentiment_tokens(text: Column) -> Column:
    """White-space tokens stripped of edge punctuation, two characters or more."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def is_all_caps(token: Column) -> Column:
    """True when the token has a cased character and none in lower case."""
    return (F.upper(token) == token) & (F.lower(token) != token)


def char_count(text: Column, ch: str) -> Column:
    return F.coalesce(F.char_length(text) - F.char_length(F.replace(text, F.lit(ch), F.lit(""))),
                      F.lit(0))


def sentiment_dictionary(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One row per word: ``valence`` (lexicon) and ``kind`` (modifier), either may be null."""
    lex = lexicon.select(F.lower("word").alias("word"), F.col("valence").cast("double").alias("valence")) \
        .groupBy("word").agg(F.max("valence").alias("valence"))
    mod = modifiers.select(F.lower("word").alias("word"), "kind").groupBy("word").agg(F.max("kind").alias("kind"))
    return lex.join(mod, "word", "full_outer")


def _look_back(v: Column, neighbour: Column, mixed: Column) -> Column:
    """One look-back step on ``v``: the booster rule, then negation.

    ``neighbour`` is ``struct(n, factor)`` with ``n`` the token's info
    (null when no modifier sits at that distance).
    """
    n, factor = neighbour["n"], neighbour["factor"]
    active = n.isNotNull() & ~F.coalesce(n["lex"], F.lit(False))
    kind = n["kind"]
    step = (F.when(kind == "booster", F.lit(BOOSTER_STEP))
            .when(kind == "dampener", F.lit(-BOOSTER_STEP))
            .otherwise(F.lit(0.0)))
    caps = F.when(kind.isin("booster", "dampener") & n["caps"] & mixed, F.lit(CAPS_BOOST)).otherwise(F.lit(0.0))
    boosted = F.when(active, v + F.signum(v) * (step + caps) * factor).otherwise(v)
    negates = active & ((kind == "negator") | n["nt"])
    return F.when(negates, boosted * NEGATION_FACTOR).otherwise(boosted)


def score_sentiment(df: DataFrame, lexicon: DataFrame, modifiers: DataFrame, key: str,
                    text_col: str = "body", out: str = "sentiment_score") -> DataFrame:
    """Add ``out``, the sentiment score of ``text_col``, to each row of ``df``.

    ``key`` must identify rows uniquely.  Rows whose text has no lexicon
    word (including null or blank text) score 0.0.
    """
    text = F.col(text_col)
    negated = lambda word: F.lower(word).contains("n't")
    found = look_up(df.withColumn("__toks", sentiment_tokens(text)), key, "__toks", sentiment_dictionary(lexicon, modifiers), "__found",
                    wanted=lambda t: t["entry"]["valence"].isNotNull() | t["entry"]["kind"].isNotNull() | negated(t["word"]), form=F.lower)
    staged = found.withColumn("__info", F.transform("__found", lambda t: F.struct(
        t["pos"].alias("pos"), t["entry"]["valence"].alias("valence"), t["entry"]["valence"].isNotNull().alias("lex"),
        t["entry"]["kind"].alias("kind"), negated(t["word"]).alias("nt"), is_all_caps(t["word"]).alias("caps")))).withColumns({
            "__mixed": F.exists("__toks", lambda t: ~is_all_caps(t)),
            "__contrast": F.get(F.filter("__info", lambda t: t["kind"] == "contrast"), F.lit(0))["pos"]})
    info, mixed, contrast = F.col("__info"), F.col("__mixed"), F.col("__contrast")

    def valence(t: Column, i: Column) -> Column:
        # Relevant tokens are a subsequence, so the token j places back, if it
        # matters at all, is one of the three previous relevant tokens.
        def back(j: int) -> Column:
            return F.coalesce(*[F.when(F.get(info, i - d)["pos"] == t["pos"] - j, F.get(info, i - d)) for d in range(1, j + 1)])

        start = F.when(t["caps"] & mixed, t["valence"] + F.signum(t["valence"]) * CAPS_BOOST).otherwise(t["valence"])
        neighbours = F.array(*[F.struct(back(j).alias("n"), F.lit(f).alias("factor")) for j, f in DISTANCE_FACTORS.items()])
        weight = F.when(t["pos"] < contrast, BEFORE_CONTRAST).when(t["pos"] > contrast, AFTER_CONTRAST).otherwise(1.0)
        return F.when(t["lex"], F.aggregate(neighbours, start, lambda acc, x: _look_back(acc, x, mixed)) * weight).otherwise(0.0)

    summed = staged.withColumn("__s", F.aggregate(F.transform(info, valence), F.lit(0.0), lambda total, v: total + v))
    s, qm = F.col("__s"), char_count(text, "?")
    emphasis = F.least(char_count(text, "!"), F.lit(EXCLAMATION_MAX)) * EXCLAMATION_STEP + (
        F.when(qm > 3, F.lit(QUESTION_MANY)).when(qm >= 2, qm * QUESTION_STEP).otherwise(F.lit(0.0)))
    amplified = summed.withColumn("__a", F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(s))
    a = F.col("__a")
    return settled(amplified, df.columns, F.coalesce(F.round(a / F.sqrt(a * a + F.lit(NORMALIZE_ALPHA)), 4), F.lit(0.0)), out)
