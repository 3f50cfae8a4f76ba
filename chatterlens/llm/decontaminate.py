"""Find benchmark questions in documents, also with other numbers, names or units put in.

Both sides are turned into templates: numbers, units after a number, and names
(capitalised words but common function words) become typed placeholders.  Windows of
template words are hash-joined.  For every alignment of a document with a
question the values in the slots are then compared: a re-parameterised question
puts the same new value wherever the question had the same old one.

Every window of a document is looked up among all windows of the questions, so
a shared run of ``window`` words is found wherever it stands.  The coverage is
the part of the question's words that lie in shared windows.

A question of fewer words is a window of its own.  It is found only as a whole
and with its own values, as it could not be told from common phrases otherwise.

Defined results: null and empty texts match nothing, nor do questions of fewer
than ``SHORTEST`` words; repeated questions are searched once per ``item_id``;
every row is judged on its own, also if it shares its ``doc_id`` or has none, and
repeated rows give one result; other columns are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm.common import BROADCAST_BYTES, broadcast_if_small, row_key
from chatterlens.sources.store import saved
from chatterlens.sources.tables import read_table

WINDOW = 8
SHORTEST = 3
# Units of measure and money that may follow a number.
UNITS = ("km|cm|mm|m|miles?|feet|ft|inch(?:es)?|kg|mg|g|lbs?|pounds?|tons?|ml|l|lit(?:er|re)s?|gallons?|"
         "seconds?|minutes?|hours?|days?|weeks?|months?|years?|ms|s|h|percent|dollars?|euros?|cents?|usd|eur|mph|km/h|°[cf]")
# Markers in front of a unit and of a name; neither is part of any word.
_UNIT, _NAME = "\x01", "\x02"
# Words that are capitalised for their place, not as names.
FUNCTION_WORDS = (
    "an|the|this|that|these|those|he|she|it|they|we|you|his|her|its|their|our|your|my|who|whom|whose|what|which|when|where|why|how|"
    "if|then|and|or|but|so|as|at|by|for|from|in|into|of|on|to|with|after|before|during|each|every|all|both|some|no|not|there|"
    "is|are|was|were|do|does|did|has|have|had|can|could|would|should|find|given|suppose|let")
# A word in capitals alone is a name only next to other writing, not within a line of capitals.
_CAPITALISED = (rf"(?=\p{{Lu}}\p{{L}})(?<![\p{{L}}\p{{N}}\x01])(?!(?i:{FUNCTION_WORDS})(?!\p{{L}}))"
                r"(\p{Lu}\p{L}*\p{Ll}\p{L}*|(?<=[\p{Ll}\p{N},;:] )\p{Lu}+|\p{Lu}+(?=['’ ][\p{Ll}\p{N}]))")
_WORD = r"[\p{L}\p{N}\x01\x02]+"


def marked(text: Column) -> Column:
    """The text in lower case with each number as one word and units and names marked."""
    digits = F.regexp_replace(text, r"(?<=[0-9])[.,:/](?=[0-9])", "")
    digits = F.regexp_replace(digits, rf"(?i)(?<=[0-9])\s?({UNITS})(?![\p{{L}}\p{{N}}])", f" {_UNIT}$1")
    plain = F.when(F.rlike(text, F.lit("[0-9]")), digits).otherwise(text)
    return F.lower(F.regexp_replace(plain, _CAPITALISED, f"{_NAME}$1"))


def words(marked_text: Column) -> Column:
    return F.regexp_extract_all(marked_text, F.lit(_WORD), F.lit(0))


def template(marked_text: Column) -> Column:
    """The words with every value replaced by its placeholder."""
    named = F.regexp_replace(marked_text, r"([\x01\x02])[\p{L}\p{N}]+", "$1")
    numbers = F.regexp_replace(named, r"(?<![\p{L}\p{N}])[0-9]+(?![\p{L}\p{N}])", "0")
    return words(F.when(F.rlike(named, F.lit("[0-9]")), numbers).otherwise(named))


def _windows(texts: DataFrame, widths: list[Column]) -> DataFrame:
    """Add ``at`` (1-based), ``width`` and ``hash`` for every window of ``__template`` of each width."""
    def starts(width: Column) -> Column:
        # Width and start in one number, as arrays of plain numbers are quick to make.
        first, last = F.shiftleft(width.cast("long"), 32) + 1, F.size("__template") - width + 1
        return F.when(last >= 1, F.sequence(first, first + last - 1)).otherwise(F.array().cast("array<long>"))

    every = [starts(w) for w in widths]
    cut = texts.select("*", F.explode(F.concat(*every) if len(every) > 1 else every[0]).alias("cut"))
    cut = cut.withColumns({"at": F.col("cut").bitwiseAND(0xFFFFFFFF).cast("int"), "width": F.shiftright("cut", 32).cast("int")}).drop("cut")
    return cut.withColumn("hash", F.xxhash64(F.slice("__template", F.col("at"), F.col("width"))))


def _templated(texts: DataFrame) -> DataFrame:
    marked_texts = texts.withColumn("__marked", marked(F.col("text")))
    return marked_texts.withColumns({"__template": template(F.col("__marked")), "__words": words(F.col("__marked"))})


def _covered(starts: Column, width: Column) -> Column:
    """How many words lie in the windows that begin at ``starts``."""
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda at: F.sequence(at, at + width - 1)))))


def find_questions(docs: DataFrame, questions: DataFrame, window: int = WINDOW, coverage: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, coverage, verbatim)`` for each document that holds at least that part of a question."""
    values = F.slice("__words", F.col("at"), F.col("width"))
    asked = _templated(questions.select("item_id", "text").filter("text IS NOT NULL").distinct()).filter(F.size("__template") >= SHORTEST)
    items = _windows(asked, [F.least(F.size("__template"), F.lit(window))])
    items = saved(items.select("item_id", "hash", "width", F.col("at").alias("item_at"), F.size("__template").alias("n"),
                               values.alias("item_values")), "question-windows")
    # Documents are cut only to widths that some question has: the full one and at most those few below it.
    widths = [F.lit(r["width"]) for r in items.select("width").distinct().orderBy("width").collect()] or [F.lit(window)]
    found = _windows(_templated(docs.select("doc_id", "text", row_key("doc_id", "text").alias("row"))), widths)
    # Hashes alone fit where whole windows do not; then only windows that some question has are shuffled.
    hashes, most = items.select("hash").distinct(), BROADCAST_BYTES // 32
    if hashes.limit(most + 1).count() <= most:
        found = found.join(F.broadcast(hashes), "hash", "left_semi")
    found = found.select("doc_id", "row", "at", "hash", "width", values.alias("values"))
    slot = F.zip_with("item_values", "values", lambda old, new: F.struct(old.alias("old"), new.alias("new")))
    slots = F.filter(slot, lambda s: F.rlike(s["old"], F.lit(r"^([\x01\x02].*|[0-9]+)$")))
    # A question aligned with a document has at most its own number of windows, each a hash, two numbers and eight words.
    aligned = (found.join(broadcast_if_small(items, row_bytes=256), ["hash", "width"])
               .select("doc_id", "row", "item_id", "n", "width", (F.col("at") - F.col("item_at")).alias("shift"), "at", "item_at",
                       slots.alias("slots"))
               .groupBy("doc_id", "row", "item_id", "n", "width", "shift")
               .agg(F.collect_set("at").alias("at"), F.collect_set("item_at").alias("item_at"),
                    F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")))
    consistent = F.size("slots") == F.size(F.array_distinct(F.col("slots.old")))
    same = F.forall("slots", lambda s: s["old"] == s["new"])
    covered = lambda starts: _covered(F.flatten(F.collect_list(starts)), F.first("width"))
    # A phrase that only one side repeats counts once.
    part = F.least(covered(F.col("item_at")), covered(F.col("at"))) / F.first("n")
    return (aligned.filter(consistent & ((F.col("n") >= window) | same))
            .groupBy("doc_id", "row", "item_id")
            .agg(part.alias("coverage"),
                 (covered(F.when(same, F.col("item_at"))) == covered(F.col("item_at"))).alias("verbatim"))
            .filter(F.col("coverage") >= coverage).drop("row"))


def find_questions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return find_questions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
