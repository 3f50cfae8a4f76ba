"""Words of a text looked up inside the text's own row, so that no word is shuffled or sorted with others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.dims import small

# Up to this many words, a dictionary is shipped with the plan and read inside each row; a longer one is joined.
INLINE_WORDS_MAX = 10_000


def look_up(df: DataFrame, key: str, words: str, dictionary: DataFrame, out: str, wanted: Callable[[Column], Column],
            form: Callable[[Column], Column] = lambda word: word) -> DataFrame:
    """Add ``out``: the ``wanted`` words of the array column ``words``, each with its place and its row of ``dictionary``.

    A word is looked up in its ``form``; ``entry`` is null where ``dictionary``,
    which has one row per ``word``, lacks it.  ``key`` must identify rows of
    ``df`` uniquely.
    """
    known = dictionary.filter(F.col("word").isNotNull())
    entry = F.struct(*known.columns)
    count = known.limit(INLINE_WORDS_MAX + 1).count()
    if count > INLINE_WORDS_MAX:
        each = df.select(F.col(key).alias("__key"), F.posexplode(words).alias("pos", "word")).withColumn("__form", form(F.col("word")))
        joined = each.join(small(known.select(F.col("word").alias("__form"), entry.alias("entry"))), "__form", "left").select(
            "__key", F.struct("pos", "word", "entry").alias("__word"))
        found = joined.filter(wanted(F.col("__word"))).groupBy("__key").agg(F.sort_array(F.collect_list("__word")).alias(out))
        return df.join(found, F.col(key) == F.col("__key"), "left").drop("__key")
    # A map is searched from its start, so the words are dealt to many small maps by their hash.
    slots = 2 * count + 1
    slot = lambda word: F.pmod(F.hash(word), F.lit(slots))
    maps = known.groupBy(slot(F.col("word")).alias("slot")).agg(F.map_from_entries(F.collect_list(F.struct("word", entry))).alias("entries"))
    kind = maps.schema["entries"].dataType.simpleString()
    held = {r.slot: r.entries for r in maps.select("slot", F.to_json("entries").alias("entries")).collect()}
    table = F.from_json(F.lit("[" + ",".join(held.get(i, "{}") for i in range(slots)) + "]"), f"array<{kind}>")
    return df.withColumn(out, F.filter(F.transform(words, lambda word, i: F.struct(
        i.alias("pos"), word.alias("word"), F.try_element_at(F.get(table, slot(form(word))), form(word)).alias("entry"))), wanted))


def per_run(df: DataFrame, items: str, field: str, result: Callable[[Column, Column, Column], Column], out: str) -> DataFrame:
    """Add ``out``: one ``result`` for each run of neighbours in the array column ``items`` that are equal in ``field``.

    ``result`` gets the array, the positions in a run and their number.
    """
    array = F.col(items)
    starts = F.filter(F.transform(array, lambda x, i: F.when((i == 0) | (x[field] != F.get(array, i - 1)[field]), i)), lambda i: i.isNotNull())
    found = df.withColumn("__starts", starts)

    def run(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get(F.col("__starts"), i + 1), F.size(array))
        return result(array, F.sequence(start, end - 1), end - start)

    return found.withColumn(out, F.transform("__starts", run)).drop("__starts")


def settled(df: DataFrame, columns: list[str], value: Column, out: str) -> DataFrame:
    """``columns`` of ``df`` and ``value`` as ``out``, computed once: a filter on it is not moved below with a copy of all its steps."""
    return df.withColumn("__value", value).select(*[c for c in columns if c != out], F.inline(F.array(F.struct(F.col("__value").alias(out)))))
