"""Mix sources to target weights by capped water-filling.

A mix has a budget of words, shared among the sources by weight.  No source
may be repeated more than ``max_epochs`` times: one that reaches its cap stops
there and the rest of the budget is shared again among the others, until none
is above its cap.  A source's target then becomes whole repetitions of all its
documents plus a fractional one: its documents in seeded hash order until the
remaining words are used up, the last of them in part.

Defined results: a null source is a source of its own; a null or blank text
has size 0 and gives nothing; repeated rows count as separate documents; an
empty table gives an empty result; columns that the operator does not use are
kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from chatterlens.sources.store import saved

from chatterlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source are ordered inside hash buckets of about this many rows;
# only the bucket in which the fractional repetition ends is ever sorted.
BUCKET_ROWS = 2_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``: ``share`` times all words, capped per source.

    Each round reads two sums; the set of capped sources only grows, so the
    loop ends when a round caps no further source.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0] * share
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        n, used, free = sources.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if n == capped:
            break
        capped = n
        level = (total - used) / free if free > 0 else float("inf")
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(cap, F.col("weight") * F.lit(level)))
                              .otherwise(F.lit(0.0)))


def _position(seed: int) -> Column:
    """A document's seeded position in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 11) * F.lit(2.0 ** -53)


def _with_plan(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    joined = docs.join(plan.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    return joined.withColumn("__bucket", F.floor(_position(seed) * F.col("__buckets")))


def plan_mix(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = 17) -> DataFrame:
    """One row per source: its target, its whole repetitions, and where its fractional repetition ends.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words); ``weights`` has
    ``source`` and ``weight``.  Both tables are read several times, so pass
    written ones.
    """
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
              .join(weights.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
              .drop("__source"))
    filled = water_fill(saved(totals, "mix-sources"), share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = filled.select(
        "source", "source_size", "target", whole.cast("long").alias("__whole"),
        F.ceil(F.col("source_docs") / BUCKET_ROWS).alias("__buckets"),
        (F.floor("target") - whole * F.col("source_size")).cast("long").alias("__extra"))
    plan = saved(plan, "mix-targets")
    buckets = (_with_plan(sizes, plan, seed).groupBy("__source", "__bucket", "__extra")
               .agg(F.sum("size").alias("__words")))
    before = F.sum("__words").over(Window.partitionBy("__source").orderBy("__bucket")) - F.col("__words")
    edge = (buckets.withColumn("__room", F.col("__extra") - before)
            .filter((F.col("__room") >= 0) & (F.col("__room") < F.col("__words")))
            .select("__source", F.col("__bucket").alias("__edge"), "__room"))
    return saved(plan.join(edge, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source", "__extra"),
                 "mix-plan")


def mix(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted) to ``docs``.

    ``docs`` has ``doc_id``, ``source`` and ``size``; ``plan`` comes from
    ``plan_mix`` with the same seed.  Except for one hash bucket per source, a
    document's share follows from its own row and its source's plan, so texts
    are not shuffled.
    """
    joined = _with_plan(docs, plan, seed)
    at_edge = F.coalesce(F.col("__bucket") == F.col("__edge"), F.lit(False))
    plain = joined.filter(~at_edge).withColumn(
        "__part", F.when(F.col("__bucket") < F.col("__edge"), F.col("size")).otherwise(F.lit(0)))
    order = Window.partitionBy("__source").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    left = F.col("__room") - (F.sum("size").over(order) - F.col("size"))
    edge = joined.filter(at_edge).withColumn("__part", F.greatest(F.lit(0), F.least(F.col("size"), left)))
    return (plain.unionByName(edge)
            .withColumn("taken", (F.col("size") * F.col("__whole") + F.col("__part")).cast("long"))
            .select(*docs.columns, "source_size", "target", "taken"))


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources, by code point with null last, the given weights in turn.

    The ranking window holds one row per source, not per document.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes.select("source").distinct()
            .select("source", F.get(cycle, F.pmod(rank, F.lit(len(weights)))).alias("weight")))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                  max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Mix whole documents: ``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` added.

    Sources take ``weights`` in turn by name; the mix holds ``share`` times all words.
    """
    clash = [c for c in ("size", "source_size", "target", "taken") if c in docs.columns]
    sized = docs.drop(*clash).withColumn("size", word_count(F.col("text")))
    sizes = saved(sized.select("doc_id", "source", "size"), "mix-sizes")
    plan = plan_mix(sizes, saved(cycled_weights(sizes, weights), "mix-weights"), share, max_epochs, seed)
    return mix(sized, plan, seed)


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, by source weights 3, 1, 2."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = saved(docs, "mix-sizes")
    plan = plan_mix(sizes, saved(cycled_weights(sizes, (3, 1, 2)), "mix-weights"), share=1.5, max_epochs=2.0)
    return mix(sizes, plan).select("doc_id", "size", "source_size", "target", "taken")
