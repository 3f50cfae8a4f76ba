"""Exact duplicates by sorting content.

Texts are dealt to ranges by sampled splitters, sorted inside each range, and
every text is compared in full with the one before it; a run of equal texts is
a group.  A range is cut by a text's first bytes, then its digest, then the id:
splitters stay short however long the texts are, and a text with very many
copies fills several ranges.  Where the last text of a range equals the first
of the next, the two runs are one group; only those edge texts are compared
across ranges.

Defined results: a null text counts as empty; of rows with the same text and
the same id one stays; a row without an id stays only if no copy has one; an
empty table gives an empty result; other columns are not used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.llm.common import broadcast_if_small, in_order
from chatterlens.sources.store import saved
from chatterlens.sources.tables import read_table

LEADING_BYTES = 32
_RUNS = "range long, run long, place long, doc_id long, text_sha256 string, first string, last string"
_RUN_TYPES = pa.schema([("range", pa.int64()), ("run", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()),
                        ("text_sha256", pa.string()), ("first", pa.string()), ("last", pa.string())])


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours in one sorted range.

    After the range's rows comes one row without a ``place``: its last run's
    number and its first and last text.  Only two texts outlive their batch.
    """
    first = last = None
    run, part = 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        text, place = batch["text"], batch["place"]
        before = text[:1] if last is None else pa.array([last], text.type)
        first = text[0].as_py() if first is None else first
        begins = pc.not_equal(text, pa.concat_arrays([before, text[:-1]])).to_numpy(zero_copy_only=False)
        runs = run + np.cumsum(begins)
        run, last, part = int(runs[-1]), text[-1].as_py(), place[0].as_py() >> 33
        blank = pa.nulls(len(text), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(text), part)), pa.array(runs), place, batch["doc_id"],
                                          batch["text_sha256"].cast(pa.string()), blank, blank], schema=_RUN_TYPES)
    if last is not None:
        edge = {"range": part, "run": run, "place": None, "doc_id": None, "text_sha256": None, "first": first, "last": last}
        yield pa.RecordBatch.from_pylist([edge], schema=_RUN_TYPES)


def joined_runs(edges: DataFrame) -> DataFrame:
    """``(range, run, span)`` for runs at the edge of a range; runs of one text have the same ``span``.

    The windows hold a few numbers for each range, never a text.
    """
    order = Window.orderBy("range")
    follows = edges.select("range", F.lead("range").over(order).alias("next"))
    same = (edges.select("range", "last").join(follows, "range")
            .join(edges.select(F.col("range").alias("next"), "first"), "next").filter("first = last").select(F.col("next").alias("range"), F.lit(True).alias("goes_on")))
    chain = edges.select("range", "run").join(same, "range", "left").withColumn("goes_on", F.coalesce("goes_on", F.lit(False)))
    # The span of a range's last run: a new one, unless the range is one run that goes on from before.
    chain = chain.withColumn("span", F.sum(F.when(F.col("goes_on") & (F.col("run") == 0), 0).otherwise(1)).over(order))
    chain = chain.withColumn("before", F.lag("span").over(order))
    return chain.select("range", "run", "span").unionByName(
        chain.filter("goes_on AND run > 0").select("range", F.lit(0).cast("long").alias("run"), F.col("before").alias("span")))


def exact_duplicates(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text,
                     keep_largest: bool = False) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs(doc_id, text)``.

    Texts are equal if they are the same after ``normalise``.  Of each group
    the row with the smallest id stays, or with ``keep_largest`` the largest.
    """
    text = F.coalesce(normalise(F.col("text")), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text")).withColumns(
        {"lead": F.substring(F.col("text").cast("binary"), 1, LEADING_BYTES), "text_sha256": F.sha2("text", 256)})
    by_id = F.desc_nulls_last("doc_id") if keep_largest else F.asc_nulls_last("doc_id")
    ordered = in_order(keyed, "lead", "text_sha256", by_id).select("place", "doc_id", "text_sha256", "text")
    found = saved(ordered.mapInArrow(find_runs, _RUNS), "content-runs")

    spans = broadcast_if_small(saved(joined_runs(found.filter("place IS NULL")), "content-spans"), 64)
    rows = found.filter("place IS NOT NULL").select("range", "run", "place", "doc_id", "text_sha256").join(spans, ["range", "run"], "left")
    over = rows.filter("span IS NOT NULL").groupBy("span").agg(
        F.count("*").alias("span_size"), F.min(F.struct("place", "doc_id")).alias("span_keep"))
    run = Window.partitionBy("range", "run")
    rows = rows.withColumns({"size": F.count("*").over(run), "keep": F.min(F.struct("place", "doc_id")).over(run)})
    rows = rows.join(broadcast_if_small(saved(over, "content-groups"), 64), "span", "left")
    keep = F.coalesce("span_keep", "keep")
    return rows.select("doc_id", keep["doc_id"].alias("keep_id"), F.coalesce("span_size", "size").alias("group_size"),
                       (F.col("place") == keep["place"]).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep_largest=True)
