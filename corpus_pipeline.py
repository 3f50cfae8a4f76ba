"""Turn raw documents into a training mix, stage by stage.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is
written to shared storage and read back as the next stage's documents.

Defined results: an empty table stays empty.  Documents with a null text have
no language and go at the first stage; null ids, languages and sources are kept
like any other value.  Of rows repeated in full one is kept.  Columns that
documents do not have pass through every stage unchanged, whatever their names;
only the figures that the mix adds take the place of columns named like them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm import decontaminate, language, mixing, personal_data, simhash
from chatterlens.llm.common import row_key
from chatterlens.sources.store import saved
from chatterlens.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def on_documents(stage: Stage) -> Stage:
    """Show a stage the columns of documents alone and put the others back after it."""
    @wraps(stage)
    def apply(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return stage(spark, docs, tables_dir)
        aside = F.struct(*[F.col(f"`{c}`") for c in others]).alias("__others")
        done = stage(spark, docs.select(*[c for c in docs.columns if c in DOCUMENT], aside), tables_dir)
        added = [c for c in done.columns if c not in DOCUMENT and c != "__others"]
        kept = [F.col(c) if c in DOCUMENT else F.col("__others")[c].alias(c) for c in docs.columns if c not in added]
        return done.select(*kept, *added)

    return apply


def row_id() -> Column:
    """Tells rows apart by id and text; it is never null, and rows without an id sort last."""
    return F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id"), row_key("text").alias("text_key"))


@on_documents
def drop_unknown_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told and name it in ``lang`` where no label was given."""
    model = language.train(docs.select("text", "lang"))
    known = language.identify(docs, model).filter(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


@on_documents
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    groups = simhash.near_duplicates(docs.select(row_id().alias("doc_id"), "text"), shingle=3, max_bits=2)
    surplus = groups.groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    surplus = saved(surplus.filter("n > 1 OR row > first"), "surplus-documents")
    rows = docs.withColumn("row", row_id())
    # A row that is kept but occurs several times is kept once.
    repeated = rows.join(surplus.filter("row = first").select("row"), "row", "left_semi").dropDuplicates(["row"])
    return rows.join(surplus.select("row"), "row", "left_anti").unionByName(repeated).select(*docs.columns)


@on_documents
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question, also with other values put in."""
    leaks = decontaminate.find_questions(docs.select(row_id().alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaks = saved(leaks.select(F.col("doc_id").alias("row")).distinct(), "leaks")
    return docs.withColumn("row", row_id()).join(leaks, "row", "left_anti").select(*docs.columns)


@on_documents
def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets."""
    found = personal_data.find_spans(docs, personal_data.train(personal_data.examples(spark)))
    text = personal_data.redact(F.col("text"), F.col("spans"))
    return (found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


@on_documents
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights: ``taken`` words of each document, repeats counted; unused ones go."""
    return mixing.mix_documents(docs).filter("taken > 0")


STAGES = [
    ("language ID", drop_unknown_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("PII", redact_personal_data),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
