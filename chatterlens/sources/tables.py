"""Table readers.

Tables live in one folder, one Parquet dataset per table name.  Readers
declare nothing about layout, so Catalyst prunes columns and pushes filters
into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read one table of a folder of tables (``<dir>/<name>.parquet``)."""
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    if fmt == "parquet":
        return reader.load(table_path(tables_dir, name))
    return reader.load(f"{tables_dir.rstrip('/')}/{name}")


def scan_comments(spark: SparkSession, path: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Read the whole stored comment history from ``path``."""
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


@dataclass
class Resources:
    """The small dimension tables the enrichment needs.

    lexicon(word, valence), modifiers(word, kind), stop_words(word),
    communities(community, country), country_codes(country, iso_code).
    """

    lexicon: DataFrame
    modifiers: DataFrame
    stop_words: DataFrame
    communities: DataFrame
    country_codes: DataFrame


def load_resources(spark: SparkSession, tables_dir: str) -> Resources:
    return Resources(
        lexicon=read_table(spark, tables_dir, "sentiment_lexicon"),
        modifiers=read_table(spark, tables_dir, "word_modifiers"),
        stop_words=read_table(spark, tables_dir, "stop_words"),
        communities=read_table(spark, tables_dir, "communities"),
        country_codes=read_table(spark, tables_dir, "country_codes"),
    )


def read_topic_file(spark: SparkSession, path: str, version_id: int = 0) -> DataFrame:
    """A saved topic file (JSON ``{topic: [keyword, ...]}``) as one ``topic_versions`` row."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.lit(version_id).cast("bigint").alias("version_id"), F.col("value").alias("topic_json"))
