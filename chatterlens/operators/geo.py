"""Country of a community and ISO code of a country: broadcast lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.columns import col_of
from chatterlens.operators.dims import small

UNKNOWN_COUNTRY = "Unknown"


def classify_country(df: DataFrame, communities: DataFrame, community_col: Column | str = "subreddit",
                     out: str = "country") -> DataFrame:
    """Add ``out``: the country of the lower-cased community, ``'Unknown'`` otherwise.

    Case does not matter, white space does; a null community is Unknown.
    """
    mapping = small(communities.select(F.col("community").alias("__community"),
                                       F.col("country").alias("__country")).dropDuplicates(["__community"]))
    joined = df.join(mapping, F.lower(col_of(community_col)) == F.col("__community"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__country"), F.lit(UNKNOWN_COUNTRY))) \
        .drop("__community", "__country")


def attach_iso_code(df: DataFrame, country_codes: DataFrame, country_col: str = "country") -> DataFrame:
    """Add ``iso_code`` by exact country; null where the mapping has none."""
    codes = small(country_codes.select(F.col("country").alias("__iso_country"), "iso_code")
                  .dropDuplicates(["__iso_country"]))
    return df.join(codes, F.col(country_col) == F.col("__iso_country"), "left").drop("__iso_country")
