"""Near-duplicate documents by SimHash.

A document's fingerprint has bit i set if more than half of its word shingles'
hashes have it set.  Two fingerprints that differ in at most ``max_bits`` bits,
cut into ``max_bits + 2`` blocks, agree on at least two blocks: fingerprints
are joined on each pair of blocks and the Hamming distance is verified.

A pair of blocks shared by many different fingerprints would give all pairs of
a group.  Beyond ``BUCKET_ROWS`` its members are linked exactly in another way:
each is listed under every value near it, and fingerprints listed under the
same value are linked to the smallest of them, which gives the same groups with
rows in proportion to the members.

Defined results: null, empty and blank texts have fingerprint zero, which links
like any other; repeated rows are copies of each other; an empty table gives an
empty result; other columns are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm.common import ascii_lower
from chatterlens.llm.components import connected_components
from chatterlens.sources.store import saved
from chatterlens.sources.tables import read_table

BUCKET_ROWS = 24
_SEPARATORS = bytes([0x20, *range(0x09, 0x0E)])
_TO_SPACE = bytes(0x20 if b in _SEPARATORS else b for b in range(256))
# For every byte value its eight bits, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """The SimHash of one lower-cased text as a signed 64-bit integer."""
    # Only single spaces separate the words of a shingle, whatever separated them in the text.
    words = [w for w in (text or "").encode("utf-8", "replace").translate(_TO_SPACE).split(b" ") if w]
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), dtype="<u8")
    # Count each byte value at each of the eight byte positions, then add up their bits.
    counts = np.zeros(2048, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
        counts += np.bincount(part.ravel(), minlength=2048)
    ones = counts.reshape(8, 256) @ _BITS
    bits = (2 * ones.ravel() > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs(doc_id, text)``; one task holds one Arrow batch of texts."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:  # one text at a time becomes a Python string
            yield pa.array((fingerprint(t.as_py(), shingle, seed) for t in texts), pa.int64())

    return docs.select("doc_id", simhash(ascii_lower(F.col("text"))).alias("fp"))


def _near(radius: int) -> list[int]:
    """All 64-bit masks of at most ``radius`` bits, as signed integers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def near_links(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``(a, b)`` that connect exactly the distinct fingerprints ``fps(fp)`` within ``max_bits`` bits.

    ``max_bits`` may be 0 to 3.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block_masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    shared = [x + y for x, y in combinations(block_masks, 2)]
    shared = [m - (1 << 64) if m >= 1 << 63 else m for m in shared]
    keyed = saved(fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in shared]))
                             .alias("pair", "value")), "simhash-blocks")
    sizes = keyed.groupBy("pair", "value").count()
    few = sizes.filter((F.col("count") > 1) & (F.col("count") <= BUCKET_ROWS)).drop("count")
    members = keyed.join(few, ["pair", "value"])
    left, right = members.withColumnRenamed("fp", "a"), members.withColumnRenamed("fp", "b")
    close = (left.join(right, ["pair", "value"]).filter("a < b")
             .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b"))

    many = sizes.filter(F.col("count") > BUCKET_ROWS).drop("count")
    crowded = keyed.join(many, ["pair", "value"], "left_semi").select("fp").distinct()
    # Fingerprints a, b within max_bits have a value between them, at most
    # `inner` bits from one and `outer` from the other; and any two listed
    # under a value, one of them as inner, are within max_bits.
    inner, outer = max_bits // 2, max_bits - max_bits // 2
    masks = F.array(*[F.lit(m) for m in _near(outer)])
    listed = crowded.select("fp", F.explode(masks).alias("mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("value"), (F.bit_count("mask") <= inner).alias("inner"))
    least = listed.groupBy("value").agg(F.min(F.when(F.col("inner"), F.col("fp"))).alias("b"), F.count("*").alias("n"))
    stars = (listed.join(least.filter("n > 1 AND b IS NOT NULL"), "value").filter("fp != b")
             .select(F.col("fp").alias("a"), "b"))
    return close.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """``(doc_id, fp, component_id)``: the group of documents reachable by close fingerprints, named by its smallest id."""
    prints = saved(fingerprints(docs, shingle, seed), "simhash-documents")
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = connected_components(near_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(rooted.join(names, "root").select("fp", "component_id"), "fp")
            .select("doc_id", "fp", "component_id"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (hex) and the smallest document id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
