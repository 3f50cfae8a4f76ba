"""A Merkle manifest of a dataset: a digest that any row can be checked against.

Rows are leaves of one hash tree per group of rows, and the groups' roots are
leaves of a tree above them.  Every ``FANOUT`` consecutive nodes, the last run
possibly fewer, are hashed to their parent until one is left.

The leaves of a tree are cut into aligned parts, each the size of a whole
subtree, which a task hashes on its own.  The rest is a butterfly exchange.  In
each round the parts that stand at the same place in ``FANOUT`` neighbouring
subtrees swap these subtrees' roots, and each of them hashes their parent for
itself.  So after a logarithmic number of rounds every part knows its siblings
on all levels and the root; nothing is passed down again, and no task sees more
than one part or ``FANOUT`` roots.

Defined results: a null field has a mark of its own, so it differs from an
empty one; rows are ordered by key, null first, then by digest, so repeated
rows are leaves side by side; an empty table has no leaves and no root; columns
beside those named are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.llm.common import ascii_lower, broadcast_if_small, in_order
from chatterlens.sources.store import saved
from chatterlens.sources.tables import read_table

FANOUT = 8
# A part is a whole subtree of so many levels: 512 leaves.
PART_LEVELS = 3
_SIBLINGS = "array<struct<before string, after string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as ``-`` if null, else its byte count, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that ``digest`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of ``proof`` in one text, from the leaf's level up, left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``pos``, a row's place in its ``tree`` by ``order``, and ``total``, the tree's rows.

    The rows are sorted by range; only the counts of each range are added up.
    """
    rows = saved(in_order(rows, "tree", *order), "manifest-order").withColumn("range", F.shiftright("place", 33))
    by_range = Window.partitionBy("tree").orderBy("range")
    counts = rows.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", (F.sum("n").over(by_range) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("total"))
    counts = broadcast_if_small(saved(counts, "manifest-ranges"), 256)
    return (rows.join(counts, ["tree", "range"]).withColumn("pos", F.col("place") + F.col("shift"))
            .drop("place", "range", "shift"))


def exchange(parts: DataFrame) -> DataFrame:
    """``(tree, part, root, proof)``: for each of ``parts(tree, part, parts, digest)`` its tree's root and the siblings up to it.

    ``digest`` is the root of the part's own subtree, ``part`` its number and
    ``parts`` the tree's number of them.
    """
    state = parts.withColumn("proof", F.array().cast(_SIBLINGS))
    most = parts.agg(F.max("parts")).first()[0] or 0
    width = 1  # of the subtrees whose roots are swapped, in parts
    while width < most:
        subtree, last = F.floor(F.col("part") / width), F.floor((F.col("parts") - 1) / width)
        held = F.col("parts") - last * width
        at = F.col("part") % width
        # The last subtree may lack parts that others would swap with; those it has stand in for them.
        places = F.when((subtree == last) & (subtree % FANOUT > 0), F.sequence(at, F.lit(width - 1).cast("long"), held)).otherwise(F.array(at))
        sent = state.withColumns({"own": subtree % FANOUT, "above": F.floor(subtree / FANOUT)}).select(
            "*", F.posexplode(places).alias("stand_in", "at"))
        meet = Window.partitionBy("tree", "above", "at")
        swapped = sent.withColumn("roots", F.sort_array(F.collect_list(F.struct("own", "digest")).over(meet))).filter("stand_in = 0")
        joined = lambda keep: F.array_join(F.transform(F.filter("roots", keep), lambda r: r["digest"]), "")
        step = F.struct(joined(lambda r: r["own"] < F.col("own")).alias("before"), joined(lambda r: r["own"] > F.col("own")).alias("after"))
        more = F.col("parts") > width
        state = swapped.select("tree", "part", "parts",
                               F.when(more, F.sha2(joined(lambda r: F.lit(True)), 256)).otherwise(F.col("digest")).alias("digest"),
                               F.when(more, F.concat("proof", F.array(step))).otherwise(F.col("proof")).alias("proof"))
        width *= FANOUT
    return state.select("tree", "part", F.col("digest").alias("root"), "proof")


def build_manifest(leaves: DataFrame, key: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves``, which have a ``tree`` (text, not null), ``key`` and ``digest``.

    ``proof`` holds, for each level up to the root, the joined digests before
    and after the leaf's own branch.  Trees are ordered by name.
    """
    columns = [c for c in leaves.columns if c != "tree"]
    size = FANOUT ** PART_LEVELS
    placed = numbered(leaves, key, "digest")
    parts = placed.groupBy("tree", F.floor(F.col("pos") / size).alias("part"), "total").agg(
        F.sort_array(F.collect_list(F.struct("pos", F.struct(*columns).alias("row")))).alias("leaves"))
    parts = parts.withColumn("level0", F.transform("leaves", lambda x: x["row"]["digest"]))
    for i in range(PART_LEVELS):  # a small tree may be one node before the last level
        more = F.col("total") > FANOUT ** i
        parts = parts.withColumn(f"level{i + 1}", F.when(more, _parents(F.col(f"level{i}"))).otherwise(F.col(f"level{i}")))
    parts = saved(parts, "manifest-parts")

    roots = parts.select("tree", "part", F.ceil(F.col("total") / size).alias("parts"), F.col(f"level{PART_LEVELS}")[0].alias("digest"))
    inner = saved(exchange(roots), "manifest-trees")
    trees = inner.filter("part = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    trees = saved(numbered(trees, "name").withColumnsRenamed({"pos": "part", "total": "parts"}), "manifest-roots")
    outer = exchange(trees.select("tree", "part", "parts", "digest")).join(trees.select("part", "name"), "part").select(
        F.col("name").alias("tree"), "root", F.col("proof").alias("top"))
    upper = inner.withColumnRenamed("root", "subroot").join(outer, "tree").select(
        "tree", "part", "subroot", "root", F.concat("proof", "top").alias("upper"))

    def step(i: Column, level: int) -> Column:
        nodes, own = F.col(f"level{level}"), F.floor(i / FANOUT ** level).cast("int")
        at = own % FANOUT
        return F.when(F.col("total") > FANOUT ** level, F.struct(
            F.array_join(F.slice(nodes, own - at + 1, at), "").alias("before"),
            F.array_join(F.slice(nodes, own + 2, FANOUT - 1 - at), "").alias("after")))

    def proved(leaf: Column, i: Column) -> Column:
        lower = F.filter(F.array(*[step(i, level) for level in range(PART_LEVELS)]), lambda s: s.isNotNull())
        return F.struct(leaf["row"].alias("row"), F.concat(lower, F.col("upper")).alias("proof"))

    return (parts.join(upper, ["tree", "part"]).select("tree", "subroot", "root", F.inline(F.transform("leaves", proved)))
            .select("tree", "row.*", "subroot", "root", "proof"))


def verify_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents, a tree per language, and a trial of it: a third of the rows come back with their text lower-cased."""
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(
        "doc_id", row_digest(*fields).alias("digest"),
        # Language names never begin with nothing, so the tree of null comes first.
        F.when(F.col("lang").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("lang"))).alias("tree"),
        F.when(changed, row_digest(*fields[:-1], ascii_lower(F.col("text")))).alias("presented"))
    rows = build_manifest(saved(leaves, "manifest-leaves"), "doc_id")
    found = rows.withColumns({"proof_sha256": F.sha2(siblings(F.col("proof")), 256),
                              "folded_root": fold(F.coalesce("presented", "digest"), F.col("proof"))})
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
