"""The dataset manifest and exact duplicates against plain versions, on made-up rows."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from chatterlens.llm import content_sort, manifest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def many_ranges(spark):
    """Small tables fill several ranges too."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings by level as (before, after)."""
    nodes, proofs, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i - i % 8
            proofs[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
            at[leaf] = i // 8
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain_manifest(trees):
    subroots, inner = zip(*(plain_tree(leaves) for _, leaves in sorted(trees.items())))
    root, outer = plain_tree(list(subroots))
    return {(tree, leaf): (subroot, root, tuple(proof + above))
            for (tree, leaves), subroot, proofs, above in zip(sorted(trees.items()), subroots, inner, outer)
            for leaf, proof in zip(leaves, proofs)}


@pytest.mark.parametrize("sizes", [[1], [9], [1, 2, 8, 64, 65, 513, 700, 4097, 8195, 5, 5]])
def test_every_proof_equals_the_plain_tree(table, many_ranges, sizes):
    trees = {f"t{t:02}": [sha(str(t), str(i)) for i in range(n)] for t, n in enumerate(sizes)}
    rows = [(tree, i, leaf) for tree, leaves in trees.items() for i, leaf in enumerate(leaves)]
    found = manifest.build_manifest(table(rows[::-1], "tree string, id long, digest string"), "id").collect()
    assert {(r.tree, r.digest): (r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found} == plain_manifest(trees)
    assert len(found) == len(rows)


def test_a_swap_needs_no_full_subtrees(table):
    """Parts that stand in for missing ones: every number of parts gives the plain tree."""
    sizes = (1, 2, 8, 9, 10, 63, 66, 75, 130, 513)
    trees = {n: [sha(str(n), str(i)) for i in range(n)] for n in sizes}
    rows = [(str(n), i, n, d) for n, leaves in trees.items() for i, d in enumerate(leaves)]
    found = manifest.exchange(table(rows, "tree string, part long, parts long, digest string")).collect()
    plain = {n: plain_tree(leaves) for n, leaves in trees.items()}
    assert len(found) == len(rows)
    assert all((r.root, list(map(tuple, r.proof))) == (plain[int(r.tree)][0], plain[int(r.tree)][1][r.part]) for r in found)


def test_documents_are_verified_by_their_content(spark, table, tmp_path):
    rows = [(i, None if i % 7 == 0 else "Some TEXT é " * (i % 5), [None, "en", "de", "é"][i % 4], "s" if i % 3 else None, i) for i in range(90)]
    table(rows, DOCUMENTS).withColumn("digest", F.lit("an extra column")).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in manifest.verify_documents_job(spark, str(tmp_path)).collect()}
    assert len(found) == 90 and len({r.root for r in found.values()}) == 1
    for doc_id, text, lang, source, n in rows:
        fields = [None if v is None else str(v) for v in (doc_id, source, lang, n, text)]
        assert found[doc_id].leaf == sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))
        changed = zlib.crc32(str(doc_id).encode()) % 3 == 0 and text not in (None, "")
        assert found[doc_id].verified == (not changed)
    assert manifest.build_manifest(table([], "tree string, id long, digest string"), "id").count() == 0


def test_repeated_rows_without_an_id_have_leaves_of_their_own(table):
    rows = [("", None, "aa"), ("", None, "aa"), ("", 1, "bb")]
    found = manifest.build_manifest(table(rows, "tree string, id long, digest string"), "id").collect()
    assert sorted(r.digest for r in found) == ["aa", "aa", "bb"] and {r.root for r in found} == {sha("aa", "aa", "bb")}


def plain_copies(rows, largest):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    ids = {t: [i for i in g if i is not None] for t, g in groups.items()}
    keep = {t: (max if largest else min)(i) if i else None for t, i in ids.items()}
    return sorted((str(i), str(keep[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


@pytest.mark.parametrize("largest", [True, False])
def test_copies_equal_a_plain_grouping(table, many_ranges, largest):
    texts = ["", None, "a", "A", "a ", "é", "é", "x" * 200_000, "x" * 200_000 + "y"] + [f"{'same start ' * 9}{i % 40}" for i in range(90)]
    rows = [(i * 37 % 1009, t) for i, t in enumerate(texts + ["a very common text"] * 400)] + [(None, "a"), (None, "no id"), (5000, "twice"), (5000, "twice")]
    found = content_sort.exact_duplicates(table(rows, "doc_id long, text string").withColumn("range", F.lit(1)), keep_largest=largest).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == plain_copies(rows, largest)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in found}) and all(r.doc_id == r.keep_id for r in kept)


def test_copies_after_normalising_and_of_nothing(table):
    rows = table([(1, "A b"), (2, "a B"), (3, "c")], "doc_id long, text string")
    assert {(r.doc_id, r.kept) for r in content_sort.exact_duplicates(rows, F.lower).collect()} == {(1, True), (2, False), (3, True)}
    assert content_sort.exact_duplicates(rows.filter("false")).count() == 0
