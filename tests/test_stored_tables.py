"""Stored tables: failed writes, repeated loads and readers of earlier states."""

import pytest
from pyspark.sql import functions as F

from chatterlens.operators.history import latest_per_key
from chatterlens.plans import history
from chatterlens.plans.common import current_dictionary
from chatterlens.sources import store
from data_folders import data_dir

SCHEMA = "id string, version int, text string"


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_replaced_table_can_still_be_read(spark, tmp_path):
    path = str(tmp_path / "t")
    first = store.replace_table(spark, spark.range(3), path)
    second = store.replace_table(spark, spark.range(5), path)
    assert (first.count(), second.count(), store.current_state(spark, path).number) == (3, 5, 2)


def test_a_rebuild_that_breaks_off_leaves_the_panels_alone(spark, tmp_path, monkeypatch):
    d, root = data_dir("sf0.001"), str(tmp_path / "store")
    history.reclassify_history(spark, d, current_dictionary(spark, d), 1, root)
    before = {name: rows(df) for name, df in history.stored_summaries(spark, root).items()}
    assert all(before.values()) and history.applied_state(spark, root)["version_id"] == 1
    write = history.write_table

    def fail_on_one(df, path, partition_by=None):
        if path.endswith("topic_comment_summary"):
            raise OSError("the disk is full")
        write(df, path, partition_by)

    monkeypatch.setattr(history, "write_table", fail_on_one)
    with pytest.raises(OSError):
        history.reclassify_history(spark, d, current_dictionary(spark, d).filter("false"), 2, root)
    assert {name: rows(df) for name, df in history.stored_summaries(spark, root).items()} == before
    assert history.applied_state(spark, root)["version_id"] == 1


def test_a_keyed_table_holds_the_newest_rows_in_any_order(spark, tmp_path):
    rng = __import__("random").Random(3)
    loads = [[(str(rng.randrange(60)) if rng.random() < .95 else None, rng.randrange(5), "x" * rng.randrange(4)) for _ in range(40)] for _ in range(4)]
    loads[2] = [("7", 9, None), ("new", 0, "")]
    every = spark.createDataFrame([r for load in loads for r in load], SCHEMA)
    want = rows(latest_per_key(every, ["id"], ["version", "text"]))
    for order in (loads, loads[::-1]):
        table = store.KeyedTable(spark, str(tmp_path / str(order is loads)), SCHEMA, "id", ["version", "text"])
        for load in order:
            table.merge(spark.createDataFrame(load, SCHEMA))
        assert rows(table.read()) == want
        state = store.current_state(spark, table.path)
        assert [table.merge(spark.createDataFrame(load, SCHEMA)) for load in order] == [0] * 4
        assert store.current_state(spark, table.path) == state


def test_small_changes_are_kept_apart_until_they_add_up(spark, tmp_path):
    table = store.KeyedTable(spark, str(tmp_path / "t"), SCHEMA, "id", ["version"])
    base = spark.range(100).select(F.col("id").cast("string").alias("id"), F.lit(0).alias("version"), F.lit("old").alias("text"))
    change = lambda n, version: spark.range(n).select(F.col("id").cast("string").alias("id"), F.lit(version).alias("version"), F.lit("new").alias("text"))
    sizes = []
    for load in (base, change(3, 1), change(4, 2), change(30, 3)):
        table.merge(load)
        sizes.append(len(store.current_state(spark, table.path).folders))
    assert sizes == [1, 2, 3, 1]
    assert {r.id: r.text for r in table.read().collect()} == {str(i): "new" if i < 30 else "old" for i in range(100)}


def test_a_lookup_skips_row_groups_without_the_key(spark, tmp_path):
    keys = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"), F.lit(1).alias("version"), F.lit("x").alias("text"))
    table = store.KeyedTable(spark, str(tmp_path / "t"), SCHEMA, "id", ["version"])
    assert table.find("a").count() == 0
    table.merge(keys)
    known = keys.first().id
    table.merge(spark.createDataFrame([(known, 2, "y")], SCHEMA))
    assert [tuple(r) for r in table.find(known, "none").collect()] == [(known, 2, "y")]

    def rows_read(folder, key):
        found = spark.read.parquet(folder).filter(F.col("id") == key)
        found.collect()
        return found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()

    plain = str(tmp_path / "plain")
    store.write_table(keys, plain)
    absent = "7" + "0" * 63  # within the range of the keys, but none of them
    assert rows_read(plain, absent) > 0 == rows_read(store.current_state(spark, table.path).folders[0], absent)
