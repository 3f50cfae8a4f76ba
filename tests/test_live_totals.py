"""Live totals over feeds cut into several micro-batches, with stops between them, against one batch run."""

import os

import brute_force as bf
import pytest
from pyspark.sql import functions as F
from chatterlens.operators import enrich
from chatterlens.operators.enrich import enrich_comments
from chatterlens.sources.tables import load_resources
from chatterlens.streaming.live import first_messages
from data_folders import data_dir


def add_parts(messages, folder, bounds):
    """Write the messages of each range of offsets as one more file of the feed."""
    for low, high in bounds:
        messages.filter((F.col("msg_offset") >= low) & (F.col("msg_offset") < high)).coalesce(1).write.mode("append").parquet(folder)


def parts_of(messages, n):
    last = messages.agg(F.max("msg_offset")).first()[0] + 1
    return [(last * i // n, last * (i + 1) // n) for i in range(n)]


def test_each_comment_comes_out_once_however_landed_batches_are_read(spark, tmp_path):
    """Several landed batches in one micro-batch, and one each."""
    schema = "id string, msg_offset bigint"
    loads = [[("a", 3), ("b", 2), ("a", 1)], [("a", 5), ("c", 4), ("b", 0)], [("c", 6), ("d", 7)]]
    for files, want in (("1", {("a", 1), ("b", 2), ("c", 4), ("d", 7)}), ("9", {("a", 1), ("b", 0), ("c", 4), ("d", 7)})):
        folder, found = str(tmp_path / files), []
        for load in loads:
            spark.createDataFrame(load, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(folder)
        (first_messages(stream, schema).writeStream.outputMode("update").foreachBatch(lambda df, i: found.extend(map(tuple, df.collect())))
         .option("checkpointLocation", folder + "-checkpoint").trigger(availableNow=True).start().awaitTermination())
        assert sorted(found) == sorted(want)


def test_tasks_of_the_enrichment_do_not_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(enrich, "TASK_TEXT_BYTES", 2000)
    res = load_resources(spark, data_dir("sf0.001"))
    body = "A good day for solar panels, not a bad one. "  # made up for the test
    for n in (200, 800):
        texts = spark.range(n).select(F.col("id").alias("msg_offset"), F.lit("c").alias("subreddit"), F.lit(body).alias("body"))
        tasks = enrich_comments(texts, res).rdd.glom().map(len).collect()
        assert sum(tasks) == n and max(tasks) * len(body) < 3 * 2000
