"""A finite feed folder for stream tests: the feed file plus one end-of-input message.

The end-of-input message is made up for the test: a comment dated far after
every real one, so the append-mode summaries emit their last groups.
"""

import json
import os

from pyspark.sql import functions as F

from chatterlens.sources.tables import read_table, table_path

END_EPOCH = 4102444800


def staged_feed_with_end(spark, tables_dir, folder):
    os.makedirs(folder, exist_ok=True)
    os.symlink(os.path.abspath(table_path(tables_dir, "comment_messages")), os.path.join(folder, "part-feed.parquet"))
    last = read_table(spark, tables_dir, "comment_messages").agg(F.max("msg_offset")).first()[0]
    value = json.dumps({"id": "end-of-input", "body": "", "timestamp": float(END_EPOCH)})
    end = spark.createDataFrame([(last + 1, END_EPOCH, value)], "msg_offset bigint, t long, v string").select(
        "msg_offset", F.timestamp_seconds("t").alias("published_at"), F.encode("v", "UTF-8").alias("value"))
    end.coalesce(1).write.parquet(os.path.join(folder, "end"))
    name = [n for n in os.listdir(os.path.join(folder, "end")) if n.endswith(".parquet")][0]
    os.symlink(os.path.join(folder, "end", name), os.path.join(folder, "part-end.parquet"))
    return os.path.join(folder, "part-*.parquet"), END_EPOCH
