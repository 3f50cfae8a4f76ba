"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event times, adaptive execution (partition
# coalescing and skew-join splitting), and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (first message per id, open summary groups) lives in
    # RocksDB, off the JVM heap, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "chatterlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and materialized tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session, where this machine is the whole
    cluster, may fall back to a fresh local folder; anywhere else an unset
    folder is an error, because executors on other hosts could not see it.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chatterlens-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store_dir(spark: SparkSession, scope: str) -> str:
    """The folder of tables kept for ``scope`` (an input folder) on the shared storage.

    Jobs that replace a table (summaries, comments) write under it, so a
    second run on the same input overwrites the first, while runs on other
    inputs keep their own tables.  It outlives the application: a restarted
    job finds its tables, checkpoints and applied dictionary again.
    """
    tag = hashlib.sha1(scope.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/store/{tag}"
