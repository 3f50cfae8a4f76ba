"""Stored tables on the shared folder: data folders that never change, and a log that names the current ones.

Parquet has no transactions.  So a new state of a table is written to a new
folder, and becomes current when a small log entry is renamed into place; the
shared storage must rename files in one step.  A write that breaks off leaves
the old state current, and who reads an older state can finish.  Folders that
are no longer current are not removed here: storage may expire them.

One job at a time may write to a table; any number may read.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chatterlens.operators.dims import small
from chatterlens.operators.history import latest_per_key
from chatterlens.session import run_dir


@dataclass(frozen=True)
class State:
    """One state of a stored table: its number, its data folders and what the writer noted."""

    number: int = 0
    folders: tuple[str, ...] = ()
    note: dict = field(default_factory=dict)


def _file_system(spark: SparkSession, path: str):
    context = spark.sparkContext
    at = context._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(context._jsc.hadoopConfiguration()), context._jvm.org.apache.hadoop.fs.Path


def current_state(spark: SparkSession, path: str) -> State | None:
    """The current state of the table at ``path``, or None before the first."""
    fs, at = _file_system(spark, path)
    log = at(f"{path}/log")
    names = sorted(s.getPath().getName() for s in fs.listStatus(log)) if fs.exists(log) else []
    names = [n for n in names if n.endswith(".json")]
    if not names:
        return None
    entry = json.loads(spark.read.text(f"{path}/log/{names[-1]}", wholetext=True).first()[0])
    return State(int(names[-1].removesuffix(".json")), tuple(entry["folders"]), entry["note"])


def set_state(spark: SparkSession, path: str, folders: tuple[str, ...] | list[str], note: dict | None = None) -> State:
    """Make ``folders`` the current data of the table at ``path``, in one step."""
    before = current_state(spark, path) or State()
    state = State(before.number + 1, tuple(folders), note or {})
    fs, at = _file_system(spark, path)
    name = f"{path}/log/{state.number:012}"
    attempt = at(f"{name}.{uuid.uuid4().hex[:12]}.tmp")
    out = fs.create(attempt)
    try:
        out.write(json.dumps({"folders": state.folders, "note": state.note}).encode("utf-8"))
    finally:
        out.close()
    if fs.exists(at(f"{name}.json")) or not fs.rename(attempt, at(f"{name}.json")):
        raise OSError(f"another job has changed {path}")
    return state


def new_folder(path: str) -> str:
    """A data folder for the next state of the table at ``path``."""
    return f"{path}/data/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, looked_up: str | None = None) -> None:
    """Write ``df`` to ``path``; with a Bloom filter per row group for the column that rows are ``looked_up`` by."""
    writer = df.write
    if looked_up:
        writer = writer.options(**{f"parquet.bloom.filter.enabled#{looked_up}": "true", "parquet.bloom.filter.adaptive.enabled": "true"})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder on the cluster's shared storage and return a reader of it.

    It cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and the planner knows the table's true size.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the new content of the table at ``path``; the reader returned stays valid when it is replaced again."""
    folder = new_folder(path)
    write_table(df, folder, partition_by)
    set_state(spark, path, [folder])
    return spark.read.schema(df.schema).parquet(folder) if not partition_by else spark.read.parquet(folder)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current content of the stored table at ``path``."""
    return spark.read.parquet(*current_state(spark, path).folders)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def files_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when files under ``path`` are added, replaced or removed; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return "/".join(str(v) for v in files.agg(
        F.count("*"), F.sum("length"), F.unix_micros(F.max("modificationTime"))).first())


class KeyedTable:
    """A stored table with one current row per key: a base and the changes made since.

    Of the rows of a key the one with the greatest ``version`` (columns compared
    in order, null least) is current, whatever order they arrive in.  A change
    folder holds only rows that beat the table as it was, so loading the same
    rows again writes nothing.  Reading looks up the changed keys in the base;
    it never groups the base anew.  When the changes come to a quarter of the
    base, or to ``MOST_CHANGES`` folders, a new base is written.
    """

    MOST_CHANGES = 32

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, version: list[str]):
        self.spark, self.path, self.schema, self.key, self.version = spark, path, schema, key, version
        self.columns = [c.split()[0] for c in schema.split(", ")]

    def _folder(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(name)

    def _at(self, state: State | None) -> DataFrame:
        if state is None:
            return self.spark.createDataFrame([], self.schema)
        base = self._folder(state.folders[0])
        if len(state.folders) == 1:
            return base
        changes = self.spark.read.schema(self.schema).parquet(*state.folders[1:])
        newest = latest_per_key(changes, [self.key], self.version)
        changed = small(changes.select(F.col(self.key).alias("__key")).distinct())
        return base.join(changed, F.col(self.key).eqNullSafe(F.col("__key")), "left_anti").unionByName(newest)

    def read(self) -> DataFrame:
        """The current rows, as of this call."""
        return self._at(current_state(self.spark, self.path))

    def find(self, *keys: str) -> DataFrame:
        """The current rows of a few keys; row groups whose Bloom filter holds none of them are not read."""
        state = current_state(self.spark, self.path)
        if state is None:
            return self._at(None)
        held = self.spark.read.schema(self.schema).parquet(*state.folders)
        return latest_per_key(held.filter(F.col(self.key).isin(*keys)), [self.key], self.version)

    def newer(self, rows: DataFrame) -> DataFrame:
        """Of each key in ``rows`` the newest row, if it beats the table's; only keys and versions are compared."""
        newest = latest_per_key(rows, [self.key], self.version)
        if current_state(self.spark, self.path) is None:
            return newest
        held = self.read().select(F.col(self.key).alias("__key"), F.struct(*self.version).alias("__held"))
        return (newest.join(held, F.col(self.key).eqNullSafe(F.col("__key")), "left")
                .filter(F.col("__held").isNull() | (F.struct(*self.version) > F.col("__held"))).select(*rows.columns))

    def adopt(self, folder: str) -> int:
        """Make the rows in ``folder``, a result of ``newer`` written by the caller, part of the table; returns how many."""
        state, count = current_state(self.spark, self.path), self._folder(folder).count()
        if not count and state is not None:
            return 0
        folders, sizes = [*(state.folders if state else ()), folder], [*(state.note["rows"] if state else ()), count]
        if 4 * sum(sizes[1:]) >= sizes[0] and len(sizes) > 1 or len(sizes) > self.MOST_CHANGES:
            whole = new_folder(self.path)
            write_table(self._at(State(0, tuple(folders))), whole, looked_up=self.key)
            folders, sizes = [whole], [self._folder(whole).count()]
        set_state(self.spark, self.path, folders, {"rows": sizes})
        return count

    def merge(self, rows: DataFrame) -> int:
        """Load ``rows``: new keys are added, changed ones replaced, all others left alone; returns how many rows were written."""
        folder = new_folder(self.path)
        write_table(self.newer(rows), folder, looked_up=self.key)
        return self.adopt(folder)
