"""Versioned Parquet snapshots of a keyed table, kept in buckets by key.

A row's bucket is a hash of its key.  A version writes whole buckets: all of them at first, later
only those that hold a changed key, and lists in a small table which folder holds each bucket.  The
version counts once that list is complete, so readers never see half of it, and an interrupted
attempt never stands in the way of the next one.  Files are never overwritten or moved: a version
that is being read stays as it is.

An optional ``base`` path stands in as version 0 (for example a table exported by another system).
The first changes to it write all buckets.

Paths go through the Hadoop FileSystem API, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiq.functions import norm_key
from civiq.session import shared_dir

#: Buckets of a new table.  A load rewrites whole buckets, so a large table needs more of them.
BUCKETS = 32
#: Column that tells in which version a row was last written.
WRITTEN = "_written"
_LISTING = "buckets int, columns string, folders map<int, string>, written array<int>"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders of ``root`` (none when it does not exist)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def completed_children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``root`` starting with ``prefix`` that carry a
    ``_SUCCESS`` marker."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def attempt_path(root: str, version: int) -> str:
    """A new folder for one attempt to write ``version`` below ``root``."""
    return f"{root}/v{version:08d}-{uuid.uuid4().hex[:12]}"


def committed_path(spark: SparkSession, root: str, version: int) -> str | None:
    """The folder of the first completed attempt at ``version``, if there is one."""
    done = completed_children(spark, root, f"v{version:08d}")
    return f"{root}/{done[0]}" if done else None


class SnapshotTable:
    """A keyed table kept as immutable, numbered versions in buckets.

    Keys are equal when they differ only in letter case and trailing blanks.  ``buckets`` holds for
    a new table; one that has versions keeps its number.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None, key: str = "ticket_id",
                 buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.key = key
        self.buckets = buckets

    def versions(self) -> list[int]:
        return sorted({int(n[1:9]) for n in completed_children(self.spark, self.root, "v")})

    def latest(self) -> int | None:
        """Greatest committed version; 0 for the base when nothing is written."""
        found = self.versions()
        if found:
            return max(found)
        return 0 if self.base else None

    def exists(self) -> bool:
        return self.latest() is not None

    def listing(self, version: int | None) -> Row | None:
        """What a version lists: ``folders`` by bucket, ``written`` buckets, number of buckets and
        ``columns``; None for the base and where there is no version."""
        path = committed_path(self.spark, self.root, version) if version is not None else None
        if path is None:
            if version is None or version == 0 and self.base:
                return None
            raise FileNotFoundError(f"no completed version {version} under {self.root}")
        return self.spark.read.schema(_LISTING).parquet(path).first()

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(norm_key(self.key)), F.lit(buckets)).cast("int")

    def _open(self, listed: Row, buckets: set[int] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(listed["columns"]))
        paths = [f"{folder}/_bucket={b}" for b, folder in listed["folders"].items() if buckets is None or b in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of a version."""
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no completed version under {self.root}")
        listed = self.listing(version)
        return self.spark.read.parquet(self.base) if listed is None else self._open(listed).drop(WRITTEN)

    def read_near(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """The buckets that hold the keys of ``rows``, which is read once for it."""
        listed = self.listing(self.latest() if version is None else version)
        if listed is None:
            return self.read(version)
        near = rows.select(self._bucket(listed["buckets"])).distinct().collect()
        return self._open(listed, {r[0] for r in near}).drop(WRITTEN)

    def read_changes(self, version: int) -> DataFrame:
        """The rows that a version wrote anew: those of its changed keys, or the whole table."""
        listed = self.listing(version)
        return self._open(listed, set(listed["written"])).filter(F.col(WRITTEN) == version).drop(WRITTEN)

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the whole table of ``version``; fails if that version already exists."""
        self._commit(df.withColumn(WRITTEN, F.lit(version)), version, self.buckets, {}, None)

    def write_changes(self, df: DataFrame, version: int, keys: DataFrame | None = None) -> None:
        """Write ``version`` as the latest one with all rows of some keys replaced by ``df``.

        ``keys`` (one column, named as the table's key) lists further keys, whose rows go if ``df``
        has none.  Only buckets with such a key are written; the others keep their files.
        """
        shared_dir(self.spark)
        listed = self.listing(self.latest())
        rows = df.withColumn(WRITTEN, F.lit(version)).checkpoint()
        changed = rows.select(self.key) if keys is None else rows.select(self.key).union(keys.select(self.key))
        if listed is None:
            buckets, folders, touched = self.buckets, {}, None
            before = self.spark.read.parquet(self.base) if self.base else self.spark.createDataFrame([], df.schema)
        else:
            buckets, folders = listed["buckets"], listed["folders"]
            touched = {r[0] for r in changed.select(self._bucket(buckets)).distinct().collect()}
            before = self._open(listed, touched)
        gone = changed.select(norm_key(self.key).alias("_key"))
        kept = before.withColumn("_key", norm_key(self.key)).join(gone, "_key", "left_anti").drop("_key")
        self._commit(kept.unionByName(rows, allowMissingColumns=True), version, buckets, folders, touched)

    def _commit(self, rows: DataFrame, version: int, buckets: int, folders: dict[int, str], touched: set[int] | None) -> None:
        """Write the rows of all ``touched`` buckets (None: of the whole table), then the new listing."""
        if version in self.versions():
            raise FileExistsError(f"version {version} of {self.root} is already written")
        path, columns = attempt_path(f"{self.root}/buckets", version), rows.schema.json()
        if touched is None or touched:
            # files follow buckets: a large one is cut into several files, small ones share a task
            rows.withColumn("_bucket", self._bucket(buckets)).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
        found = {int(n.removeprefix("_bucket=")) for n in subfolders(self.spark, path) if n.startswith("_bucket=")}
        written = found if touched is None else touched
        now = {b: folder for b, folder in folders.items() if b not in written} | {b: path for b in found}
        self.spark.createDataFrame([(buckets, columns, now, sorted(written))], _LISTING).coalesce(1).write.parquet(
            attempt_path(self.root, version))
