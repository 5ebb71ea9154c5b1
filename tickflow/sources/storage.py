"""Write-once tables on shared storage.

Jobs never overwrite or delete a folder they were given. Every write goes
to a fresh attempt folder, and a write is complete once Spark's
``_SUCCESS`` marker is in it. Readers only see complete attempts, so a
crashed or retried write never shows up half-done, and a retried batch
that finds a complete attempt skips its write.

* :class:`VersionedTable` keeps whole-table versions; the newest complete
  version is the table. A rerun publishes a new version, never a copy.
* :class:`KeyedIndex` is an upsert sink: each batch writes the newest
  version of the keys it touched; the current view holds, per key, the
  version from the latest batch.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.latest import latest_by_key

SUCCESS = "_SUCCESS"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path (as Spark reports file paths)."""
    fs, hpath = _hadoop_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory()
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{SUCCESS}")


def complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Complete attempt folders directly under ``folder``."""
    return [
        f"{folder}/{name}"
        for name in list_dirs(spark, folder)
        if name.startswith("attempt=") and is_complete(spark, f"{folder}/{name}")
    ]


def write_once(df: DataFrame, folder: str, rows_per_file: int = 0) -> str:
    """Write ``df`` under ``folder`` unless a complete attempt is already there.

    Returns the complete attempt's path (the existing one on a replay). With
    ``rows_per_file``, no file holds more, so that many tasks can read what one wrote.
    """
    spark = df.sparkSession
    done = complete_attempts(spark, folder)
    if done:
        return done[0]
    target = f"{folder}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(target)
    return target


def batch_paths(spark: SparkSession, folder: str) -> list[str]:
    """The complete attempt of every batch folder under ``folder``, oldest first."""
    attempts = (complete_attempts(spark, f"{folder}/{name}") for name in list_dirs(spark, folder))
    return [done[0] for done in attempts if done]


def remove_written(spark: SparkSession, attempt: str) -> None:
    """Remove an attempt folder that :func:`write_once` made in this run, and its folder if then empty."""
    fs, hpath = _hadoop_path(spark, attempt)
    fs.delete(hpath, True)
    if not fs.listStatus(hpath.getParent()):
        fs.delete(hpath.getParent(), False)


class VersionedTable:
    """A table published as whole versions; the newest complete one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.root):
            m = re.fullmatch(r"v=(\d+)", name)
            if m and complete_attempts(self.spark, f"{self.root}/{name}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def publish(self, df: DataFrame) -> int:
        existing = [
            int(m.group(1))
            for m in (re.fullmatch(r"v=(\d+)", n) for n in list_dirs(self.spark, self.root))
            if m
        ]
        version = (max(existing) + 1) if existing else 1
        write_once(df, f"{self.root}/v={version}")
        return version

    def read(self, schema: str | None = None) -> DataFrame:
        versions = self.versions()
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"no published version under {self.root}")
            return self.spark.createDataFrame([], schema)
        path = complete_attempts(self.spark, f"{self.root}/v={versions[-1]}")[0]
        return self.spark.read.parquet(path)


class KeyedIndex:
    """Upserted keyed table made of write-once batch folders.

    Batch ``n`` lives in ``<root>/batch_id=<n>/attempt=<id>``. A batch holds
    at most one row per key (its newest version); the current view takes,
    per key, the row of the greatest batch id, in one partial aggregation.

    Snapshots bound what a read opens. After each one, the folders that an earlier
    snapshot replaced are removed if this object wrote them, so their number stays
    flat however long a stream runs.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self._complete: dict[str, str] = {}  # folder -> complete attempt; these never change
        self._written: dict[str, str] = {}  # those that this object wrote

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]

    def batch_folder(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id:012d}"

    def _attempt(self, folder: str) -> str | None:
        """The complete attempt in a batch or snapshot folder."""
        if folder not in self._complete:
            found = complete_attempts(self.spark, folder)
            if not found:
                return None
            self._complete[folder] = found[0]
        return self._complete[folder]

    def _write(self, rows: DataFrame, folder: str) -> None:
        if self._attempt(folder) is None:
            self._complete[folder] = self._written[folder] = write_once(rows, folder)

    def has_batch(self, batch_id: int) -> bool:
        return self._attempt(self.batch_folder(batch_id)) is not None

    def batch_ids(self, after: int = -1) -> list[int]:
        """Complete batches with an id above ``after``; the folders of others aren't opened."""
        named = (re.fullmatch(r"batch_id=(\d+)", n) for n in list_dirs(self.spark, self.root))
        ids = sorted(int(m.group(1)) for m in named if m and int(m.group(1)) > after)
        return [i for i in ids if self.has_batch(i)]

    def upsert(self, versions: DataFrame, batch_id: int, order: str | None = None) -> None:
        """Write a batch's versions once; with ``order``, keep the newest per key."""
        rows = versions if order is None else latest_by_key(versions, self.key, order)
        self._write(rows, self.batch_folder(batch_id))

    def snapshot_folder(self, batch_id: int) -> str:
        return f"{self.root}/snapshot_id={batch_id:012d}"

    def snapshot_ids(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.root):
            m = re.fullmatch(r"snapshot_id=(\d+)", name)
            if m and self._attempt(self.snapshot_folder(int(m.group(1)))):
                out.append(int(m.group(1)))
        return sorted(out)

    def compact(self, upto: int, keep=None) -> None:
        """Write the current view over batches <= ``upto`` as one snapshot.

        Later reads start from the newest snapshot instead of scanning every
        batch folder. ``keep`` (a boolean column) leaves out rows that can no
        longer change or be read. The last two snapshots stay, with the batches
        after the older one, for a batch that is run again.
        """
        view = self.current(before=upto + 1)
        if keep is not None:
            view = view.filter(keep)
        self._write(view, self.snapshot_folder(upto))
        older = self.snapshot_ids()[:-1]
        if older:
            # Folder names sort by id.
            kept = (self.batch_folder(older[-1]), self.snapshot_folder(older[-1]))
            past = [f for f in self._written if f.startswith(f"{self.root}/batch_id=") and f <= kept[0]]
            past += [f for f in self._written if f.startswith(f"{self.root}/snapshot_id=") and f < kept[1]]
            for folder in past:
                remove_written(self.spark, self._written.pop(folder))
                del self._complete[folder]

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows one batch wrote."""
        path = self._attempt(self.batch_folder(batch_id))
        return self.spark.read.schema(self.schema).parquet(path)

    def _batches(self, before: int | None) -> DataFrame | None:
        snapshots = [s for s in self.snapshot_ids() if before is None or s < before]
        base = snapshots[-1] if snapshots else None
        paths = [
            self._attempt(self.batch_folder(b))
            for b in self.batch_ids(-1 if base is None else base)
            if before is None or b < before
        ]
        if base is not None:
            paths.insert(0, self._attempt(self.snapshot_folder(base)))
        if not paths:
            return None
        # One scan over the folders; the batch (or snapshot) id comes from each file's path.
        batch = F.regexp_extract(
            F.col("_metadata.file_path"), r"(?:batch_id|snapshot_id)=(\d+)", 1
        ).cast("bigint")
        return self.spark.read.schema(self.schema).parquet(*paths).withColumn("_batch", batch)

    def versions(self, before: int | None = None) -> DataFrame:
        """All stored versions of every key, of batches < ``before`` if given; snapshots stand in for older ones."""
        rows = self._batches(before)
        return self.spark.createDataFrame([], self.schema) if rows is None else rows.drop("_batch")

    def current(self, before: int | None = None, of: DataFrame | None = None) -> DataFrame:
        """Newest version per key over batches (only those < ``before`` if given).

        With ``of``, only of the keys it holds, before anything is shuffled.
        """
        rows = self._batches(before)
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        if of is not None:
            rows = rows.join(of.select(*self.key), self.key, "left_semi")
        value_cols = [c for c in rows.columns if c not in self.key and c != "_batch"]
        newest = rows.groupBy(*self.key).agg(
            F.max_by(F.struct(*value_cols), F.col("_batch")).alias("_v")
        )
        return newest.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
