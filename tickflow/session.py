"""Session settings and shared working folders.

Jobs that keep state between runs (streams, incremental merges, upserted
indexes) need a folder every executor can reach. They take it from the
session's ``spark.checkpoint.dir`` so that a cluster's shared storage is
used; the library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and coalesces shuffle
# partitions at run time; skew-join splitting protects the hot-symbol joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the settings the jobs rely on (runtime-changeable ones only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tickflow/{purpose}-{uuid.uuid4().hex[:12]}"


# Folders that stage() made inside each open scratch_tables().
_scratch: list[list[str]] = []


def stage(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to a new shared working folder and read it back.

    Later steps start from the written files, so they neither repeat the work
    nor see other rows after an executor is lost. With ``keep``, the folder
    outlives :func:`scratch_tables`.
    """
    path = new_work_dir(df.sparkSession, purpose)
    if _scratch and not keep:
        _scratch[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stage` writes inside, when the block ends.

    What the block returns must not read them: stage it with ``keep``.
    """
    _scratch.append([])
    try:
        yield
    finally:
        for folder in _scratch.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
