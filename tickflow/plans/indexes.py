"""Keyed document indexes fed by the update logs.

Each micro-batch of an update log (monthly or anomaly) is upserted by
document key: within the batch the version with the greatest seq wins, and
across batches the latest batch wins. A replayed batch is written once, so
the view does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.documents import anomaly_doc_key, monthly_doc_key
from tickflow.sources.storage import KeyedIndex

MONTHLY_INDEX_SCHEMA = (
    "doc_key STRING, seq BIGINT, year STRING, month STRING, stock STRING, stock_name STRING, "
    "close_avg DOUBLE, low DOUBLE, high DOUBLE, volume_sum DOUBLE"
)
ANOMALY_INDEX_SCHEMA = (
    "doc_key STRING, seq BIGINT, stock STRING, stock_name STRING, start_date DATE, "
    "end_date DATE, low DOUBLE, high DOUBLE, high_low_diff DOUBLE"
)


def monthly_index(spark: SparkSession, root: str) -> KeyedIndex:
    return KeyedIndex(spark, root, ["doc_key"], MONTHLY_INDEX_SCHEMA)


def anomaly_index(spark: SparkSession, root: str) -> KeyedIndex:
    return KeyedIndex(spark, root, ["doc_key"], ANOMALY_INDEX_SCHEMA)


def upsert_monthly_versions(index: KeyedIndex, log_batch: DataFrame, batch_id: int) -> None:
    """Upsert one batch of monthly_update_log rows by monthly document key."""
    index.upsert(log_batch.withColumn("doc_key", monthly_doc_key()), batch_id, order="seq")


def upsert_anomaly_versions(index: KeyedIndex, log_batch: DataFrame, batch_id: int) -> None:
    """Upsert one batch of anomaly_update_log rows by anomaly document key."""
    index.upsert(log_batch.withColumn("doc_key", anomaly_doc_key()), batch_id, order="seq")


def index_view(index: KeyedIndex) -> DataFrame:
    """The current view: one row per document key, newest version."""
    return index.current().drop("seq")
