"""Keyed JSON documents for the two results, and their decoding.

Monthly documents are keyed ``yyyy-MM;stock;name``; anomaly documents
``stock;name;start;end`` with the symbol only in the key. Keys are never
split again (names may hold ';'): decoding carries the key along and reads
typed fields from the JSON value with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.expressions import document_key
from tickflow.sources.topics import ANOMALY_TOPIC, MONTHLY_TOPIC

MONTHLY_VALUE_FIELDS = [
    "close_avg", "low", "high", "volume_sum", "year", "month", "stock", "stock_name",
]
MONTHLY_VALUE_SCHEMA = (
    "close_avg DOUBLE, low DOUBLE, high DOUBLE, volume_sum DOUBLE, "
    "year STRING, month STRING, stock STRING, stock_name STRING"
)
ANOMALY_VALUE_FIELDS = ["start_date", "end_date", "low", "high", "high_low_diff", "stock_name"]
ANOMALY_VALUE_SCHEMA = (
    "start_date STRING, end_date STRING, low DOUBLE, high DOUBLE, high_low_diff DOUBLE, "
    "stock_name STRING"
)
JSON_OPTIONS = {"ignoreNullFields": "false"}


def monthly_doc_key():
    return document_key(
        F.concat(F.col("year"), F.lit("-"), F.col("month")), F.col("stock"), F.col("stock_name")
    )


def anomaly_doc_key():
    return document_key(
        F.col("stock"), F.col("stock_name"),
        F.col("start_date").cast("string"), F.col("end_date").cast("string"),
    )


def monthly_documents(monthly: DataFrame) -> DataFrame:
    """(doc_key, value) per monthly row; value fields in publication order."""
    value = F.to_json(F.struct(*[F.col(c) for c in MONTHLY_VALUE_FIELDS]), JSON_OPTIONS)
    return monthly.select(monthly_doc_key().alias("doc_key"), value.alias("value"))


def anomaly_documents(anomalies: DataFrame) -> DataFrame:
    """(doc_key, value) per anomaly; dates as yyyy-MM-dd text, symbol only in the key."""
    value = F.to_json(
        F.struct(
            F.col("start_date").cast("string").alias("start_date"),
            F.col("end_date").cast("string").alias("end_date"),
            "low", "high", "high_low_diff", "stock_name",
        ),
        JSON_OPTIONS,
    )
    return anomalies.select(anomaly_doc_key().alias("doc_key"), value.alias("value"))


def decode_monthly_documents(docs: DataFrame) -> DataFrame:
    parsed = docs.select("doc_key", F.from_json("value", MONTHLY_VALUE_SCHEMA).alias("_d"))
    return parsed.select(
        "doc_key",
        *[F.col(f"_d.{c}").alias(c) for c in ["year", "month", "stock", "stock_name"]],
        *[F.col(f"_d.{c}").alias(c) for c in ["close_avg", "low", "high", "volume_sum"]],
    )


def decode_anomaly_documents(docs: DataFrame) -> DataFrame:
    parsed = docs.select("doc_key", F.from_json("value", ANOMALY_VALUE_SCHEMA).alias("_d"))
    return parsed.select(
        "doc_key",
        *[F.col(f"_d.{c}").alias(c) for c in ["start_date", "end_date", "stock_name"]],
        *[F.col(f"_d.{c}").alias(c) for c in ["low", "high", "high_low_diff"]],
    )


def result_records(monthly_docs: DataFrame, anomaly_docs: DataFrame) -> DataFrame:
    """Both document sets as (topic, key, value) records for their output topics."""
    monthly = monthly_docs.select(
        F.lit(MONTHLY_TOPIC).alias("topic"), F.col("doc_key").alias("key"), "value"
    )
    anomalies = anomaly_docs.select(
        F.lit(ANOMALY_TOPIC).alias("topic"), F.col("doc_key").alias("key"), "value"
    )
    return monthly.unionByName(anomalies)
