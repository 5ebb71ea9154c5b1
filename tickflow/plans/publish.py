"""Jobs that write tables, documents and topic records.

Written tables go to a folder under the session's ``spark.checkpoint.dir``
named after the job and the input folder, as write-once versions: a rerun
publishes a new version with the same content and never duplicates rows.
Topic records go to the broker when ``servers`` is given; without one they
are kept as a versioned table per topic in the same place.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import documents as do
from tickflow.operators import monitoring
from tickflow.operators import quotes as qu
from tickflow.operators import symbols as sy
from tickflow.operators.scans import Measure, running_aggregates
from tickflow.plans import batch
from tickflow.plans.batch import DAYS, PERCENT, Feeds
from tickflow.session import checkpoint_root, stage
from tickflow.sources import tables, topics
from tickflow.sources.storage import VersionedTable, qualified

QUARANTINE_COLUMNS = ["seq", "src_file", "line_no", "line", "reason"]
INGESTED_COLUMNS = [
    "seq", "src_file", "line_no", "date", "open", "high", "low", "close", "adj_close", "volume", "stock",
]


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable output folder for a job run over a given input folder."""
    tag = hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tickflow/{job}/{tag}"


def publish_table(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as the next version of the table at ``folder`` and read it back."""
    table = VersionedTable(spark, folder)
    table.publish(df)
    return table.read()


# ---------------------------------------------------------------- tables


def ingest_quotes(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write valid quotes and quarantined lines as two tables under ``out``.

    Header lines go nowhere; every other line lands in exactly one table.
    """
    spark = lines.sparkSession
    parsed = qu.parse_quotes(lines, keep=["src_file", "line_no", "line"])
    valid = parsed.filter(F.col("reason").isNull()).select(*INGESTED_COLUMNS)
    rejected = parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return (
        publish_table(spark, valid, f"{out}/quotes"),
        publish_table(spark, rejected, f"{out}/quarantine"),
    )


def ingest_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the quote feed into a quote table and a quarantine table."""
    valid, _ = ingest_quotes(Feeds(spark, data_dir).quote_lines, job_folder(spark, "ingest", data_dir))
    return valid


def load_symbol_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current symbol table (latest name per symbol) for lookups."""
    names = Feeds(spark, data_dir).names
    return publish_table(spark, names, job_folder(spark, "symbol_names", data_dir))


def live_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the live run missed or repeated; the missed lines are written, in order, to be read again."""
    lines, runs = tables.quote_lines(spark, data_dir), tables.live_batches(spark, data_dir)
    missed = monitoring.unpublished_lines(lines, runs).orderBy("seq")
    publish_table(spark, missed, job_folder(spark, "unpublished_lines", data_dir))
    return monitoring.live_run_coverage(lines, runs)


def monthly_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly summary table (current names) and return it."""
    return publish_table(
        spark, batch.monthly_summary(spark, data_dir), job_folder(spark, "monthly_summary", data_dir)
    )


def price_swing_anomalies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anomaly table (3-day windows, swing above 40 %) and return it."""
    return publish_table(
        spark, batch.price_swing_anomalies(spark, data_dir), job_folder(spark, "anomalies", data_dir)
    )


# ---------------------------------------------------------------- documents


def monthly_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed JSON documents of the monthly summary (names as of arrival)."""
    return do.monthly_documents(Feeds(spark, data_dir).monthly_as_of())


def anomaly_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed JSON documents of the live job's anomalies."""
    return do.anomaly_documents(Feeds(spark, data_dir).on_time_anomalies(DAYS, PERCENT))


def decode_monthly_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly documents decoded back into typed rows."""
    return do.decode_monthly_documents(monthly_documents(spark, data_dir))


def decode_anomaly_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly documents decoded back into typed rows."""
    return do.decode_anomaly_documents(anomaly_documents(spark, data_dir))


# ---------------------------------------------------------------- topics


def _deliver(spark: SparkSession, records: DataFrame, folder: str, servers: str | None) -> DataFrame:
    if servers:
        topics.write_topic(records.select("topic", "key", "value"), servers)
        return records
    return publish_table(spark, records, folder)


def publish_result_records(
    spark: SparkSession, data_dir: str, servers: str | None = None
) -> DataFrame:
    """Publish monthly documents to 'aggregated' and anomaly documents to 'anomaly-stocks'."""
    records = do.result_records(
        monthly_documents(spark, data_dir), anomaly_documents(spark, data_dir)
    )
    return _deliver(spark, records, job_folder(spark, "result_topics", data_dir), servers)


def publish_feed_records(
    spark: SparkSession, data_dir: str, servers: str | None = None
) -> DataFrame:
    """Load both feeds' lines into their input topics in file order, headers left out."""
    feeds = Feeds(spark, data_dir)
    records = topics.feed_records(feeds.quote_lines, topics.QUOTE_TOPIC).unionByName(
        topics.feed_records(feeds.symbol_lines, topics.SYMBOL_TOPIC)
    )
    if servers:
        topics.write_feed_records(records, servers)
    else:
        records = publish_table(spark, records, job_folder(spark, "feed_topics", data_dir))
    return records.select("topic", "position", "value")


def _ranked(files: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add each file's 1-based rank within its feed, counted over ranges of ``order``."""
    ranges = files.repartitionByRange("feed", *order).withColumn("_range", F.spark_partition_id())
    ranked = running_aggregates(
        stage(ranges, "file-ranges"), ["feed"], order, [F.col("_range")], [Measure(name, "count")]
    )
    return ranked.drop("_range")


def feed_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: its rank by path and by modification time.

    A modification-time file stream picks files up in ``stream_rank``
    order; ``out_of_order`` flags files it would take out of path order.
    """
    files = Feeds(spark, data_dir).feed_files.select("src_file", "feed", "modified_at")
    by_path = _ranked(files, ["src_file"], "path_rank")
    ranked = _ranked(by_path, ["modified_at", "src_file"], "stream_rank")
    return ranked.withColumn("out_of_order", F.col("path_rank") != F.col("stream_rank"))


def symbol_names_as_of(spark: SparkSession, data_dir: str, as_of_seq: float) -> DataFrame:
    """The symbol table as it stood at arrival position ``as_of_seq``."""
    return sy.names_as_of(Feeds(spark, data_dir).symbols, as_of_seq)
