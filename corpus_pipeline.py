"""Clean a document corpus for training and pack it into batches.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.jobs import held_out
from tickflow.llm.language_mix import UNKNOWN, identify_languages, learn_languages
from tickflow.llm.length_buckets import pack_by_length
from tickflow.llm.pii_spans import learn_spans, mask_personal_data
from tickflow.llm.shingle_join import link_near_duplicates
from tickflow.llm.slices import BATCH_ROWS
from tickflow.llm.suffix_dedup import drop_repeated_strings
from tickflow.operators.joins import lookup_join
from tickflow.session import scratch_tables, stage
from tickflow.sources.tables import read_table

Step = Callable[[SparkSession, DataFrame, str], DataFrame]

# Texts that go to a Python worker at once. An executor holds the workers beside a
# heap that earlier stages have filled.
TEXTS_AT_ONCE = 1_000


def _few_texts_at_once(step: Step) -> Step:
    """A stage that sets the session to small batches, also for the rows it returns.

    Spark removes the shuffle files of earlier stages once the driver holds none of
    their plans, so these are collected first.
    """

    @wraps(step)
    def bounded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        spark.conf.set(BATCH_ROWS, str(TEXTS_AT_ONCE))
        return step(spark, docs, data_dir)

    return bounded


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each id and text, as an id may stand for several texts."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Keyed ``docs`` without those whose keys are in ``gone``, and without the keys."""
    gone = stage(gone.select("_key").distinct(), "rejected-documents", keep=True)
    return lookup_join(docs, gone, ["_key"], "left_anti").drop("_key")


def _once(docs: DataFrame) -> DataFrame:
    """One of the keyed rows that repeat both id and text."""
    repeated = stage(docs.groupBy("_key").count().filter("count > 1").select("_key"), "repeated-documents")
    if repeated.isEmpty():
        return docs
    others = lookup_join(docs, repeated, ["_key"], "left_anti")
    return others.unionByName(lookup_join(docs, repeated, ["_key"], "left_semi").dropDuplicates(["_key"]))


@_few_texts_at_once
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be found: those without a text or a letter.

    Of rows that repeat both id and text, one is kept.
    """
    keyed = _once(_keyed(docs))
    languages = identify_languages(keyed, learn_languages(docs.filter(~held_out("doc_id"))), id_col="_key")
    return _without(keyed, languages.filter(F.col("lang_pred") == UNKNOWN))


@_few_texts_at_once
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    keyed = _keyed(docs)
    with scratch_tables(spark):
        groups = link_near_duplicates(keyed, id_col="_key").select("_key", "component_id")
        members = stage(groups.join(keyed.select("_key", "doc_id"), "_key"), "group-members")
        least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"]
        first = stage(
            members.groupBy("component_id").agg(least.alias("_first"), F.count("*").alias("_n")).filter("_n > 1"),
            "first-of-groups",
        )
        return _without(keyed, lookup_join(members, first, ["component_id"]).filter("_key <> _first"))


@_few_texts_at_once
def no_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that stood earlier in the corpus; characters cut in two go as well."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = drop_repeated_strings(docs, carry=tuple(rest), as_text=True)
    return _documents(kept.select("doc_id", F.col("kept").alias("text"), *[F.col(f"carried.`{c}`") for c in rest]), docs)


@_few_texts_at_once
def no_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _documents(mask_personal_data(docs, learn_spans(docs)), docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's place in padded batches of similar length."""
    return pack_by_length(docs)


def _documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Changed texts with their new length, in the columns of ``docs``."""
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", length).select(*[F.col(f"`{c}`") for c in docs.columns])


STAGES = [
    ("languages", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_strings", no_repeated_strings),
    ("personal_data", no_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace("_", "-"))
    return docs
