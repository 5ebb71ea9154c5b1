"""The operators applied to the tables of a data folder.

Every job is a function of (spark, data_dir) that reads its whole table and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.ball_tree import top_k_inner_product
from tickflow.llm.bpe import tokenize
from tickflow.llm.centroid_clusters import cluster_vectors
from tickflow.llm.language_mix import identify_languages, learn_languages
from tickflow.llm.length_buckets import pack_by_length
from tickflow.llm.metric_join import near_vectors
from tickflow.llm.page_template import extract_main_text
from tickflow.llm.pii_spans import PATTERN_KINDS, find_personal_data, learn_spans
from tickflow.llm.sentence_spans import drop_repeated_sentences
from tickflow.llm.shingle_join import link_near_duplicates
from tickflow.llm.suffix_dedup import drop_repeated_strings
from tickflow.llm.toxicity import learn_toxicity, score_toxicity
from tickflow.llm.whitening import whiten
from tickflow.sources.tables import read_table


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the padded batches of 16 length buckets."""
    return pack_by_length(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner-product matches of every twentieth vector."""
    return top_k_inner_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the sentence runs that stood earlier in the corpus."""
    return drop_repeated_sentences(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with equal label and a cosine of 0.93 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def held_out(id_col: str) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.filter(~held_out("doc_id")))
    return identify_languages(docs, model).withColumn("held_out", held_out("doc_id"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of every document's tokens, and the digest of the text they decode to.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokenize(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the plain forms, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, learn_spans(docs))
    return found.select(
        "doc_id",
        *[
            F.regexp_count("base", F.lit(f"(^|,){kind}:")).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"),
        "spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page and its length in characters."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their word shingles."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that stood earlier in the corpus."""
    return drop_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding among 40, after five rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the first four principal components."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels").filter(~unseen))
    return score_toxicity(docs, model).select(
        "doc_id", unseen.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
