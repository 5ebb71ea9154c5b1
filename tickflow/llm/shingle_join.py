"""Exact Jaccard join of documents on word shingles, with prefix filters.

Sort the shingles of all documents in one global order. Two sets with a Jaccard
similarity of at least t then share a shingle among the first n - ceil(t n) + 1
of each, and the number they share there bounds the number they share in all.
This holds for every global order, so a pair is a candidate only if it passes
under several orders, and only candidates are compared in full.

The first order puts frequent shingles last, which keeps lines that many
documents share out of the prefixes. It finds the pairs; the other orders, by
different hashes, are applied to these pairs before they are compared.

Documents need not be compared once a chain of links joins them. So each
shingle's documents are first compared with a few leaders among them, which joins
large groups of copies at a cost in proportion to their size. Then every pair
that is still in different groups is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import components
from tickflow.llm.shingles import mixed, shingle_sets
from tickflow.llm.slices import batches_of, slices
from tickflow.operators.joins import lookup_join
from tickflow.session import stage

# Similarity of 3/4, in whole numbers so that ties are exact.
OVER, UNDER = 3, 4

# Shingles that are put last: the most frequent ones, found in at least so many documents.
FREQUENT_SHINGLES = 1_000_000
FREQUENT_DOCS = 16

OTHER_ORDERS = 2

# Pairs of texts compared at once.
PAIR_ROWS = 100

# Leaders of each shingle's documents, compared before all pairs across groups are. The first is the one that
# meets most others over all its shingles: of a text and its changed copies, the one with the fewest changes,
# which is similar to nearly all of them. The others are chosen by hash.
LEADERS = 3

# Up to so many documents of a shingle, each pair is passed on to be counted; beyond, the join counts itself.
SHORT_LIST = 24


def least_shared(n: int) -> int:
    """Shingles that a set of ``n`` shares with any set similar to it, at least."""
    return -(-OVER * n // UNDER)


def prefix_shingles(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The prefix of a set in the order that puts frequent shingles last."""
    at = np.minimum(np.searchsorted(frequent, shingles), max(0, len(frequent) - 1))
    known = frequent[at] == shingles if len(frequent) else np.zeros(len(shingles), dtype=bool)
    ordered = np.concatenate([shingles[~known], shingles[known]])
    return ordered[: len(shingles) - least_shared(len(shingles)) + 1]


def needed(n: Column, m: Column) -> Column:
    """Prefix shingles that two similar sets of sizes ``n`` and ``m`` share, at least."""
    shared = F.ceil(OVER * (n + m) / F.lit(OVER + UNDER))
    rest = F.ceil(OVER * F.greatest(n, m) / F.lit(UNDER)) - 1
    return F.greatest(F.lit(1), shared - rest)


def passes_orders(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets share enough prefix shingles under each of the other orders."""
    shared = -(-OVER * (len(a) + len(b)) // (OVER + UNDER))
    rest = max(least_shared(len(a)), least_shared(len(b))) - 1
    for order in range(1, OTHER_ORDERS + 1):
        seed = np.uint64(order * 0x9E3779B97F4A7C15 % 2**64)
        prefixes = []
        for s in (a, b):
            size = len(s) - least_shared(len(s)) + 1
            prefixes.append(np.partition(mixed(s.view(np.uint64) ^ seed), size - 1)[:size])
        if len(np.intersect1d(*prefixes, assume_unique=True)) < max(1, shared - rest):
            return False
    return True


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two ascending sets have a Jaccard similarity of at least 3/4."""
    if UNDER * min(len(a), len(b)) < OVER * max(len(a), len(b)) or not passes_orders(a, b):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return UNDER * shared >= OVER * (len(a) + len(b) - shared)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set."""
    for batch in batches:
        for part in slices(batch, "_text"):
            sets = shingle_sets(part["_text"].to_pylist())
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part["_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary())],
                ["_id", "_n", "_digest"],
            )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of a task hold, with their number."""
    for batch in batches:
        found = [np.concatenate(shingle_sets(part["_text"].to_pylist())) for part in slices(batch, "_text")]
        found = np.concatenate(found) if found else np.empty(0, np.int64)
        found.sort()
        # All but the first of each shingle, and so every shingle that occurs twice.
        again = found[1:][found[1:] == found[:-1]]
        shingle, count = np.unique(again, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(shingle), pa.array(count + 1)], ["_shingle", "_docs"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts are similar."""
    for batch in batches:
        for part in slices(batch, "_text_a", "_text_b"):
            left, right = part["_text_a"].to_pylist(), part["_text_b"].to_pylist()
            texts = list(dict.fromkeys(left + right))
            of = dict(zip(texts, shingle_sets(texts)))
            linked = pa.array([similar(of[a], of[b]) for a, b in zip(left, right)], pa.bool_())
            yield part.select(["a", "b"]).filter(linked)


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least 3/4.

    Returns one row per input row: the id, ``n_shingles`` (size of the set) and
    ``component_id`` (smallest id reachable by links, itself included). Null and empty
    texts have no shingles and link with nothing. Rows that repeat an id count
    as one document, by the first of their texts; rows without an id link with nothing.
    Other columns are ignored. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text"))
    sets = stage(rows.mapInArrow(_summaries, "_id bigint, _n bigint, _digest binary"), "shingle-sets")
    linkable = sets.filter("_id IS NOT NULL AND _n > 0")
    # Documents with equal sets are compared once, by the smallest id.
    first = stage(linkable.groupBy("_digest").agg(F.min("_id").alias("_rep"), F.count("*").alias("_c")), "equal-sets")
    copies = stage(
        linkable.join(first.filter("_c > 1"), "_digest").filter("_id <> _rep").select("_id", "_rep").distinct(),
        "equal-documents",
    )
    distinct = lookup_join(
        rows.filter("_id IS NOT NULL AND _text IS NOT NULL"), copies.select("_id").distinct(), ["_id"], "left_anti"
    )

    frequent = np.sort(
        distinct.select("_text").mapInArrow(_repeated, "_shingle bigint, _docs bigint")
        .groupBy("_shingle").agg(F.sum("_docs").alias("_docs")).filter(F.col("_docs") >= FREQUENT_DOCS)
        .orderBy(F.desc("_docs"), "_shingle").limit(FREQUENT_SHINGLES).select("_shingle").toArrow()["_shingle"].to_numpy()
    )
    last = docs.sparkSession.sparkContext.broadcast(frequent)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                found = shingle_sets(part["_text"].to_pylist())
                kept = [prefix_shingles(s, last.value) if len(s) else s for s in found]
                sizes = [len(k) for k in kept]
                row = np.repeat(np.arange(len(kept)), sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(kept)),
                        part["_id"].take(pa.array(row)),
                        pa.array(np.repeat([len(s) for s in found], sizes).astype(np.int32)),
                    ],
                    ["_shingle", "_id", "_n"],
                )

    # Most shingles stand in one document only. They are dropped by their counts alone, which take little
    # room in a shuffle. Counts and leaders are written before they are joined back, so that a shingle of
    # very many documents can be split.
    listed = stage(distinct.mapInArrow(prefixes, "_shingle bigint, _id bigint, _n int"), "prefix-shingles")
    repeated = stage(
        listed.groupBy("_shingle").agg(F.count("*").alias("_docs")).filter("_docs > 1"), "repeated-shingles"
    )
    # These grow with the documents, so they are never broadcast: a small corpus takes the plan of a large one.
    shared = stage(listed.join(repeated.hint("merge"), "_shingle"), "shared-shingles")
    met = stage(shared.groupBy("_id").agg(F.sum("_docs").alias("_met")), "documents-met")
    ranks = [F.struct(-F.col("_met"), "_id"), *[F.struct(F.xxhash64("_id", F.lit(i)), "_id") for i in range(1, LEADERS)]]
    leaders = stage(
        shared.join(met, "_id").groupBy("_shingle")
        .agg(F.array_distinct(F.array(*[F.min_by(F.struct("_id", "_n"), rank) for rank in ranks])).alias("_leaders")),
        "leaders",
    )

    def enough(pairs: DataFrame) -> DataFrame:
        """Pairs with enough common prefix shingles; one row for each of these comes in."""
        counted = pairs.groupBy("a", "b").agg(F.count("*").alias("c"), F.first("n").alias("n"), F.first("m").alias("m"))
        return counted.filter(F.col("c") >= needed(F.col("n"), F.col("m"))).select("a", "b")

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = stage(pairs, "candidate-pairs")
        ids = stage(pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct(), "candidate-documents")
        texts = stage(lookup_join(distinct, ids, ["_id"]).groupBy("_id").agg(F.min("_text").alias("_text")), "texts")
        left = texts.select(F.col("_id").alias("a"), F.col("_text").alias("_text_a"))
        right = texts.select(F.col("_id").alias("b"), F.col("_text").alias("_text_b"))
        # Every pair carries two whole texts, so few of them go to Python at once.
        with batches_of(docs.sparkSession, PAIR_ROWS):
            return stage(
                pairs.join(right, "b").join(left, "a").mapInArrow(_compared, "a bigint, b bigint"), "similar-pairs"
            )

    different = "a < b AND _group_a <> _group_b"
    alike = UNDER * F.least("n", "m") >= OVER * F.greatest("n", "m")

    def with_leaders(lists: DataFrame) -> DataFrame:
        """Each document of a shingle with each of the shingle's leaders, the smaller id first."""
        met = lists.withColumn("_leader", F.explode("_leaders"))
        low, high = F.struct("_id", "_n"), F.struct("_leader._id", "_leader._n")
        pair = met.select(F.least(low, high).alias("x"), F.greatest(low, high).alias("y"))
        return pair.select(
            F.col("x._id").alias("a"), F.col("y._id").alias("b"), F.col("x._n").alias("n"), F.col("y._n").alias("m")
        )

    def across_groups(lists: DataFrame, links: DataFrame) -> DataFrame:
        """The shingles whose documents are still in several groups."""
        groups = components(links).select(F.col("node").alias("_id"), F.col("component").alias("_linked"))
        grouped = stage(
            lists.join(groups, "_id", "left")
            .select("_shingle", "_id", "_n", F.coalesce("_linked", "_id").alias("_group"), "_docs"),
            "grouped-shingles",
        )
        several = stage(
            grouped.groupBy("_shingle").agg(F.min("_group").alias("_least"), F.max("_group").alias("_most"))
            .filter("_least < _most").select("_shingle"),
            "shingles-of-several-groups",
        )
        return stage(grouped.join(several, "_shingle", "left_semi"), "shingles-across-groups")

    def pairs_across(lists: DataFrame) -> DataFrame:
        """All pairs in different groups that share enough prefix shingles.

        A pair with a long list in common comes from the first of these alone, once its
        shingles have been counted from both prefixes; other pairs are counted over
        the lists that they share.
        """
        listed = lists.withColumn("_long", F.col("_docs") > SHORT_LIST).drop("_docs")
        prefix = listed.groupBy("_id").agg(
            F.collect_list("_shingle").alias("_all"), F.collect_list(F.when(F.col("_long"), F.col("_shingle"))).alias("_in")
        )
        long = stage(listed.filter("_long").drop("_long").join(prefix, "_id").select("_shingle", "_id", "_n", "_group", "_all", "_in"), "long-lists")
        first = F.array_min(F.array_intersect("_in_a", "_in_b")) == F.col("_shingle")
        count = F.size(F.array_intersect("_all_a", "_all_b")) >= needed(F.col("n"), F.col("m"))
        a = long.toDF("_shingle", "a", "n", "_group_a", "_all_a", "_in_a")
        b = long.toDF("_shingle", "b", "m", "_group_b", "_all_b", "_in_b")
        from_long = a.join(b, "_shingle").filter(different).filter(alike).filter(first).filter(count).select("a", "b")
        short = listed.filter("NOT _long").select("_shingle", "_id", "_n", "_group")
        a, b = short.toDF("_shingle", "a", "n", "_group_a"), short.toDF("_shingle", "b", "m", "_group_b")
        return from_long.union(enough(a.join(b, "_shingle").filter(different).filter(alike))).distinct()

    links = compared(enough(with_leaders(shared.join(leaders, "_shingle")).filter("a < b").filter(alike)))
    links = links.union(compared(pairs_across(across_groups(shared, links))))
    joined = components(links.union(copies.select("_rep", "_id")))
    return (
        sets.join(joined.withColumnRenamed("node", "_id"), "_id", "left")
        .select(F.col("_id").alias(id_col), F.col("_n").alias("n_shingles"), F.coalesce("component", "_id").alias("component_id"))
    )
