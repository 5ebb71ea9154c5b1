"""Remove passages that repeat earlier text, sentence by sentence.

A sentence goes if some run of consecutive sentences that holds it also starts
earlier: in a document with a smaller id, or earlier in the same document. To
find these sentences, the shortest runs from and up to each sentence are hashed
and counted over the corpus; longer runs consist of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import stage

# The gap behind a sentence: white space after . ! or ?, or a line break.
GAP = re.compile(r"(?<=[.!?])\s+|\n\s*")


def sentences(text: str) -> list[str]:
    """The sentences of a text with the gaps behind them; joined, they are the text."""
    cuts = [0, *(m.end() for m in GAP.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def runs(parts: list[str], min_sentences: int, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, length and hash of the shortest long-enough runs that start or end at each sentence.

    Which runs these are depends on their own sentences alone, so copies of a passage
    have the same runs wherever they stand. Together they cover every sentence that any
    long-enough run inside the passage covers. White space and letter case don't count.
    """
    words = [s.lower().split() for s in parts]
    held = [0, *accumulate(map(len, words))]
    # White space in front of the first sentence belongs to no run.
    first = 1 if words and not words[0] else 0
    last = first - 1  # latest start of a long-enough run up to ``end``
    for end in range(first + 1, len(parts) + 1):
        before = last
        while end - last - 1 >= min_sentences and held[end] - held[last + 1] >= min_words:
            last += 1
        for start in range(max(first, min(before + 1, last)), last + 1):
            joined = " ".join(w for s in words[start:end] for w in s)
            yield start, end - start, hashlib.blake2b(joined.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def drop_repeated_sentences(
    docs: DataFrame,
    min_sentences: int = 2,
    min_words: int = 15,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents without the sentences that repeat earlier runs of sentences.

    A run has at least ``min_sentences`` sentences and ``min_words`` words.
    Returns one row per input row: the id, the kept ``text``, ``n_sentences``
    and ``n_removed``. Null and empty texts give an empty text with no
    sentences. Rows that repeat both id and text count as one document and keep
    the same sentences; rows without an id are returned whole and never count
    as an earlier occurrence. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
    ).withColumn("_key", F.xxhash64("_text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, starts, lengths, hashes = [], [], [], []
            for i, text in enumerate(batch["_text"].to_pylist()):
                for start, length, digest in runs(sentences(text), min_sentences, min_words):
                    row.append(i)
                    starts.append(start)
                    lengths.append(length)
                    hashes.append(digest)
            row = pa.array(row, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["_id"].take(row),
                    batch["_key"].take(row),
                    pa.array(starts, pa.int32()),
                    pa.array(lengths, pa.int32()),
                    pa.array(hashes, pa.binary()),
                ],
                ["_id", "_key", "_start", "_length", "_hash"],
            )

    id_type = rows.schema["_id"].dataType.simpleString()
    spans = stage(
        rows.filter("_id IS NOT NULL").mapInArrow(
            hashed, f"_id {id_type}, _key bigint, _start int, _length int, _hash binary"
        ),
        "sentence-runs",
    )
    # Written first, so that the join has both sides to itself and can split a very common run.
    first = stage(
        spans.groupBy("_hash")
        .agg(F.min(F.struct("_id", "_start")).alias("_first"), F.count("*").alias("_n"))
        .filter("_n > 1")
        .select("_hash", "_first"),
        "repeated-runs",
    )
    removed = (
        spans.join(first, "_hash")
        .filter(F.struct("_id", "_start") > F.col("_first"))
        .groupBy("_id", "_key")
        .agg(F.collect_set(F.struct("_start", "_length")).alias("_runs"))
    )

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, gone = [], [], []
            for text, repeated in zip(batch["_text"].to_pylist(), batch["_runs"].to_pylist()):
                parts = sentences(text)
                drop = {i for run in repeated or () for i in range(run["_start"], run["_start"] + run["_length"])}
                texts.append("".join(s for i, s in enumerate(parts) if i not in drop))
                totals.append(len(parts))
                gone.append(len(drop))
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], pa.array(texts, pa.string()), pa.array(totals, pa.int32()), pa.array(gone, pa.int32())],
                [id_col, "text", "n_sentences", "n_removed"],
            )

    return rows.join(removed, ["_id", "_key"], "left").mapInArrow(
        without, f"`{id_col}` {id_type}, text string, n_sentences int, n_removed int"
    )
