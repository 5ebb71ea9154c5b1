"""Remove text that repeats earlier text, byte for byte, with suffix arrays.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier:
in a document with a smaller id, or earlier in the same document.

1. Every window of ``LENGTH`` bytes has an anchor: the short piece inside it with
   the smallest hash. Equal windows have equal anchors, so only windows whose anchor
   occurs twice in the corpus can repeat; the rest of the text stays where it is.
2. The text around repeated anchors is dealt into shards by anchor. Pieces of text
   that are equal as a whole go in once, from their earliest place; copies that one
   task sees itself are settled before any shuffle. Each shard
   sorts its suffixes by Larsson-Sadakane refinement and finds their common
   prefixes by Kasai's method; neighbours that share ``LENGTH`` bytes are repeats.
3. An anchor with very many occurrences is spread over several shards. These pass on
   the earliest start of each of their strings, and a binary search in the merged
   list of strings finds the earliest of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tickflow.llm.shingles import mixed
from tickflow.llm.slices import slices
from tickflow.session import stage

LENGTH = 100
ANCHOR = 24

# Text sorted together, and occurrences of an anchor that one shard takes.
SHARD_BYTES = 1 << 18
SHARD_OCCURRENCES = 4096

# Places in a slice of text take the low bits of a hash.
PLACE_BITS = np.uint64(21)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, with each text's start and size."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2**64."""
    base = 0xD1342543DE82EF95
    return tuple(
        np.cumprod(np.r_[np.uint64(1), np.full(size, x, dtype=np.uint64)]) for x in (base, pow(base, -1, 2**64))
    )


def piece_hashes(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each piece of a text, from sums over the text up to its start and end."""
    power, inverse = _powers(1 << len(letters).bit_length())
    upto = np.r_[np.uint64(0), np.cumsum(letters * power[: len(letters)])]
    return mixed((upto[starts + sizes] - upto[starts]) * inverse[starts] + sizes.astype(np.uint64))


def anchored_windows(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first window, number of windows, anchor and text hash."""
    data, starts, sizes = _joined(texts)
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 5
    # Hashes of pieces of 1, 2, 4, ... bytes, and of ANCHOR bytes from two overlapping ones.
    letters = mixed(np.arange(1, 257))[data]
    piece, width = letters, 1
    while 2 * width <= ANCHOR:
        ahead = piece[width:]
        piece = piece[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + (ahead ^ (ahead >> np.uint64(29)))
        width *= 2
    rest = ANCHOR - width
    piece = mixed(piece[: len(piece) - rest] * np.uint64(0xD6E8FEB86659FD93) + piece[rest:])
    # The smallest hash of every window together with its place, by doubling.
    if len(data) > 1 << int(PLACE_BITS):
        # A single text this long has places of its own size.
        low = np.uint64(len(data).bit_length())
    else:
        low = PLACE_BITS
    least = (piece >> low << low) | np.arange(len(piece), dtype=np.uint64)
    span, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    place = (least & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)

    windows = np.maximum(0, sizes - LENGTH + 1)
    text = np.repeat(np.arange(len(texts)), windows)
    if not len(text):
        return (np.empty(0, np.int64),) * 5
    window = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    anchor = place[starts[text] + window]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    text, window, count = text[new], window[new], np.diff(np.r_[new, len(text)])
    whole = piece_hashes(letters, starts[text] + window, count + LENGTH - 1)
    return text, window, count, piece[anchor[new]].view(np.int64), whole.view(np.int64)


def later_copies(doc: np.ndarray, start: np.ndarray, anchor: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Which pieces of text also stand at an earlier place among these."""
    order = np.lexsort((start, doc, piece, anchor))
    doc, start, anchor, piece = doc[order], start[order], anchor[order], piece[order]
    head = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])])
    first = np.repeat(head, np.diff(np.r_[head, len(order)]))
    copy = np.empty(len(order), dtype=bool)
    copy[order] = (doc != doc[first]) | (start != start[first])
    return copy


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of ``data`` sorted by at least their first ``LENGTH`` bytes, their ranks, and 8-byte words.

    Larsson-Sadakane refinement: suffixes sorted by h bytes are sorted by 2h bytes
    through the ranks of the suffixes h further on. Suffixes that are already
    alone in their group keep their place.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(2 * LENGTH, dtype=np.uint8)])
    word = np.zeros(n + LENGTH, dtype=np.uint64)
    for i in range(8):
        word = (word << np.uint64(8)) | padded[i : i + n + LENGTH]
    order = np.argsort(word[:n], kind="stable")
    ranked = word[order]
    rank = np.zeros(n + 2 * LENGTH, dtype=np.int64)  # rank 0 stands for the end of the text
    heads = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    rank[order] = np.repeat(heads, np.diff(np.r_[heads, n])) + 1
    known = 8
    while known < LENGTH:
        # Places in the array whose group holds more than one suffix.
        group = rank[order]
        open_place = np.flatnonzero(np.r_[group[1:] == group[:-1], False] | np.r_[False, group[1:] == group[:-1]])
        if not len(open_place):
            break
        suffix = order[open_place]
        key = (group[open_place] << 32) | rank[suffix + known]
        by_key = np.argsort(key, kind="stable")
        order[open_place] = suffix[by_key]
        key = key[by_key]
        head = np.r_[True, key[1:] != key[:-1]]
        rank[order[open_place]] = np.repeat(open_place[head], np.diff(np.r_[np.flatnonzero(head), len(key)])) + 1
        known *= 2
    return order, rank, word


def common_prefixes(
    order: np.ndarray, rank: np.ndarray, word: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in the array, up to ``LENGTH``.

    Kasai's method: the next suffix of a text shares at most one byte less with its
    neighbour, so the comparison goes on where the last one ended. Suffixes of equal
    rank share ``LENGTH`` bytes without a look, but their order is open, so after
    them it starts anew. All pieces of text are walked at the same time, and
    compared by words of 8 bytes.
    """
    n = len(order)
    limits = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, dtype=np.int64)
    longest = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[longest], sizes[longest]
    held = np.zeros(len(starts), dtype=np.int64)
    for step in range(int(sizes.max(initial=0))):
        walking = np.searchsorted(-sizes, -step, side="left")
        here = starts[:walking] + step
        there = before[here]
        tied = (there >= 0) & (rank[here] == rank[there])
        h = np.where(tied, LENGTH, np.maximum(held[:walking] - 1, 0))
        h[there < 0] = 0
        going = np.flatnonzero((there >= 0) & (h < LENGTH))
        while len(going):
            differ = word[np.minimum(here[going] + h[going], n)] ^ word[np.minimum(there[going] + h[going], n)]
            # Equal leading bytes of the two words.
            same = (differ == 0) + (differ[:, None] < limits).sum(axis=1)
            h[going] += same
            going = going[(same == 8) & (h[going] < LENGTH)]
        held[:walking] = np.where(tied, 0, h)
        shared[here] = h
    return shared


def string_hashes(data: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """128-bit hashes of the ``LENGTH`` bytes from each start."""
    factors = mixed(np.arange(1, 2 * LENGTH + 1)).reshape(2, LENGTH) | np.uint64(1)
    out = np.empty((len(starts), 2), dtype=np.uint64)
    for i in range(0, len(starts), 4096):
        letters = data[starts[i : i + 4096, None] + np.arange(LENGTH)].astype(np.uint64) + np.uint64(1)
        for k in (0, 1):
            out[i : i + 4096, k] = mixed((letters * factors[k]).sum(axis=1, dtype=np.uint64))
    raw = out.tobytes()
    return [raw[i : i + 16] for i in range(0, len(raw), 16)]


def repeats_in_shard(
    texts: list[bytes], docs: np.ndarray, starts: np.ndarray, spread: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Windows of a shard that repeat earlier ones in it, and its earliest strings of spread anchors.

    Each text starts at byte ``starts`` of its document. Returns runs of repeats as
    text number, first window and length; and for texts of ``spread`` anchors the
    text number, window and hash of each string's earliest start here.
    """
    data, offset, sizes = _joined(texts)
    order, rank, word = suffix_array(data)
    shared = common_prefixes(order, rank, word, offset, sizes)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    window_of = np.arange(len(data)) - offset[text_of]
    whole = window_of <= (sizes - LENGTH)[text_of]

    string = np.cumsum(shared[order] < LENGTH)
    order, string = order[whole[order]], string[whole[order]]
    head = np.flatnonzero(np.r_[True, string[1:] != string[:-1]])
    # Windows in the order of the corpus; the least of each string is its earliest start.
    place = np.empty(len(data), dtype=np.int64)
    place[np.lexsort((starts[text_of] + window_of, docs[text_of]))] = np.arange(len(data))
    same_start = (docs[text_of], starts[text_of] + window_of)
    first = np.minimum.reduceat(place[order], head)
    at_place = np.empty(len(data), dtype=np.int64)
    at_place[place] = np.arange(len(data))
    earliest = np.repeat(at_place[first], np.diff(np.r_[head, len(order)]))
    later = (same_start[0][order] != same_start[0][earliest]) | (same_start[1][order] != same_start[1][earliest])

    repeated = np.zeros(len(data) + 1, dtype=bool)
    repeated[order[later]] = True
    begin = np.flatnonzero(repeated[:-1] & ~(np.r_[False, repeated[:-2]] & (window_of > 0)))
    end = np.flatnonzero(repeated[:-1] & ~(repeated[1:] & np.r_[window_of[1:] > 0, False]))
    kept = at_place[first]
    kept = kept[spread[text_of[kept]]]
    return (
        text_of[begin],
        window_of[begin],
        end - begin + 1,
        (text_of[kept], window_of[kept], string_hashes(data, kept)),
    )


def merged_repeats(hashes: list[bytes], docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the strings that several shards passed on start earlier in another one.

    Each string is looked up by binary search in the sorted list of all strings.
    """
    strings = np.array(hashes, dtype="S16") if hashes else np.empty(0, dtype="S16")
    listed = np.unique(strings)
    at = np.searchsorted(listed, strings)
    by_place = np.lexsort((starts, docs))
    first = np.full(len(listed), -1, dtype=np.int64)
    first[at[by_place[::-1]]] = by_place[::-1]
    return (docs != docs[first[at]]) | (starts != starts[first[at]])


def drop_repeated_strings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: tuple[str, ...] = (),
    as_text: bool = False,
) -> DataFrame:
    """Documents without the bytes that repeat earlier strings of 100 bytes.

    Returns one row per input row: the id, ``kept`` (the remaining bytes of the
    UTF-8 text; with ``as_text`` a string, without characters cut in two),
    ``n_bytes`` (of the whole text), ``n_removed`` and ``n_spans``
    (maximal runs of removed bytes). Strings are compared on the input, never on
    what is left of it, and never across documents. Null and empty texts have no
    bytes. Rows that repeat both id and text count as one document and keep the
    same bytes; rows without an id are returned whole and never count as earlier
    text. Rows that repeat an id with another text are told apart by a 15-bit digest
    of the text. The columns named in ``carry`` come along in a struct ``carried``; others
    are ignored. An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
        *([F.struct(*carry).alias("carried")] if carry else []),
    ).withColumn("_key", F.pmod(F.xxhash64("_text"), F.lit(1 << 15)).cast("smallint"))
    id_type = rows.schema["_id"].dataType.simpleString()

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, first = [], 0
            for part in slices(batch, "_text"):
                found.append((first, *anchored_windows([t.encode() for t in part["_text"].to_pylist()])))
                first += part.num_rows
            if not found:
                continue
            text = np.concatenate([first + text for first, text, *_ in found])
            window, count, anchor, whole = (np.concatenate(x) for x in list(zip(*found))[2:])
            doc = pc.rank(batch["_id"], tiebreaker="dense").to_numpy()[text].astype(np.int64)
            copy = later_copies(doc, window, anchor, whole)
            # Known copies need no further look, so they are dealt out by a value of their own.
            alone = mixed(np.flatnonzero(copy) ^ int(anchor[0])).view(np.int64)
            anchor[copy] = alone
            row = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(row), batch["_key"].take(row), pa.array(window.astype(np.int32)),
                 pa.array(count.astype(np.int16)), pa.array(anchor), pa.array(whole), pa.array(copy)],
                ["_id", "_key", "_start", "_windows", "_anchor", "_piece", "_known"],
            )

    occurrences, copies = Window.partitionBy("_anchor"), Window.partitionBy("_anchor", "_piece")
    place = F.struct("_id", "_start")
    repeated = stage(
        rows.filter(F.col("_id").isNotNull() & (F.octet_length("_text") >= LENGTH))
        .mapInArrow(
            anchored,
            f"_id {id_type}, _key smallint, _start int, _windows smallint, "
            "_anchor bigint, _piece bigint, _known boolean",
        )
        .withColumn("_copy", F.col("_known") | (place > F.min(place).over(copies)))
        .withColumn("_times", F.count_if(~F.col("_copy")).over(occurrences))
        .filter("_copy OR _times > 1")
        .withColumn("_anchor", F.when(~F.col("_copy"), F.col("_anchor")))
        .select("_id", "_key", "_start", "_windows", "_copy", "_anchor", "_times"),
        "repeated-anchors",
    )
    pieces, whole_copies = repeated.filter("NOT _copy"), repeated.filter("_copy")
    size = pieces.agg(F.coalesce(F.sum(F.col("_windows") + LENGTH), F.lit(0))).first()[0]
    parts = F.floor(F.col("_times") / SHARD_OCCURRENCES) + 1
    part = F.pmod(F.xxhash64("_id"), parts)
    places = (
        pieces.withColumn("_shard", F.pmod(F.xxhash64("_anchor", part), F.lit(size // SHARD_BYTES + 1)))
        .groupBy("_id", "_key")
        .agg(F.collect_list(F.struct("_start", "_windows", "_shard", (parts > 1).alias("_spread"))).alias("_places"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text around each repeated anchor."""
        for batch in batches:
            for i, found in enumerate(batch["_places"]):
                if not found.is_valid:
                    continue
                text, found = batch["_text"][i].as_py().encode(), found.values
                start, count = found.field("_start").to_numpy(), found.field("_windows").to_numpy()
                texts = [text[a : a + n + LENGTH - 1] for a, n in zip(start.tolist(), count.tolist())]
                row = pa.array(np.full(len(texts), i))
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"].take(row), batch["_key"].take(row), found.field("_start"), found.field("_shard"),
                     found.field("_spread"), pa.array(texts, pa.binary())],
                    ["_id", "_key", "_start", "_shard", "_spread", "_piece"],
                )

    def sorted_shard(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        ids, starts = shard["_id"].to_numpy(), shard["_start"].to_numpy().astype(np.int64)
        text, window, count, passed = repeats_in_shard(
            shard["_piece"].to_pylist(), ids, starts, shard["_spread"].to_numpy()
        )
        row = np.concatenate([text, passed[0]])
        return pa.table(
            {
                "_id": shard["_id"].take(pa.array(row)),
                "_key": shard["_key"].take(pa.array(row)),
                "_start": pa.array((starts[row] + np.concatenate([window, passed[1]])).astype(np.int32)),
                "_windows": pa.array(np.concatenate([count, np.ones(len(passed[0]), np.int64)]).astype(np.int32)),
                "_string": pa.array([None] * len(text) + passed[2], pa.binary()),
            }
        )

    def merged(strings: pa.Table) -> pa.Table:
        strings = strings.combine_chunks()
        found = strings["_string"].is_valid().to_numpy()
        keep = ~found
        passed = strings.filter(pa.array(found))
        keep[found] = merged_repeats(
            passed["_string"].to_pylist(), passed["_id"].to_numpy(), passed["_start"].to_numpy()
        )
        return strings.filter(pa.array(keep)).select(["_id", "_key", "_start", "_windows"])

    run = f"_id {id_type}, _key smallint, _start int, _windows int"
    merge_tasks = size // (8 * SHARD_BYTES) + 1
    removed = (
        rows.join(places, ["_id", "_key"], "left")  # the same as below, so that the texts are shuffled once
        .mapInArrow(
            cut, f"_id {id_type}, _key smallint, _start int, _shard bigint, _spread boolean, _piece binary"
        )
        .groupBy("_shard")
        .applyInArrow(sorted_shard, f"{run}, _string binary")
        .groupBy(F.pmod(F.xxhash64(F.coalesce(F.xxhash64("_string"), F.xxhash64("_id"))), F.lit(merge_tasks)))
        .applyInArrow(merged, run)
        .union(whole_copies.select("_id", "_key", "_start", F.col("_windows").cast("int")))
        .groupBy("_id", "_key")
        .agg(F.collect_list(F.struct("_start", "_windows")).alias("_runs"))
    )

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, gone, spans = [], [], [], []
            for i, text in enumerate(batch["_text"]):
                text, found = text.as_py().encode(), batch["_runs"][i].values
                rest, removed_runs = text, 0
                if found is not None:
                    start = np.minimum(found.field("_start").to_numpy(), len(text))
                    stop = np.minimum(start + found.field("_windows").to_numpy() + LENGTH - 1, len(text))
                    edge = np.bincount(start, minlength=len(text) + 1) - np.bincount(stop, minlength=len(text) + 1)
                    covered = np.cumsum(edge)[:-1] > 0
                    rest = np.frombuffer(text, dtype=np.uint8)[~covered].tobytes()
                    removed_runs = int((covered & ~np.r_[False, covered[:-1]]).sum())
                kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
                total.append(len(text))
                gone.append(len(text) - len(rest))
                spans.append(removed_runs)
            numbers = [pa.array(x, pa.int64()) for x in (total, gone, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], pa.array(kept, pa.string() if as_text else pa.binary()), *numbers,
                 *[batch[c] for c in brought]],
                [id_col, "kept", "n_bytes", "n_removed", "n_spans", *brought],
            )

    brought = ["carried"] if carry else []
    schema = StructType([StructField(id_col, rows.schema["_id"].dataType)])
    schema.add("kept", StringType() if as_text else BinaryType())
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema.add(name, LongType())
    for name in brought:
        schema.add(name, rows.schema[name].dataType)
    return rows.join(removed, ["_id", "_key"], "left").mapInArrow(without, schema)
