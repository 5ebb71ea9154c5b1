"""Toxicity of texts by a factorization machine over hashed terms.

A linear model adds up what each term says alone. The factorization machine also
learns a weight for every pair of terms, as the product of two short vectors, so
that a word can count more, or less, beside another one: an insult beside the
mention of a group, or inside a quotation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.slices import slices
from tickflow.operators.joins import lookup_join
from tickflow.session import stage

# Terms are counted in this many hashed places.
PLACES = 1 << 20
# Besides whole words, their beginnings of so many bytes are terms, which other endings share.
BEGINNINGS = (4, 5, 6, 7, 8)

WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hashed place and value of every distinct term of each text, in lower case.

    The value is 1 for a term that occurs once and grows with the logarithm of its count.
    """
    encoded = [t.lower().encode() + b" " for t in texts]
    data = np.frombuffer(b" " + b"".join(encoded), dtype=np.uint8)
    inside = WORD_BYTE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    # The bytes from s to e as a number of the given base, whatever their place in ``data``.
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)))]
    shift = _powers(INVERSE, len(data))[starts]
    text = np.searchsorted(np.cumsum([len(e) for e in encoded]), starts, side="left")
    found = []
    for length in (*BEGINNINGS, None):
        held = np.arange(len(starts)) if length is None else np.flatnonzero(ends - starts > length)
        stop = ends if length is None else starts + length
        code = (sums[stop[held]] - sums[starts[held]]) * shift[held] + np.uint64(length or 0)
        code = (code ^ (code >> np.uint64(32))) * np.uint64(BASE) >> np.uint64(44)
        found.append(text[held].astype(np.uint64) * np.uint64(PLACES) + code)
    key, count = np.unique(np.concatenate(found), return_counts=True)
    place = (key % np.uint64(PLACES)).astype(np.int64)
    return (key // np.uint64(PLACES)).astype(np.int64), place, 1 + np.log(count)


class FactorizationMachine:
    """Weights of terms and of their pairs; ``slot`` gives a place's row, or -1."""

    def __init__(self, places: np.ndarray, bias: float, linear: np.ndarray, factors: np.ndarray):
        self.slot = np.full(PLACES, -1, dtype=np.int32)
        self.slot[places] = np.arange(len(places))
        self.bias, self.linear, self.factors = bias, linear, factors

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        text, place, value = terms(texts)
        known = self.slot[place] >= 0
        return self.probability(text[known], self.slot[place[known]], value[known], len(texts))[0]

    def probability(
        self, text: np.ndarray, slot: np.ndarray, value: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The probabilities of ``n`` texts with the given terms, and the sums of their factors."""
        factors = self.factors[slot] * value[:, None]
        sums = np.zeros((n, factors.shape[1]))
        np.add.at(sums, text, factors)
        alone = np.bincount(text, self.linear[slot] * value - 0.5 * np.sum(factors**2, axis=1), n)
        return 1 / (1 + np.exp(-np.clip(self.bias + alone + 0.5 * np.sum(sums**2, axis=1), -30, 30))), sums

    def fit(
        self, text: np.ndarray, slot: np.ndarray, value: np.ndarray, toxic: np.ndarray, scale: np.ndarray,
        rounds: int, decay: float,
    ) -> None:
        """Lower the log loss by gradient steps of adaptive size over all texts.

        A term counts with its ``scale``, so that the decay of weights holds back telling terms less.
        """
        wide = scale[:, None]
        state = [np.array([self.bias]), self.linear / scale, self.factors / wide]
        first, second = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
        for step in range(1, rounds + 1):
            self.bias, self.linear, self.factors = state[0][0], state[1] * scale, state[2] * wide
            p, sums = self.probability(text, slot, value, len(toxic))
            off = (p - toxic) / len(toxic)
            pairs = np.zeros_like(self.factors)
            slope = (off[text] * value)[:, None]
            np.add.at(pairs, slot, slope * (sums[text] - self.factors[slot] * value[:, None]))
            linear = np.bincount(slot, slope[:, 0], len(scale))
            slopes = [np.array([off.sum()]), linear * scale + decay * state[1], pairs * wide + decay * state[2]]
            for weights, slope, m, v in zip(state, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                weights -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _counts(sample: DataFrame) -> DataFrame:
    """Per place, the number of toxic and of other texts with a term there."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, PLACES), dtype=np.int64)
        for batch in batches:
            toxic = np.array(batch["_toxic"].to_pylist())
            for part in slices(batch, "_text"):
                text, place, _ = terms(part["_text"].to_pylist())
                np.add.at(counts, (toxic[: part.num_rows][text], place), 1)
                toxic = toxic[part.num_rows :]
        seen = np.flatnonzero(counts.any(axis=0))
        arrays = [pa.array(seen, pa.int32()), pa.array(counts[1, seen]), pa.array(counts[0, seen])]
        yield pa.RecordBatch.from_arrays(arrays, ["place", "toxic", "other"])

    per_task = sample.mapInArrow(counted, "place int, toxic bigint, other bigint")
    return per_task.groupBy("place").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    max_terms: int = 1024,
    factors: int = 4,
    rounds: int = 200,
    decay: float = 3e-3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> FactorizationMachine:
    """Learn from the texts of about ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has an id and a label, 1 for toxic and 0 for others; other labels and
    null ids are left out, and an id with both labels is toxic. The ``max_terms`` terms
    that tell the labels apart best, by the chi-squared statistic, get weights. If the
    documents have only one label or none, every text gets the same score.
    """
    usable = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    usable = usable.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_toxic"))
    share = min(1.0, sample_rows / max(1, usable.count()))
    drawn = usable.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    sample = stage(lookup_join(texts, stage(drawn, "drawn-labels"), ["_id"]), "labelled-texts")

    sizes = dict(sample.groupBy("_toxic").count().collect())
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    nothing = np.zeros(0, dtype=np.int64)
    bias = float(np.log((toxic + 1) / (other + 1)))
    if not toxic or not other:
        return FactorizationMachine(nothing, bias, np.zeros(0), np.zeros((0, factors)))
    seen = F.col("toxic") + F.col("other")
    apart = F.pow(F.col("toxic") / toxic - F.col("other") / other, F.lit(2)) / (seen * (toxic + other + 1 - seen))
    best = _counts(sample).filter(seen > 2).orderBy(apart.desc(), "place").limit(max_terms).collect()
    places = np.array([row.place for row in best], dtype=np.int64)
    ratio = np.array([np.log((r.toxic + 1) / (toxic + 2) * (other + 2) / (r.other + 1)) for r in best])
    start = np.random.default_rng(0).standard_normal((len(places), factors)) * 0.01
    model = FactorizationMachine(places, bias, np.zeros(len(places)), start)
    slots = model.slot

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                text, place, value = terms(part["_text"].to_pylist())
                known = slots[place] >= 0
                ends = np.searchsorted(text[known], np.arange(part.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (slots[place[known]], value[known])]
                yield pa.RecordBatch.from_arrays([part["_id"], part["_toxic"], *lists], ["id", "toxic", "slot", "value"])

    id_type = sample.schema["_id"].dataType.simpleString()
    schema = f"id {id_type}, toxic int, slot array<int>, value array<double>"
    rows = sample.mapInArrow(chosen, schema).toPandas().sort_values("id", kind="stable")
    text = np.repeat(np.arange(len(rows)), rows["slot"].map(len))
    if len(text):
        slot = np.concatenate(rows["slot"].tolist()).astype(np.int64)  # empty lists come as floats
        value = np.concatenate(rows["value"].tolist())
        model.fit(text, slot, value, rows["toxic"].to_numpy(), np.maximum(0.1, np.abs(ratio)), rounds, decay)
    return model


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id and the toxicity ``score`` (0 to 1) of every row, by its whole text alone.

    Null texts count as empty, and texts without a known term get the score of such
    texts. Repeated rows and null ids are scored like any other row. Other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                scores = pa.array(shared.value.scores(part["_text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([part["_id"], scores], [id_col, "score"])

    id_type = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"`{id_col}` {id_type}, score double")
