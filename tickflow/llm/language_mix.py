"""Language identification as a mixture of languages.

A text is seen as n-grams drawn from several languages in unknown proportions.
Expectation-maximisation estimates the proportions from each language's n-gram
frequencies; languages that don't raise the likelihood by more than a penalty
are then taken out one by one. What is left is the text's language set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.slices import slices

# N-grams are three bytes long and counted in this many hashed places.
PLACES = 1 << 16

# Letters in lower case, bytes of other scripts as they are, and everything else as a space.
FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)

UNKNOWN = "und"
ROUNDS = 8


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hashed n-gram and count of every distinct n-gram of each text."""
    encoded = [f" {t} ".encode() for t in texts]
    folded = FOLD[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
    ends = np.cumsum([len(e) for e in encoded])
    text = np.repeat(np.arange(len(texts), dtype=np.uint32), [len(e) for e in encoded])
    code = folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA77) + folded[2:] * np.uint32(0xC2B2AE3D)
    inside = np.ones(len(code), dtype=bool)
    for back in (1, 2):
        inside[ends[:-1] - back] = False
    inside &= (folded[1:-1] != 32) | (folded[:-2] != 32)
    key, count = np.unique((text[:-2] * np.uint32(PLACES) + (code >> np.uint32(16)))[inside], return_counts=True)
    return key // PLACES, key % PLACES, count


class LanguageMixture:
    """N-gram frequencies by language, and the inference of mixtures from them."""

    def __init__(self, languages: list[str], counts: np.ndarray, penalty: float):
        smoothed = counts + 0.5
        self.languages = languages
        self.share = smoothed / smoothed.sum(axis=1, keepdims=True)
        self.penalty = penalty

    def _fit(
        self, weights: np.ndarray, seen: np.ndarray, count: np.ndarray, text: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Proportions after some rounds from ``weights``, and each text's log-likelihood."""
        total = np.add.reduceat(count, starts)[:, None]
        for _ in range(ROUNDS):
            joint = seen * weights[text]
            joint *= (count / joint.sum(axis=1))[:, None]
            weights = np.add.reduceat(joint, starts, axis=0) / total
        return weights, np.add.reduceat(count * np.log((seen * weights[text]).sum(axis=1)), starts)

    def proportions(self, texts: list[str]) -> np.ndarray:
        """Each text's share of every language; zeros for texts without n-grams."""
        out = np.zeros((len(texts), len(self.languages)))
        text, gram, count = grams(texts)
        if not len(text) or not self.languages:
            return out
        starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        present = text[starts]
        sizes = np.diff(np.r_[starts, len(text)])
        seen, count = self.share.T[gram], count.astype(np.float64)
        even = np.full((len(present), len(self.languages)), 1 / len(self.languages))
        weights, fit = self._fit(even, seen, count, np.repeat(np.arange(len(present)), sizes), starts)
        out[present] = weights

        open_texts = np.arange(len(present))
        for _ in range(len(self.languages) - 1):
            fewer = weights.copy()
            fewer[np.arange(len(fewer)), np.where(fewer > 0, fewer, np.inf).argmin(axis=1)] = 0
            fewer /= fewer.sum(axis=1, keepdims=True)
            refit, less = self._fit(fewer, seen, count, np.repeat(np.arange(len(fewer)), sizes), starts)
            better = less + self.penalty * np.log(np.add.reduceat(count, starts) + 1) >= fit
            # Only texts that gave up a language, and have another to give, go on.
            out[present[open_texts[better]]] = refit[better]
            better &= (refit > 0).sum(axis=1) > 1
            if not better.any():
                break
            rows = np.repeat(better, sizes)
            seen, count, sizes = seen[rows], count[rows], sizes[better]
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            weights, fit, open_texts = refit[better], less[better], open_texts[better]
        return out


def learn_languages(
    labelled: DataFrame, penalty: float = 4.0, sample_rows: int = 4000, id_col: str = "doc_id",
    text_col: str = "text", lang_col: str = "lang",
) -> LanguageMixture:
    """N-gram frequencies of each language from about ``sample_rows`` of its labelled rows.

    The rows are chosen by a hash of their id. Rows without a text or language are left out.
    """
    known = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageMixture([], np.zeros((0, PLACES)), penalty)
    share = F.element_at(
        F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_rows / sizes[lang]))]),
        F.col(lang_col),
    )
    drawn = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {lang: i for i, lang in enumerate(languages)}
        counts = np.zeros((len(languages), PLACES), dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "_text"):
                text, gram, count = grams(part["_text"].to_pylist())
                lang = np.array([number[x] for x in part["_lang"].to_pylist()])
                np.add.at(counts, (lang[text], gram), count)
        lang, gram = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.int32()), pa.array(gram, pa.int32()), pa.array(counts[lang, gram])], ["l", "g", "n"]
        )

    counts = np.zeros((len(languages), PLACES))
    sample = known.filter(drawn).select(F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
    table = sample.mapInArrow(counted, "l int, g int, n bigint").groupBy("l", "g").agg(F.sum("n").alias("n")).toArrow()
    counts[table["l"].to_numpy(), table["g"].to_numpy()] = table["n"].to_numpy()
    return LanguageMixture(languages, counts, penalty)


def identify_languages(
    docs: DataFrame, model: LanguageMixture, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The languages of every text, by the text alone.

    Returns one row per input row: the id, ``lang_pred`` (the language with the
    greatest share, the first by name among equals), ``score`` (that share) and
    ``lang_set`` (all languages found, in order of their names). Null texts and
    texts without a letter give ``und`` with score 0, as do all texts when the
    model knows no language. Repeated rows and null ids are judged like any
    other row. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("_text"),
    )

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = shared.value
        names = np.array([*mixture.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in slices(batch, "_text"):
                shares = mixture.proportions([t or "" for t in part["_text"].to_pylist()])
                known = shares.any(axis=1)
                best = np.where(known, shares.argmax(axis=1) if shares.shape[1] else 0, len(names) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["_id"],
                        pa.array(names[best].tolist(), pa.string()),
                        pa.array(np.minimum(1, shares.max(axis=1, initial=0))),
                        pa.array([names[np.flatnonzero(s)].tolist() for s in shares], pa.list_(pa.string())),
                    ],
                    [id_col, "lang_pred", "score", "lang_set"],
                )

    id_type = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(judged, f"`{id_col}` {id_type}, lang_pred string, score double, lang_set array<string>")
