"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

Patterns find the plain forms of e-mail addresses, IP addresses, card and phone
numbers. A semi-Markov model learned from them adds the spans they miss, such as
phone numbers without a country code and credentials. It scores whole candidate
spans of up to ``MAX_TOKENS`` tokens, not single tokens, and picks the boundaries
and kinds of all spans of a passage together by dynamic programming.

Only words with a digit or an @ can hold personal data, so each run of such words
is solved on its own, with the words just before it: ``token = "…"`` tells a
credential from any other long value.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
MAX_TOKENS = 5

MARK = re.compile(r"[0-9@]")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Names that stand before a credential.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key")

# Seeds of the credentials: the value after a telling name, and access key ids.
SECRET = re.compile(
    rf"(?:{'|'.join(SECRET_NAMES)})[\"']?\s*[=:]\s*[\"']?([A-Za-z0-9][A-Za-z0-9_/+.-]{{10,}}[A-Za-z0-9])"
    r"|\b((?:AKIA|ASIA)[A-Z0-9]{16})\b",
    re.IGNORECASE,
)

# Words with a digit or @, and up to two words before them.
RUN = re.compile(
    r"(?<!\S)(?:[^\s0-9@]++\s++){0,2}[^\s0-9@]*+[0-9@]\S*+(?:\s(?:[=:]\s)?[^\s0-9@]*+[0-9@]\S*+)*+"
)
TOKEN = re.compile(r"[^\s=:\"']+")
FIRST = re.compile(r"[A-Za-z0-9+(]")
LAST = re.compile(r"[A-Za-z0-9]")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each @ outwards so that long words stay cheap."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """All plain forms, by start and then in the order of ``PATTERN_KINDS``."""
    if not MARK.search(text):
        return []
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = _digits(m.group())
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m.group())) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], PATTERN_KINDS.index(s[2])))


def span_text(spans: list[Span]) -> str:
    """``kind:start:end`` of every span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def features(span: str, before: str = "", assigned: bool = False) -> np.ndarray:
    """What a candidate span looks like as a whole, after the word ``before`` and perhaps a = or colon."""
    digits = _digits(span)
    n, letters = len(digits), sum(c.isalpha() for c in span)
    words = span.split()
    parts = span.split(".")
    name, _, domain = span.partition("@")
    plain = letters == 0 and "@" not in span
    value = letters > 0 and n > 0 and "@" not in span and len(span) >= 12 and len(words) == 1
    named = before.lower().endswith(SECRET_NAMES)
    return np.array(
        [
            1,
            bool(name) and "@" not in domain and "." in domain[1:-1] and len(words) == 1,
            "@" in span,
            plain and len(parts) == 4 and all(p.isdigit() and len(p) <= 3 for p in parts),
            plain and n < 9,
            plain and 9 <= n <= 11,
            plain and 12 <= n <= 19,
            plain and n > 19,
            plain and 12 <= n <= 19 and luhn(digits),
            plain and span.startswith("+"),
            plain and "(" in span and ")" in span,
            plain and "-" in span,
            span.count("(") != span.count(")"),
            value,
            value and named,
            value and assigned,
            letters > 0 and n == 0,
            letters > 0 and len(words) > 1,
            len(words) > 1,
            bool(re.search(r"[^A-Za-z0-9]", span)),
        ],
        dtype=np.float64,
    )


class Run:
    """The tokens of a run, between white space, =, colons and quotes, and the spans they can form."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.bounds = [m.span() for m in TOKEN.finditer(text)]
        self.first, self.last = [], []
        for start, end in self.bounds:
            first, last = FIRST.search(text, start, end), LAST.search(text[start:end][::-1])
            self.first.append(first and first.start())
            self.last.append(last and end - last.start())

    def __len__(self) -> int:
        return len(self.bounds)

    def core(self, i: int, j: int) -> tuple[int, int]:
        """Bounds of the tokens from ``i`` to before ``j`` without the punctuation around them."""
        end = next((e for e in reversed(self.last[i:j]) if e is not None), None)
        if end is None:
            return self.bounds[i][0], self.bounds[j - 1][1]
        return next(s for s in self.first[i:j] if s is not None), end

    def features(self, i: int, j: int) -> np.ndarray:
        """Features of the tokens from ``i`` to before ``j`` as one span."""
        start, end = self.bounds[i - 1] if i else (0, 0)
        between = self.text[end : self.bounds[i][0]]
        return features(self.text[slice(*self.core(i, j))], self.text[max(start, end - 12) : end], "=" in between or ":" in between)


class SemiMarkovCrf:
    """Scores segmentations of a run of tokens into spans and single other tokens."""

    OTHER = len(KINDS)

    def __init__(self) -> None:
        self.weights = np.zeros((len(KINDS) + 1, len(features("0"))))
        self.moves = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    @staticmethod
    def candidates(run: Run) -> dict[tuple[int, int], np.ndarray]:
        """Features of each candidate span, by its first token and the token after it."""
        n = len(run)
        return {(i, j): run.features(i, j) for i in range(n) for j in range(i + 1, min(i + MAX_TOKENS, n) + 1)}

    def _scores(self, seen: dict[tuple[int, int], np.ndarray]) -> dict[tuple[int, int], np.ndarray]:
        scores = {at: self.weights @ f for at, f in seen.items()}
        for (i, j), s in scores.items():
            if j - i > 1:
                s[self.OTHER] = -np.inf
        return scores

    def _step(self, seen: dict, n: int, gold: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log-likelihood of one labelled run."""
        scores = self._scores(seen)
        ahead = np.full((n + 1, self.OTHER + 1), -np.inf)
        ahead[0, self.OTHER] = 0
        entered = np.empty_like(ahead)
        for j in range(n + 1):
            if j:
                ways = [entered[i] + s for (i, k), s in scores.items() if k == j]
                ahead[j] = np.logaddexp.reduce(ways, axis=0)
            entered[j] = np.logaddexp.reduce(ahead[j][:, None] + self.moves, axis=0)
        behind = np.full_like(ahead, -np.inf)
        behind[n] = 0
        for i in range(n - 1, -1, -1):
            ways = [s + behind[k] for (h, k), s in scores.items() if h == i]
            behind[i] = np.logaddexp.reduce(self.moves + np.logaddexp.reduce(ways, axis=0), axis=1)
        total = np.logaddexp.reduce(ahead[n])
        weights, moves = np.zeros_like(self.weights), np.zeros_like(self.moves)
        for (i, j), s in scores.items():
            weights -= np.exp(entered[i] + s + behind[j] - total)[:, None] * seen[i, j]
            moves -= np.exp(ahead[i][:, None] + self.moves + s + behind[j] - total)
        last = self.OTHER
        for i, j, kind in gold:
            weights[kind] += seen[i, j]
            moves[last, kind] += 1
            last = kind
        return weights, moves

    def fit(self, examples: list[tuple[str, list[Span]]], rounds: int = 25, rate: float = 0.5) -> SemiMarkovCrf:
        """Raise the likelihood of labelled runs by gradient steps of falling size."""
        ready = []
        for text, spans in examples:
            run = Run(text)
            gold = labelled_segments(run, spans)
            if gold:
                ready.append((self.candidates(run), len(run), gold))
        past = [np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)]
        for _ in range(rounds):
            for seen, n, gold in ready:
                for value, step, squares in zip((self.weights, self.moves), self._step(seen, n, gold), past):
                    step -= 1e-3 * value
                    squares += step**2
                    value += rate * step / np.sqrt(squares)
        return self

    def spans(self, text: str) -> list[Span]:
        """The spans of the most likely segmentation."""
        run = Run(text)
        n = len(run)
        best = [np.full(self.OTHER + 1, -np.inf) for _ in range(n + 1)]
        best[0][self.OTHER] = 0
        back: list[dict[int, tuple[int, int]]] = [{} for _ in range(n + 1)]
        for i in range(n):
            arrive = best[i][:, None] + self.moves
            came, value = arrive.argmax(axis=0), arrive.max(axis=0)
            for j in range(i + 1, min(i + MAX_TOKENS, n) + 1):
                score = value + self.weights @ run.features(i, j)
                if j - i > 1:
                    score[self.OTHER] = -np.inf
                for kind in np.flatnonzero(score > best[j]):
                    best[j][kind] = score[kind]
                    back[j][int(kind)] = (i, int(came[kind]))
        found, j, kind = [], n, int(best[n].argmax())
        while j:
            i, previous = back[j][kind]
            if kind != self.OTHER:
                found.append((*run.core(i, j), KINDS[kind]))
            j, kind = i, previous
        return found[::-1]


def labelled_segments(run: Run, spans: list[Span]) -> list[tuple[int, int, int]]:
    """The segmentation that known spans give; none if a span cuts a candidate's core."""
    out, i = [], 0
    by_start = {start: (end, kind) for start, end, kind in spans}
    while i < len(run):
        for j in range(i + 1, min(i + MAX_TOKENS, len(run)) + 1):
            start, end = run.core(i, j)
            if by_start.get(start, (None,))[0] == end:
                out.append((i, j, KINDS.index(by_start[start][1])))
                i = j
                break
        else:
            out.append((i, i + 1, len(KINDS)))
            i += 1
    return out if sum(kind < len(KINDS) for _, _, kind in out) == len(spans) else []


def training_runs(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Labelled runs of a text, with seeds as spans.

    Phone numbers also stand without their country code, and credentials without their
    name, where they are any other value, such as the id of a commit.
    """
    for m in RUN.finditer(text):
        run = m.group()
        secrets = [(*m.span(m.lastindex), "secret") for m in SECRET.finditer(run)]
        spans = [s for s in pattern_spans(run) if not any(a < s[1] and s[0] < b for a, b, _ in secrets)] + secrets
        spans = [s for s in spans if not any(o != s and o[0] < s[1] and s[0] < o[1] for o in spans)]
        yield run, sorted(spans)
        for start, end, kind in spans:
            national = re.sub(r"^\+[0-9]+[ .-]+", "", run[start:end])
            if kind == "phone" and len(national) < end - start:
                yield national, [(0, len(national), kind)]
            elif kind == "secret" and not run.startswith(("AKIA", "ASIA"), start):
                yield f"of {run[start:end]}", []


def learn_spans(
    docs: DataFrame, sample_rows: int = 800, longest_run: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> SemiMarkovCrf:
    """Fit the model on a sample of the texts.

    The sample holds the runs of at most ``sample_rows`` texts with a digit or @, chosen by a
    hash of their id, and the credentials of as many texts that hold one, as these are rare. Runs of
    ``longest_run`` characters or more are left out, as they are mostly tables of numbers.
    """
    runs = F.regexp_extract_all(text_col, F.lit(f"({RUN.pattern})"), F.lit(1))
    examples = []
    for telling in ("[0-9@]", f"(?i){SECRET.pattern}"):
        sample = (
            docs.filter(F.col(text_col).rlike(telling))
            .select(F.xxhash64(id_col).alias("h"), runs.alias("r"))
            .orderBy("h", "r")
            .limit(sample_rows)
            .collect()
        )
        chosen = [run for row in sample for run in row["r"] if len(run) < longest_run and re.search(telling, run)]
        examples += [x for run in chosen for x in training_runs(run)]
    return SemiMarkovCrf().fit(examples)


def find_personal_data(
    docs: DataFrame, model: SemiMarkovCrf, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Personal data of every text.

    Returns one row per input row: the id, ``base`` and ``spans``. Both list
    spans as ``kind:start:end`` (code points, end exclusive) by start and then
    kind; ``base`` holds those of the patterns, ``spans`` also those that the
    model adds where no pattern matched. Null and empty texts have none.
    Repeated rows and null ids are searched like any other row. Other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crf = shared.value
        for batch in batches:
            base, spans = [], []
            for text in batch["_text"].to_pylist():
                own = all_spans(text, crf) if text else ([], [])
                base.append(span_text(own[0]))
                spans.append(span_text(own[1]))
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], pa.array(base, pa.string()), pa.array(spans, pa.string())], [id_col, "base", "spans"]
            )

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return rows.mapInArrow(searched, f"`{id_col}` {rows.schema['_id'].dataType.simpleString()}, base string, spans string")


def mask_personal_data(docs: DataFrame, model: SemiMarkovCrf, text_col: str = "text") -> DataFrame:
    """The same rows with every span of personal data replaced by its kind, as in ``<email>``.

    Overlapping spans are replaced together, by the kind of the first. Null texts stay null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crf = shared.value
        for batch in batches:
            texts = [t and mask(t, all_spans(t, crf)[1]) for t in batch[text_col].to_pylist()]
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, pa.array(texts, pa.string()))

    return docs.mapInArrow(masked, docs.schema)


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each run of overlapping spans replaced by the kind of its first."""
    parts, end = [], 0
    for start, stop, kind in spans:
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def all_spans(text: str, model: SemiMarkovCrf) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns, and these with the ones that the model adds.

    An added span overlaps none of the patterns', but a credential may hold some whole.
    """
    base = pattern_spans(text)
    if not MARK.search(text):
        return base, base
    starts = [start for start, _, _ in base]
    reach = list(accumulate((end for _, end, _ in base), max))
    added = []
    for m in RUN.finditer(text):
        for start, end, kind in model.spans(m.group()):
            start, end = start + m.start(), end + m.start()
            before, until = bisect_left(starts, start), bisect_left(starts, end)
            apart = not before or reach[before - 1] <= start
            if apart and (before == until or (kind == "secret" and reach[until - 1] <= end)):
                added.append((start, end, kind))
    return base, sorted([*base, *added], key=lambda s: (s[0], KINDS.index(s[2])))
