"""Personal data in these tests is made up."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from tickflow.llm.pii_spans import (
    KINDS, MAX_TOKENS, PATTERN_KINDS, Run, SemiMarkovCrf, all_spans, find_personal_data, learn_spans, mask,
    mask_personal_data, pattern_spans,
)

PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_patterns_equal_a_plain_search():
    rng = random.Random(3)
    parts = ["a", "B", "1", "23", "@", ".", ".", "-", "+", " ", "(", ")", "_", "4111111111111111", "com", "٣", "é", "\n", "255"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        want = [(*m.span(), k) for k, p in PLAIN.items() for m in p.finditer(text) if valid(k, m.group())]
        assert pattern_spans(text) == sorted(want, key=lambda s: (s[0], PATTERN_KINDS.index(s[2])))


def people(rng, n):
    for i in range(n):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        yield i, f"of the {phone} and x{rng.randint(10, 99)}@mail{i}.example.com was 10.{i % 200}.3.4 in {rng.randint(1900, 2020)} or token = \"{rng.getrandbits(160):040x}\" end"


def test_model_adds_spans_and_keeps_the_plain_ones(documents):
    rows = list(people(random.Random(4), 80))
    model = learn_spans(documents(rows))
    texts = [(1, "call (988) 555-2485 in 1999"), (2, None), (3, ""), (None, "a@b.example x"), (4, "1 " * 5000), (4, "1 " * 5000), (5, "none")]
    found = {r.doc_id: r for r in find_personal_data(documents(texts), model).collect()}
    assert (found[1].base, found[1].spans) == ("", "phone:5:19")
    assert (found[None].base, found[None].spans) == ("email:0:11", "email:0:11")
    assert {(found[i].base, found[i].spans) for i in (2, 3, 5)} == {("", "")}
    for _, text in rows:
        base, spans = all_spans(text, model)
        assert set(base) <= set(spans)
    masked = {r.doc_id: r.text for r in mask_personal_data(documents(texts), model).collect()}
    assert masked[1] == "call <phone> in 1999" and masked[2] is None and masked[5] == "none"


def test_credentials_are_told_by_what_stands_before_them(documents):
    model = learn_spans(documents(list(people(random.Random(5), 80))))
    value = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"
    for text in (f'the token = "{value}" of', f"password={value}", f"x1 API_KEY: '{value}', y", f"my_secret = {value}."):
        at = text.index(value)
        assert (at, at + len(value), "secret") in all_spans(text, model)[1], text
    for text in (f"fixed in {value} by", "the token = 12 of", "page = 1234 of 99", "on 2021-03-04 at 12:30"):
        assert all_spans(text, model)[1] == [], text
    # A credential that holds a card number is found whole.
    text = 'token = "abcdef4111111111111111abcdef"'
    assert mask(text, all_spans(text, model)[1]) == 'token = "<secret>"'


def segmentations(n, kinds):
    if n == 0:
        yield []
        return
    for size in range(1, min(n, MAX_TOKENS) + 1):
        for rest in segmentations(n - size, kinds):
            for kind in range(kinds) if size == 1 else range(kinds - 1):
                yield [*rest, (n - size, n, kind)]


def test_model_equals_a_search_over_all_segmentations():
    rng = np.random.default_rng(6)
    parts = ["12", "a@b.example", "=", "token", "x9", "(555)", "+1", "--", '"a1b2c3d4e5f6g7"']
    for _ in range(40):
        model = SemiMarkovCrf()
        model.weights, model.moves = rng.normal(size=model.weights.shape), rng.normal(size=model.moves.shape)
        run = Run(" ".join(rng.choice(parts, size=4)))
        seen = model.candidates(run)

        def score(way):
            kinds = [model.OTHER, *[kind for *_, kind in way]]
            return sum(model.weights[k] @ seen[i, j] for i, j, k in way) + sum(model.moves[a, b] for a, b in zip(kinds, kinds[1:]))

        ways = [(score(way), way) for way in segmentations(len(run), len(KINDS) + 1)]
        best = max(ways, key=lambda w: w[0])[0]
        # Tokens that look alike can give several best ways.
        assert model.spans(run.text) in [
            [(*run.core(i, j), KINDS[k]) for i, j, k in way if k != model.OTHER] for s, way in ways if s > best - 1e-9
        ]


@pytest.mark.parametrize("text", ["@" + "(" * 500_000, "a" * 500_000 + "@b.example 12", "a@" + "." * 500_000 + "@ 1", "a" * 500_000, "1(" * 200_000])
def test_long_words_take_linear_time(text):
    began = time.perf_counter()
    all_spans(text, SemiMarkovCrf())
    assert time.perf_counter() - began < 10


def test_mask_joins_overlaps():
    assert mask("abcdefgh", [(1, 3, "card"), (2, 5, "phone"), (6, 7, "ip")]) == "a<card>f<ip>h"


def test_nothing_to_learn_from(documents):
    empty = documents([(1, "a")]).limit(0)
    model = learn_spans(empty)
    assert isinstance(model, SemiMarkovCrf)
    assert find_personal_data(empty, model).count() == 0
