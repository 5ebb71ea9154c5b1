from __future__ import annotations

import random
import re

from tickflow.llm import shingle_join
from tickflow.llm.shingle_join import link_near_duplicates
from tickflow.session import stage


def expected(rows):
    """Sizes and components by comparing all pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    component = {i: i for i in sets}
    ids = sorted(sets)
    links = [
        (a, b) for a in ids for b in ids
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {(i, len(sets[i]), component[i]) for i in ids}, len(links)


def test_matches_all_pairs(documents, words, monkeypatch):
    monkeypatch.setattr(shingle_join, "SHORT_LIST", 6)
    rng = random.Random(6)
    base, line = words(1, 120), words(2, 40)
    texts = []
    for i in range(70):  # copies with more and more changes
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(120)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy[: rng.choice([120, 120, 100])]))
    texts += [" ".join(words(100 + i, rng.randint(5, 60)) + line) for i in range(60)]  # one common line
    texts += ["a b c d e f g", "A b  C d\te f g", "one two", "One\ntwo", "ÄB cd", "äb cd", "", "  \n", None, "x\xa0y", "x y"]
    texts += [texts[0]] * 20
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    want, links = expected(rows)
    found = link_near_duplicates(documents([*rows, (None, texts[0])])).collect()
    assert links > 500
    assert {tuple(r) for r in found if r.doc_id is not None} == want
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_ties_at_exactly_three_quarters(documents):
    def text(n, start=0):
        return " ".join(f"w{i}" for i in range(start, start + n))

    # 12 of 16 shingles in common, and 11 of 15.
    rows = [(1, text(20)), (2, text(16)), (11, text(19, 100)), (12, text(15, 100))]
    found = {r.doc_id: r.component_id for r in link_near_duplicates(documents(rows)).collect()}
    assert found == {1: 1, 2: 1, 11: 11, 12: 12}


def test_empty_table(documents):
    assert link_near_duplicates(documents([(1, "a")]).limit(0)).count() == 0


def test_no_step_gathers_all_documents_of_a_shingle(documents, words, monkeypatch):
    plans = []

    def noted(df, purpose):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stage(df, purpose)

    monkeypatch.setattr(shingle_join, "stage", noted)
    text = words(1, 60)
    rows = [(i, " ".join([*text, *words(i, 3)])) for i in range(2, 40)]
    assert {r.component_id for r in link_near_duplicates(documents(rows)).collect()} == {2}
    assert plans and not any("Window" in p for p in plans)


def test_changed_copies_of_a_text_are_not_paired_with_each_other(documents, words, monkeypatch):
    pairs = []

    def counted(df, purpose):
        written = stage(df, purpose)
        if purpose == "candidate-pairs":
            pairs.append(written.count())
        return written

    monkeypatch.setattr(shingle_join, "stage", counted)
    rng = random.Random(3)
    text = words(1, 150)
    rows = [(200, " ".join(text))]
    for i in range(1, 120):
        copy = list(text)
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(150)] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    assert {r.component_id for r in link_near_duplicates(documents(rows)).collect()} == {1}
    assert sum(pairs) < 5 * len(rows)


def test_shingles_are_counted_without_their_documents(documents, monkeypatch):
    read = {}

    def noted(df, purpose):
        read[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, purpose)

    monkeypatch.setattr(shingle_join, "stage", noted)
    link_near_duplicates(documents([(1, "a b c d e f"), (2, "a b c d e g")])).count()
    assert "ReadSchema: struct<_shingle:bigint>" in read["repeated-shingles"]
