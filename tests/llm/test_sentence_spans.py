from __future__ import annotations

import random

from tickflow.llm.sentence_spans import drop_repeated_sentences, runs, sentences


def test_sentences_keep_every_character():
    for text in ("", "a", "One. Two!  Three?\nFour\n\n five", "3.5 is not two. ", "\n\n", "x" * 100_000):
        assert "".join(sentences(text)) == text
    assert sentences("One. Two!\nThree 3.5") == ["One. ", "Two!\n", "Three 3.5"]


def test_later_copies_of_a_passage_go(documents, words):
    def passage(seed):
        return " ".join(" ".join(words(seed + i, 9)) + "." for i in range(6))

    shared, own = passage(100), [passage(1000 * i) for i in range(1, 9)]
    rows = [(i, f"{own[i]}\n{shared}\n{own[i + 1][:0]}") for i in range(5)]
    rows += [(5, own[5]), (6, None), (7, ""), (None, shared), (8, "The. And. Of."), (9, "The. And. Of."),
             (10, f"{own[6]} {own[6]}"), (11, own[7]), (11, own[7])]
    out = drop_repeated_sentences(documents(rows)).collect()
    assert len(out) == len(rows)
    found = {r.doc_id: (r.text, r.n_sentences, r.n_removed) for r in out}
    assert found[0] == (rows[0][1], 12, 0)
    for i in range(1, 5):
        assert found[i] == (f"{own[i]}\n", 12, 6)
    assert found[5] == (own[5], 6, 0) and found[None] == (shared, 6, 0)
    assert found[6] == found[7] == ("", 0, 0)
    assert found[8][2] == found[9][2] == 0
    assert found[10] == (f"{own[6]} ", 12, 6)
    assert found[11] == (own[7], 6, 0)


def test_short_sentences_at_the_end_of_a_passage_go_too(documents, words):
    def text(seed, *sizes):
        return " ".join(" ".join(words(seed + i, n)) + "." for i, n in enumerate(sizes))

    passages = [text(100, 10, 6, 3), text(200, 40, 2, 1, 1), text(300, 1, 2, 30, 3, 2)]
    own = [text(1000 * i, 12, 11) for i in range(1, 7)]
    rows = [(i, f"{own[i]} {passages[i % 3]} {own[i][::-1]}") for i in range(6)]
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_sentences(documents(rows)).collect()}
    for i in range(3):
        assert found[i] == (rows[i][1], 0)
        assert found[i + 3] == (f"{own[i + 3]} {own[i + 3][::-1]}", len(sentences(passages[i])))


def test_runs_cover_what_all_long_enough_runs_cover():
    rng = random.Random(5)
    for _ in range(300):
        parts = ["w " * rng.choice((1, 2, 3, 6, 10, 20)) for _ in range(rng.randint(0, 9))]
        sizes = [len(p.split()) for p in parts]
        every = [(a, b) for b in range(len(parts) + 1) for a in range(b - 1) if sum(sizes[a:b]) >= 15]
        found = [(a, a + n) for a, n, _ in runs(parts, 2, 15)]
        assert len(set(found)) == len(found) and set(found) <= set(every)
        assert {i for r in found for i in range(*r)} == {i for r in every for i in range(*r)}


def test_a_line_break_in_front_is_no_repetition(documents, words):
    text = f"\n\n{' '.join(words(1, 9))}. {' '.join(words(2, 9))}."
    assert [r.text for r in drop_repeated_sentences(documents([(1, text)])).collect()] == [text]


def test_empty_table(documents):
    assert drop_repeated_sentences(documents([(1, "a")]).limit(0)).count() == 0
