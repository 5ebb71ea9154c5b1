from __future__ import annotations

import random

import numpy as np

from tickflow.llm.toxicity import FactorizationMachine, learn_toxicity, score_toxicity, terms

LABELS = "doc_id bigint, toxic int"


def test_terms_are_distinct_words_and_beginnings_with_their_counts():
    text, place, value = terms(["Bad BAD badness, ok", "", "badness é", "..."])
    by_text = {i: dict(zip(place[text == i], value[text == i])) for i in range(4)}
    assert [len(by_text[i]) for i in range(4)] == [6, 0, 5, 0]  # bad, ok, badness, badn, badne, badnes
    assert sorted(np.round(list(by_text[0].values()), 3)) == [1, 1, 1, 1, 1, round(1 + np.log(2), 3)]
    assert len(set(by_text[0]) & set(by_text[2])) == 4


def test_pairs_decide_where_single_terms_say_nothing():
    # Label 1 exactly when one of the two terms stands alone: no sum of single weights tells that.
    cases = [((0,), 1), ((1,), 1), ((0, 1), 0), ((), 0)] * 50
    text = np.array([i for i, (found, _) in enumerate(cases) for _ in found])
    slot = np.array([s for found, _ in cases for s in found])
    toxic = np.array([y for _, y in cases])
    start = np.random.default_rng(1).standard_normal((2, 4)) * 0.1
    machine = FactorizationMachine(np.array([5, 9]), 0.0, np.zeros(2), start)
    machine.fit(text, slot, np.ones(len(slot)), toxic, np.ones(2), 600, 1e-5)
    found, _ = machine.probability(text, slot, np.ones(len(slot)), len(toxic))
    assert ((found > 0.5) == (toxic == 1)).all()


def test_held_out_texts_and_odd_rows(spark, documents, words):
    # Invented insults, for this test only.
    insults = ["grumbleface", "snotwick", "dunderpot"]
    rng = random.Random(5)
    plain = words(1, 400)

    def text(toxic):
        found = rng.choices(plain, k=rng.randint(5, 80))
        return " ".join(found if not toxic else [*found[:3], rng.choice(insults) + rng.choice(["", "s", "ish"]), *found[3:]])

    toxic = {i: int(i % 5 == 0) for i in range(900)}
    docs = documents([(i, text(t)) for i, t in toxic.items()] + [(2, ""), (3, None)])
    labels = spark.createDataFrame([(i, t) for i, t in toxic.items() if i < 600] + [(None, 1), (1, None), (2, 7)], LABELS)
    model = learn_toxicity(docs, labels)
    scores = dict(score_toxicity(docs, model).collect())
    unseen = [i for i in toxic if i >= 600]
    assert np.mean([(scores[i] >= 0.3) == toxic[i] for i in unseen]) >= 0.98

    long = " ".join(rng.choices(plain, k=200_000))
    odd = [(1, None), (1, ""), (None, "!?"), (2, long), (3, long + " SNOTWICK snotwick"), (3, long + " SNOTWICK snotwick")]
    found = [(r.doc_id, r.score) for r in score_toxicity(documents(odd), model).collect()]
    assert len(found) == len(odd) and all(0 <= score <= 1 for _, score in found)
    assert len({score for i, score in found if i in (1, None)}) == 1
    assert score_toxicity(documents(odd).limit(0), model).count() == 0


def test_one_label_or_none_gives_every_text_the_same_score(spark, documents):
    docs = documents([(1, "one text"), (2, "another one")])
    for labels in ([], [(1, 0)], [(9, 1)]):
        model = learn_toxicity(docs, spark.createDataFrame(labels, LABELS))
        assert len({r.score for r in score_toxicity(docs, model).collect()}) == 1
