from __future__ import annotations

import random

from tickflow.llm.language_mix import identify_languages, learn_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["scht", "ein", "gra", "ung"], "cc": ["eaux", "ré", "oui", "tion"]}


def speech(lang, rng, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_texts_mixtures_and_odd_rows(spark, documents):
    rng = random.Random(2)
    labelled = [(i, speech(lang, rng, 60), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    labelled += [(900, None, "aa"), (901, speech("aa", rng, 9), None)]
    model = learn_languages(spark.createDataFrame(labelled, "doc_id bigint, text string, lang string"))
    held_out = [(1000 + i, speech(lang, rng, rng.randint(3, 300))) for i, lang in enumerate(list(SYLLABLES) * 60)]
    found = {r.doc_id: r for r in identify_languages(documents(held_out), model).collect()}
    right = sum(found[1000 + i].lang_pred == lang for i, lang in enumerate(list(SYLLABLES) * 60))
    assert right >= 0.98 * len(held_out)

    odd = [(1, None), (2, ""), (3, "12 + 3 = ?"), (4, speech("aa", rng, 300) + " " + speech("cc", rng, 100)), (None, "tu"), (5, "ñ")]
    rows = {r.doc_id: r for r in identify_languages(documents(odd), model).collect()}
    assert [(rows[i].lang_pred, rows[i].score, rows[i].lang_set) for i in (1, 2, 3)] == [("und", 0.0, [])] * 3
    assert rows[4].lang_set == ["aa", "cc"] and rows[4].lang_pred == "aa" and 0.5 < rows[4].score < 0.9
    assert len(rows) == len(odd) and all(0 <= r.score <= 1 for r in rows.values())


def test_nothing_to_learn_from(spark, documents):
    model = learn_languages(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert [r.lang_pred for r in identify_languages(documents([(1, "abc")]), model).collect()] == ["und"]
    assert identify_languages(documents([(1, "abc")]).limit(0), model).count() == 0
