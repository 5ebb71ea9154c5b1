"""The documents are made up, as are the personal data in them."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tickflow.session import stage

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def stages(spark, words):
    """What each stage returns, by name, for a small corpus."""
    texts = {i: " ".join(words(i, 80)) for i in range(12)}
    passage = " ".join(words(500, 60))
    texts |= {20: texts[0], 21: texts[1] + " more", 22: None, 23: "12 34", 24: "é" * 3}
    texts |= {30: f"{' '.join(words(30, 70))} {passage}", 31: f"{' '.join(words(31, 70))} {passage}"}
    texts[40] = "write to ann.lee@mail.example.com or +1 (988) 555-2485 soon"
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = {"documents": docs}
    for name, step in corpus_pipeline.STAGES:
        docs = found[name] = stage(step(spark, docs, "unused"), f"test-{name}")
    return texts, {name: {r.doc_id: r for r in df.collect()} for name, df in found.items()}, found


def test_every_stage_takes_effect(stages):
    texts, rows, tables = stages
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert all(tables[n].columns == tables["documents"].columns for n in names[:-1])
    assert set(texts) - set(rows["languages"]) == {22, 23}
    assert set(rows["languages"]) - set(rows["near_duplicates"]) == {20, 21}
    assert rows["repeated_strings"][30].text == texts[30]
    assert texts[31].startswith(rows["repeated_strings"][31].text) and rows["repeated_strings"][31].n_chars < 600
    assert rows["personal_data"][40].text == "write to <email> or <phone> soon"
    assert set(rows["packing"]) == set(rows["personal_data"])
    clean = [i for i in range(12)]
    assert all(rows["personal_data"][i].text == texts[i] for i in clean)
    assert all(r.n_chars == len(r.text) for r in rows["personal_data"].values())


def test_rows_are_rejected_by_id_and_text(spark, words):
    texts = [" ".join(words(i, 80)) for i in range(10)]
    rows = [*enumerate(texts[:6]), (6, texts[6]), (6, ""), (7, texts[7]), (7, texts[2]), (8, texts[8]), (8, texts[8])]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in rows], DOCUMENTS)
    for step in (corpus_pipeline.known_language, corpus_pipeline.one_of_each_group):
        docs = stage(step(spark, docs, "unused"), "test-rejects")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == list(enumerate(texts[:9]))
