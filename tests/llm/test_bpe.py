from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickflow.llm.bpe import ByteBpe, tokenize


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_and_texts_equal_the_library(vocabulary):
    rng = random.Random(1)
    texts = ["", " ", "  a", "I'm we've 'tis s's", "a<|endoftext|> b<|endoftext|>", "#" * 700, "日本語 123", "½² ١٢", "\x1c\x85 \xa0x",
             "\n\n\n a\t\tb", "👩‍👧 hi", "x" * 3000]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(1, 0xD7FF), 32, 39])) for _ in range(50)) for _ in range(300)]
    library, own = Tokenizer.from_file(vocabulary), ByteBpe(open(vocabulary, encoding="utf-8").read())
    for text, ids, want in zip(texts, own.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, text
        assert own.decode(ids) == library.decode(want.ids, skip_special_tokens=False)


def test_odd_rows_round_trip(documents, vocabulary):
    rows = [(1, None), (2, ""), (None, "über alles"), (3, "a  b\n"), (3, "a  b\n"), (4, "long text " * 20_000)]
    found = [(r.doc_id, r.decoded, len(r.token_ids)) for r in tokenize(documents(rows), vocabulary).collect()]
    assert sorted(((i, t) for i, t, _ in found), key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert {n for i, _, n in found if i in (1, 2)} == {0}
    assert tokenize(documents(rows).limit(0), vocabulary).count() == 0
