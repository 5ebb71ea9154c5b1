from __future__ import annotations

import random

import numpy as np
import pytest

from tickflow.llm import suffix_dedup
from tickflow.llm.suffix_dedup import LENGTH, common_prefixes, drop_repeated_strings, suffix_array


def expected(rows):
    """What is left of each text, by looking up every string of LENGTH bytes."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - LENGTH + 1):
            if data[k : k + LENGTH] in seen:
                gone[k : k + LENGTH] = True
            seen.add(data[k : k + LENGTH])
        spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(data) else 0
        out[i] = (bytes(np.frombuffer(data, np.uint8)[~gone]), len(data), int(gone.sum()), spans)
    return out


def test_suffixes_and_prefixes_of_repetitive_text():
    rng = random.Random(7)
    for data in (b"a" * 700, b"ab" * 400, bytes(rng.choices(b"ab", k=900)), bytes(rng.choices(b"a\0", k=300)) * 3):
        letters = np.frombuffer(data, np.uint8)
        order, rank, word = suffix_array(letters)
        shared = common_prefixes(order, rank, word, np.array([0]), np.array([len(data)]))
        padded = data + bytes(2 * LENGTH)
        strings = [padded[i : i + LENGTH] for i in order]
        assert strings == sorted(strings)
        for i in range(1, len(data)):
            same = next((k for k in range(LENGTH) if strings[i][k] != strings[i - 1][k]), LENGTH)
            assert min(LENGTH, shared[order[i]]) == same


@pytest.mark.parametrize("occurrences", [4096, 5])  # with 5, common strings are spread over shards and merged
def test_matches_a_table_of_all_strings(documents, monkeypatch, occurrences):
    monkeypatch.setattr(suffix_dedup, "SHARD_OCCURRENCES", occurrences)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 1 << 13)
    rng = random.Random(8)
    passages = ["".join(rng.choices("abcdeé ", k=rng.randint(60, 400))) for _ in range(12)]
    rows = []
    for i in range(80):
        parts = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            start = rng.randrange(len(p) // 2)
            parts += ["".join(rng.choices("xyz", k=rng.randint(0, 50))), p[start : rng.randint(start, len(p))]]
        rows.append((i, "".join(parts)))
    rows += [(100, None), (101, ""), (102, "a" * 5000), (103, "ab" * 150), (104, "x" * 99), (105, rows[3][1])]
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in drop_repeated_strings(documents(rows)).collect()}
    assert found == expected(rows)


def test_repeated_rows_null_ids_and_empty_table(documents):
    text = "".join(random.Random(9).choices("abcdefgh", k=300))
    df = documents([(1, text), (1, text), (None, text)])
    assert [r.n_removed for r in drop_repeated_strings(df).collect()] == [0, 0, 0]
    assert drop_repeated_strings(df.limit(0)).count() == 0
