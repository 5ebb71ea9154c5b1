from __future__ import annotations

import random
from itertools import combinations

from tickflow.llm.length_buckets import best_bounds, pack_by_length


def padded(lengths, rows, bounds):
    return sum(n * min(b for b in bounds if b >= size) for size, n in zip(lengths, rows))


def test_bounds_are_optimal():
    rng = random.Random(1)
    for _ in range(60):
        lengths = sorted(rng.sample(range(1, 60), rng.randint(1, 8)))
        rows = [rng.randint(1, 9) for _ in lengths]
        for buckets in (1, 2, 3, 9):
            found = best_bounds(lengths, rows, buckets)
            best = min(
                padded(lengths, rows, [*c, lengths[-1]])
                for k in range(min(buckets, len(lengths)))
                for c in combinations(lengths[:-1], k)
            )
            assert len(found) <= buckets and padded(lengths, rows, found) == best


def test_every_row_has_its_own_slot_within_the_budget(documents):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(0, 300))) for i in range(3000)]
    rows += [(None, None), (None, ""), (5, "a b"), (5, "a b"), (9001, "long " * 5000)]
    out = pack_by_length(documents(rows), buckets=5, token_budget=1000).collect()
    assert len(out) == len(rows)
    assert len({(r.bucket, r.batch, r.slot) for r in out}) == len(rows)
    sizes = {}
    for r in out:
        assert r.n_tokens <= r.bucket_length
        sizes.setdefault((r.bucket, r.batch), []).append(r)
    for held in sizes.values():
        assert len(held) == 1 or len(held) * held[0].bucket_length <= 1000
    for bucket in {r.bucket for r in out}:
        batches = {b: len(h) for (k, b), h in sizes.items() if k == bucket}
        assert set(batches) == set(range(len(batches)))  # all batches but the last are full
        assert len({n for b, n in batches.items() if b < len(batches) - 1}) <= 1


def test_empty_table(documents):
    assert pack_by_length(documents([]).limit(0)).count() == 0
