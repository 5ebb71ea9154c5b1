from __future__ import annotations

import pytest

from tickflow.session import scratch_tables, stage
from tickflow.sources.storage import path_exists


def test_scratch_tables_go_and_kept_ones_stay(spark):
    before = stage(spark.range(3), "test-before")
    with pytest.raises(ValueError, match="stop"), scratch_tables(spark):
        inner = stage(spark.range(5), "test-scratch")
        kept = stage(inner.filter("id > 2"), "test-kept", keep=True)
        folder = inner.inputFiles()[0].rsplit("/", 1)[0]
        assert path_exists(spark, folder)
        raise ValueError("stop")
    assert not path_exists(spark, folder)
    assert (before.count(), kept.count()) == (3, 2)
