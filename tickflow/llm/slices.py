"""Work on the texts of an Arrow batch in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Bytes of text that a worker holds in numpy arrays at once, a single longer text excepted.
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, *texts: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``SLICE_BYTES`` of text in the named columns."""
    sizes = [pc.fill_null(pc.binary_length(batch[name]), 0).to_pylist() for name in texts]
    start, held = 0, 0
    for row, size in enumerate(map(sum, zip(*sizes))):
        if held and held + size > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at once to Python, for queries that start and end inside."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)
