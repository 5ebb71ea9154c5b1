"""Exact near-duplicate join of embeddings over a metric space.

Unit vectors with cosine c lie sqrt(2 - 2c) apart, so a cosine threshold is a
radius. Pivots split the space into cells. A vector belongs to the cell of its
nearest pivot and reaches every cell whose members could lie within the radius:
by the triangle inequality, a member of another cell is at least as far away as
the plane halfway between the two pivots. The vectors of a cell are packed into
blocks of bounded size, and two blocks are compared if each reaches the other's cell.

Each vector is written to one block only. Tasks read pairs of partitions of the
blocks where they lie, so that what is written grows with the number of vectors,
though the comparisons grow with its square where the pivots rule out little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.ball_tree import usable_vector
from tickflow.llm.components import components
from tickflow.llm.slices import batches_of
from tickflow.operators.joins import lookup_join
from tickflow.session import stage

CELL_ROWS = 4096
MAX_PIVOTS = 1024
BLOCK_ROWS = 1024

# Pairs of blocks that go to a Python worker at once.
PAIR_ROWS = 8

# Slack for rounding in distances; pairs are decided by their cosine alone.
SLACK = 1e-6


def unit_rows(vectors: list) -> np.ndarray:
    """Rows scaled to length 1 in double precision; first by their largest component, so none overflows."""
    rows = np.asarray(vectors, dtype=np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def least_linked(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both sides of a link matrix, the smallest id reachable inside the matrix."""
    none = np.iinfo(np.int64).max
    while True:
        to_right = np.minimum(right, np.where(linked, left[:, None], none).min(axis=0, initial=none))
        to_left = np.minimum(left, np.where(linked, to_right[None, :], none).min(axis=1, initial=none))
        if (to_left == left).all() and (to_right == right).all():
            return left, right
        left, right = to_left, to_right


def near_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
) -> DataFrame:
    """Link vectors of equal group whose cosine is at least ``min_cosine``.

    Returns one row per input row: the id, ``n_links`` (other rows linked to
    it), ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (whether that is its own id). Only vectors with equally many components are
    compared. Rows whose group or vector is null, or whose vector is empty, zero
    or holds null or non-finite components, link with nothing. Equal vectors are
    compared once and counted as often as they occur, repeated ids included.
    Other columns are ignored. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("_id"),
        F.col(group_col).alias("_group"),
        F.when(usable_vector(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0), F.col(vector_col)).alias("_v"),
    )
    usable = rows.filter("_id IS NOT NULL AND _group IS NOT NULL AND _v IS NOT NULL")
    distinct = stage(
        usable.groupBy("_group", "_v").agg(F.min("_id").alias("_rep"), F.count("*").alias("_copies")),
        "distinct-vectors",
    )
    # Each group has as many cells as its size is worth.
    cells = F.least(F.lit(MAX_PIVOTS), F.floor(F.count("*") / CELL_ROWS) + 1).cast("int")
    groups = stage(distinct.groupBy("_group").agg(cells.alias("_cells")), "vector-groups")
    wanted = groups.agg(F.coalesce(F.max("_cells"), F.lit(0))).first()[0]
    sample = distinct.orderBy(F.xxhash64("_v")).select("_v").limit(wanted).collect()
    pivots: dict[int, np.ndarray] = {}
    for size in {len(r["_v"]) for r in sample}:
        pivots[size] = unit_rows([r["_v"] for r in sample if len(r["_v"]) == size])
    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) + SLACK

    def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector at length 1, with its cell and the cells that it reaches."""
        for batch in batches:
            values, limits = batch["_v"].to_pylist(), batch["_cells"].to_numpy()
            sizes = np.array([len(v) for v in values], dtype=np.int32)
            units, reached = [b""] * len(values), [b""] * len(values)
            cell = np.zeros(len(values), dtype=np.int32)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                at = pivots.get(int(size))
                if at is None:
                    at = np.eye(1, size)
                unit = unit_rows([values[i] for i in own])
                squared = np.maximum(0, 2 - 2 * unit @ at.T)
                squared[np.arange(len(at)) >= limits[own][:, None]] = np.inf
                home = squared.argmin(axis=1)
                between = np.sqrt(np.maximum(0, 2 - 2 * at @ at.T))[home]
                # Distance to the plane between the home pivot and each other pivot.
                gap = squared - squared[np.arange(len(own)), home][:, None]
                reaches = gap <= 2 * between * reach + SLACK
                reaches[np.arange(len(own)), home] = True
                cell[own] = home
                for i, u, r in zip(own, unit, reaches):
                    units[i], reached[i] = u.tobytes(), r.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["_group"], batch["_rep"], batch["_copies"], pa.array(sizes), pa.array(cell),
                 pa.array(units, pa.binary()), pa.array(reached, pa.binary())],
                ["_group", "_rep", "_copies", "_size", "_cell", "_unit", "_reached"],
            )

    group_type = rows.schema["_group"].dataType.simpleString()
    placed = stage(
        lookup_join(distinct, groups, ["_group"]).select("_group", "_v", "_rep", "_copies", "_cells").mapInArrow(
            by_cell,
            f"_group {group_type}, _rep bigint, _copies bigint, _size int, _cell int, _unit binary, _reached binary",
        ),
        "vector-cells",
    )

    def packed(block: pd.DataFrame) -> pd.DataFrame:
        """The vectors of a block in one row, with the cells that any of them reaches."""
        reached = np.array([np.frombuffer(r, dtype=bool) for r in block["_reached"]]).any(axis=0)
        first = block.iloc[0]
        return pd.DataFrame({
            "_group": [first["_group"]], "_size": [first["_size"]], "_cell": [first["_cell"]],
            "_block": [f"{first['_cell']}/{first['_block']}"], "_reached": [reached],
            "_reps": [block["_rep"].to_numpy()], "_copies": [block["_copies"].to_numpy()],
            "_units": [b"".join(block["_unit"])],
        })

    cell_key = ["_group", "_size", "_cell"]
    counts = stage(
        placed.groupBy(*cell_key).agg((F.floor(F.count("*") / BLOCK_ROWS) + 1).alias("_blocks")), "cell-blocks"
    )
    numbered = lookup_join(placed, counts, cell_key).withColumn("_block", F.pmod(F.xxhash64("_rep"), F.col("_blocks")))
    blocks = stage(
        numbered.groupBy(*cell_key, "_block").applyInPandas(
            packed,
            f"_group {group_type}, _size int, _cell int, _block string, _reached array<boolean>, "
            "_reps array<bigint>, _copies array<bigint>, _units binary",
        ),
        "vector-blocks",
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vectors of two blocks that have links there: their number, and the smallest id that they reach."""
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch["_size"][row].as_py()
                sides = []
                for side in "ab":
                    units = np.frombuffer(batch[f"_units_{side}"][row].as_buffer(), dtype=np.float64).reshape(-1, size)
                    sides.append((units, *(batch[f"{c}_{side}"][row].values.to_numpy() for c in ("_reps", "_copies"))))
                (ours, our_reps, our_copies), (theirs, their_reps, their_copies) = sides
                near = ours @ theirs.T >= min_cosine
                same_block = batch["_same"][row].as_py()
                if same_block:
                    np.fill_diagonal(near, False)
                left, right = near.any(axis=1), near.any(axis=0)
                if not left.any():
                    continue
                near = near[left][:, right]
                least, their_least = least_linked(near, our_reps[left], their_reps[right])
                found = [(our_reps[left], near @ their_copies[right], least)]
                if not same_block:
                    found.append((their_reps[right], our_copies[left] @ near, their_least))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["_rep", "_links", "_least"]
                )

    a, b = (blocks.select(*[F.col(c).alias(f"{c}_{side}") for c in blocks.columns]) for side in "ab")
    # A nested loop over pairs of partitions, as a shuffle would copy each block for every other one.
    pairs = a.join(
        b.hint("shuffle_replicate_nl"),
        (F.col("_group_a") == F.col("_group_b")) & (F.col("_size_a") == F.col("_size_b"))
        & (F.col("_block_a") <= F.col("_block_b"))
        & F.get("_reached_a", F.col("_cell_b")) & F.get("_reached_b", F.col("_cell_a")),
    ).select(
        F.col("_size_a").alias("_size"), (F.col("_block_a") == F.col("_block_b")).alias("_same"),
        *[f"{c}_{side}" for side in "ab" for c in ("_reps", "_copies", "_units")],
    )
    with batches_of(spark, PAIR_ROWS):
        found = stage(pairs.mapInArrow(linked, "_rep bigint, _links bigint, _least bigint"), "vector-links")
    reached = components(found.select("_rep", "_least"))
    per_vector = (
        found.groupBy("_rep")
        .agg(F.sum("_links").alias("_others"))
        .join(reached.withColumnRenamed("node", "_rep"), "_rep", "left")
    )
    links = F.coalesce("_others", F.lit(0)) + F.col("_copies") - 1
    of_distinct = distinct.join(per_vector, "_rep", "left").select(
        "_group", "_v", links.alias("_links"), F.coalesce("component", "_rep").alias("_component")
    )
    members = usable.join(of_distinct, ["_group", "_v"]).select("_id", "_links", "_component")
    alone = rows.filter("_id IS NULL OR _group IS NULL OR _v IS NULL").select(
        "_id", F.lit(0).cast("bigint").alias("_links"), F.col("_id").alias("_component")
    )
    return members.unionByName(alone).select(
        F.col("_id").alias(id_col),
        F.col("_links").alias("n_links"),
        F.col("_component").alias("component_id"),
        F.coalesce(F.col("_id") == F.col("_component"), F.lit(True)).alias("kept"),
    )
