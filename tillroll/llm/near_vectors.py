"""Near copies among embedding vectors, by p-stable hashing and exact cosines.

Each table projects a normalised vector on random directions, shifts and
quantises the results, and files the vector under all of them together. Near
vectors fall into the same cells in some table with high probability; those that
do are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.dealing import deal_groups
from tillroll.llm.tables import stored

#: Tables, projections in each, and the width of a cell. A pair of cosine 0.95
#: (distance 0.32) shares a cell in some table with a chance above 0.99; unrelated
#: vectors share one table's cell with a chance below 1 in 1,000.
TABLES = 16
PROJECTIONS = 10
CELL = 2.0
#: Vectors that one task compares, and rows of the similarity matrix held at once.
GROUP_VECTORS = 20_000
SLICE_VECTORS = 500


@lru_cache(maxsize=8)
def _directions(size: int, tables: int, projections: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([size, tables, projections])
    return rng.standard_normal((size, tables * projections)), rng.uniform(0, CELL, tables * projections)


def normalised(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, unit vectors in double precision) for each length of vector."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    found = []
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        block = values[starts[rows][:, None] + np.arange(size)]
        block /= np.abs(block).max(axis=1, keepdims=True)
        found.append((rows, block / np.linalg.norm(block, axis=1, keepdims=True)))
    return found


def cells(vectors: pa.Array, tables: int, projections: int) -> np.ndarray:
    """The cell of every vector in every table, as a 32-bit hash."""
    out = np.zeros((len(vectors), tables), np.int32)
    mixer = np.random.default_rng(7).integers(1, 2**63, projections, np.uint64) | np.uint64(1)
    for rows, units in normalised(vectors):
        directions, shifts = _directions(units.shape[1], tables, projections)
        steps = np.floor((units @ directions + shifts) / CELL).astype(np.int64).view(np.uint64)
        mixed = (steps.reshape(len(rows), tables, projections) * mixer).sum(axis=2, dtype=np.uint64)
        mixed = (mixed + np.uint64(units.shape[1])) * np.uint64(0x9E3779B97F4A7C15)
        out[rows] = (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out


def _first_reached(near: np.ndarray) -> np.ndarray:
    """For every row of a symmetric link matrix, packed to bits, the first row it can reach."""
    size = len(near)
    root = np.full(size, -1)
    for at in np.flatnonzero(near.any(axis=1)):
        if root[at] >= 0:
            continue
        root[at], edge = at, np.array([at])
        while len(edge):
            reached = np.unpackbits(np.bitwise_or.reduce(near[edge], axis=0), count=size)
            edge = np.flatnonzero(reached.astype(bool) & (root < 0))
            root[edge] = at
    return root


def link_vectors(
    vectors: DataFrame,
    cosine: float = 0.95,
    tables: int = TABLES,
    projections: int = PROJECTIONS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_vectors: int = GROUP_VECTORS,
) -> DataFrame:
    """Groups vectors linked by a cosine of at least `cosine`.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (whether it is that one). A
    vector that is null, empty, zero or holds null or non-finite numbers links
    with nothing, nor do vectors of different length or without an id. Equal
    vectors are compared once. Repeated ids are separate vectors. Other columns
    are left out.

    With many more vectors, raise projections, and tables to keep the recall.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    distinct = rows.where(sound).groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filed = cells(batch.column("vector"), tables, projections)
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(filed.ravel()))],
                names=[*batch.schema.names, "cells"],
            )

    kind = rows.schema["vector"].dataType.simpleString()
    filed = stored(
        distinct.select("first", "copies", "vector").mapInArrow(
            file, f"first long, copies long, vector {kind}, cells array<int>"
        ),
        "vector-cells",
    )
    entries = filed.select("first", F.posexplode("cells").alias("number", "cell"))
    entries = entries.select("first", F.struct("number", "cell").alias("at"), F.lit(1).cast("long").alias("one"))
    filled = entries.groupBy("at").agg(F.count("*").alias("n")).where("n > 1").select("at")
    met = deal_groups(entries.join(filled, "at"), "at", "first", "one", group_vectors)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        first, copies = table.column("first").to_numpy(), table.column("copies").to_numpy()
        number, cell = table.column("number").to_numpy(), table.column("cell").to_numpy()
        every = np.stack(table.column("cells").to_numpy())
        block, home = table.column("block").to_numpy(), table.column("home").to_numpy()
        out = []
        for rows_of, units in normalised(table.column("vector").chunk(0)):
            order = np.lexsort((first[rows_of], cell[rows_of], number[rows_of]))
            key = number[rows_of[order]].astype(np.int64) << 32 | cell[rows_of[order]].view(np.uint32)
            heads = np.flatnonzero(np.diff(key, prepend=-1))
            for members in np.split(order, heads[1:]):
                if len(members) < 2:
                    continue
                at, unit = rows_of[members], units[members]
                links, n_links = np.zeros((len(at), -(-len(at) // 8)), np.uint8), np.zeros(len(at), np.int64)
                for start in range(0, len(at), SLICE_VECTORS):
                    near = unit[start : start + SLICE_VECTORS] @ unit.T >= cosine
                    np.fill_diagonal(near[:, start:], False)
                    rows, columns = near.any(axis=1), near.any(axis=0)
                    if not rows.any():
                        continue
                    links[start : start + len(near)] = np.packbits(near, axis=1)
                    own, other = at[start : start + len(near)][rows], at[columns]
                    near = near[np.ix_(rows, columns)]
                    near &= (block[own][:, None] != block[other]) | home[other]
                    for earlier in range(number[at[0]]):  # a pair counts in the first table where it meets
                        near &= every[own, earlier][:, None] != every[other, earlier]
                    n_links[start : start + len(rows)][rows] = near @ copies[other]
                root = _first_reached(links)
                linked = root >= 0
                out.append((first[at[linked]], first[at[root[linked]]], n_links[linked]))
        a, b, n = (np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 3
        return pa.table({"a": a, "b": b, "n": n})

    given = met.select("first", "at.*", "task", "block", "home").join(filed, "first")
    found = stored(given.groupBy("task").applyInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    reached = connected_components(found.select("a", "b"))
    groups = (
        distinct.join(counts, "first", "left")
        .join(reached, F.col("first") == F.col("node"), "left")
        .select(
            "vector",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    alone = rows.where(~sound).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    together = rows.where(sound).join(groups, "vector").select("vec_id", "n_links", "component_id")
    return together.unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
