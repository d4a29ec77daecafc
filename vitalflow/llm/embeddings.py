"""Near-duplicate embeddings by hashing onto the E8 lattice.

Every vector is projected at random to eight dimensions, once per table, and
falls into the cell of the nearest E8 lattice point.  A close vector can lie
just across the border, so each vector also enters the nearest cell of the
lattice's other half.  Vectors that share any cell are compared by cosine in
double precision.  With the default tables, random pairs at cosine 0.9 share a
cell with probability 0.94, and pairs at 0.97 practically always.

Projections use whole numbers that sum exactly, so a vector has the same cells
wherever they are computed; a pair is counted in the first cell that it shares.
Equal vectors are compared once.  Cells with more than ``BLOCK`` vectors are cut
into blocks that meet pair by pair in separate tasks.

Vectors that are null, zero, or hold null or non-finite components link with
nothing, and vectors of different lengths do not link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.links import Groups
from vitalflow.llm.tables import connected_components, stored

TABLES = 12
#: Width of the projections: the larger, the finer the cells.
WIDTH = 0.8
BLOCK = 1024
SEED = 8
#: Vectors and projections are rounded to this fraction before they are multiplied.
UNIT = 2.0**20


def _nearest(points: np.ndarray, shift: float) -> np.ndarray:
    """The nearest points whose coordinates are whole numbers of even sum, plus ``shift``."""
    moved = points - shift
    whole = np.rint(moved)
    error = moved - whole
    odd = np.flatnonzero(whole.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    whole[odd, worst] += np.where(error[odd, worst] > 0, 1, -1)
    return whole + shift


def cells(vectors: np.ndarray) -> np.ndarray:
    """Cell numbers of unit ``vectors``: two for each table."""
    dims = vectors.shape[1]
    rng = np.random.default_rng([SEED, dims])
    rounded, found = np.rint(vectors * UNIT), []
    mix = rng.integers(1, 2**63, 8, np.uint64) | np.uint64(1)
    for table in range(TABLES):
        projection = np.rint(rng.normal(scale=WIDTH, size=(dims, 8)) * UNIT)
        points = rounded @ projection / UNIT**2
        for shift in (0.0, 0.5):
            corner = (2 * _nearest(points, shift)).astype(np.int64).view(np.uint64)
            number = (corner * mix).sum(axis=1, dtype=np.uint64) + np.uint64(table * 2 + (shift > 0) + 64 * dims)
            number ^= number >> np.uint64(31)
            found.append((number * np.uint64(0x9E3779B97F4A7C15)).view(np.int64))
    return np.column_stack(found)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of equal length as vectors of length one, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
            found = cells(unit_vectors(rows["vector"]))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * found.shape[1], pa.int32()),
                                             pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([rows["node"], lists], names=["node", "cells"])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell and pair of blocks, which arrive in order."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = [batch[name].to_numpy() for name in ("cell", "low", "high")]
        starts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        if held and len(batch) and any(batch[n][0] != held[-1][n][-1] for n in ("cell", "low", "high")):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip([0, *starts], [*starts, len(batch)]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _compare(threshold: float):
    """A function that finds the links of each bucket and counts those that no earlier cell has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches):
            if len(bucket) < 2:
                continue
            vectors = unit_vectors(bucket["vector"].combine_chunks())
            close = np.triu(vectors @ vectors.T >= threshold, 1)
            if bucket["low"][0] != bucket["high"][0]:
                block = bucket["block"].to_numpy()
                close &= block[:, None] != block[None]
            linked = np.flatnonzero(close.any(axis=0) | close.any(axis=1))
            if not len(linked):
                continue
            close = close[np.ix_(linked, linked)]
            cell, known = bucket["cell"][0].as_py(), cells(vectors[linked])
            earlier, at = np.unique(known, return_inverse=True)
            holds = np.zeros((len(linked), len(earlier)), np.float32)
            holds[np.arange(len(linked))[:, None], at.reshape(known.shape)] = 1
            holds = holds[:, earlier < cell]
            groups = Groups(len(linked))
            groups.join(*np.nonzero(close))
            first = close & (holds @ holds.T == 0)
            copies = bucket["n"].to_numpy()[linked]
            links = first @ copies + copies @ first
            node = bucket["node"].to_numpy()[linked]
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(node[groups.root])],
                                             names=["node", "links", "anchor"])

    return run


def _usable(vector: Column) -> Column:
    """Whether every component is a finite number and some are not zero."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))) & F.exists(
        vector, lambda x: x != 0)


def near_duplicates(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                    block: int = BLOCK) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` (the smallest id reachable) and ``kept``."""
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = F.coalesce(_usable(F.col("vector")), F.lit(False))
    distinct = rows.where(usable).groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    distinct = stored(distinct.select(F.monotonically_increasing_id().alias("node"), "*"), "vectors")
    entries = stored(distinct.select("node", "vector").mapInArrow(_cells_of, "node long, cells array<long>")
                     .select("node", F.explode("cells").alias("cell")), "cells")
    sizes = entries.groupBy("cell").count().where("count > 1").select(
        "cell", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = entries.join(sizes, "cell").select("cell", "node", own.alias("block"), other.alias("other")).select(
        "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node")
    keys = ["cell", "low", "high"]
    full = dealt.join(distinct.select("node", "vector", "n"), "node").repartition(*keys).sortWithinPartitions(*keys)
    found = stored(full.mapInArrow(_compare(threshold), "node long, links long, anchor long"), "vector_links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("anchor").alias("b")))
    rooted = distinct.join(roots, "node", "left").join(counts, "node", "left").select(
        "vector", "first", F.coalesce("root", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = rooted.join(least, "root").select("vector", "n_links", "component_id")
    result = rows.where(usable).join(linked, "vector").select("id", "n_links", "component_id").union(
        rows.where(~usable).select("id", F.lit(0).cast("long"), "id"))
    return result.select(F.col("id").alias(id_col), "n_links", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
