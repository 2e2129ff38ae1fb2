"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random directions, shifted and cut into
steps of one width; equal steps on all directions of a table put two vectors
into one bucket. Vectors within the wanted cosine share a bucket in at least
one of the tables with the probability that :func:`expected_recall` gives.
All pairs of a bucket are then compared exactly, a pair that shares several
tables only in the first of them. Equal vectors are one row with a count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcflow.llm.components import connected_components
from rcflow.llm.groups import bucket_groups
from rcflow.llm.staging import staged

#: Vectors of a bucket that one task compares with each other.
_GROUP = 1024


def expected_recall(cosine: float, tables: int, projections: int, width: float) -> float:
    """The chance that two vectors of this cosine share a bucket in one of the tables."""
    r = width / math.sqrt(max(1e-12, 2 - 2 * cosine))
    same = math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))
    return 1 - (1 - same**projections) ** tables


def _unit(rows: np.ndarray) -> np.ndarray:
    """The rows at length one, in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # else squares of very large or small numbers are lost
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hashed(tables: int, projections: int, width: float, seed: int):
    """A column function: for each vector the bucket in every table."""
    @F.pandas_udf("array<int>")
    def buckets(vectors: pd.Series) -> pd.Series:
        out = np.empty(len(vectors), object)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rng, some = np.random.default_rng([seed, int(size)]), np.flatnonzero(sizes == size)
            directions = rng.normal(size=(int(size), tables * projections))
            shifts = rng.uniform(0, width, tables * projections)
            factors = rng.integers(1, 1 << 62, projections, dtype=np.uint64) | np.uint64(1)
            steps = np.floor((_unit(np.stack(vectors.iloc[some])) @ directions + shifts) / width).astype(np.int64).astype(np.uint64)
            mixed = (steps.reshape(len(some), tables, projections) * factors).sum(2, dtype=np.uint64)
            mixed ^= mixed >> np.uint64(32)
            for i, row in zip(some, (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32).view(np.int32)):
                out[i] = row
        return pd.Series(out)

    return buckets


def _roots(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest that the links i-j lead to."""
    root, before = np.arange(n), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
    return root


class _Members:
    """The members of groups, as Arrow lists of structs, taken apart into numpy arrays."""

    def __init__(self, groups: pa.ListArray):
        self.present = groups.is_valid().to_numpy(zero_copy_only=False)
        self.ends, members = groups.offsets.to_numpy(), groups.values
        self.node, self.copies = (members.field(c).to_numpy() for c in ("node", "copies"))
        self.vectors, self.buckets = members.field("vector"), members.field("buckets")

    def take(self, k: int) -> tuple[np.ndarray, ...]:
        part = slice(self.ends[k], self.ends[k + 1])
        n = part.stop - part.start
        wide = lambda lists: lists[part].flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
        return self.node[part], self.copies[part], _unit(wide(self.vectors)), wide(self.buckets)


def _links(table: int, a: tuple, b: tuple | None, least: float) -> dict[str, np.ndarray]:
    """Links within a group (or between two parts of one) that no earlier table has shown.

    Per vector their number, copies counted, and a vector that all of its component in this group have in common.
    """
    i, j = np.nonzero(a[2] @ (a if b is None else b)[2].T >= least)
    if b is None:
        i, j, nodes, copies, buckets = i[i < j], j[i < j], a[0], a[1], a[3]
    else:
        j = j + len(a[0])
        nodes, copies, buckets = (np.concatenate((a[k], b[k])) for k in (0, 1, 3))
    new = np.ones(len(i), bool)
    for t in range(table):
        new &= buckets[i, t] != buckets[j, t]
    i, j = i[new], j[new]
    n = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
    some = np.flatnonzero(n)
    return {"node": nodes[some], "n": n[some].astype(np.int64), "other": nodes[_roots(i, j, len(nodes))[some]]}


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.9, tables: int = 24, projections: int = 10, width: float = 2.0,
                    seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows found whose cosine with this one is at
    least ``min_cosine``, in double precision; ``component_id`` is the smallest
    id reachable over links, the row's own included; ``kept`` marks rows that
    are their component's smallest. Every link found is exact. How many are
    found, :func:`expected_recall` tells: with the default settings 97 of 100
    pairs at a cosine of 0.9, and more of closer ones.

    Vectors that are null, empty or zero, or hold a null or a number that is not
    finite, link with nothing, and so do rows without an id. Vectors of
    different lengths don't link. Rows that repeat an id are rows of their
    own. An empty table gives an empty table.
    """
    vector = F.col(vector_col)
    if vectors.schema[vector_col].dataType.elementType.typeName() not in ("float", "double"):
        vector = vector.cast("array<double>")
    sound = (F.col(id_col).isNotNull() & (F.size(vector) > 0) & F.exists(vector, lambda x: x != 0)
             & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(F.coalesce(sound, F.lit(False)), vector).alias("vector"))
    node = F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("node")
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    distinct = staged(distinct.select(node, "least", "copies", "vector", _hashed(tables, projections, width, seed)("vector").alias("buckets")),
                      "distinct-vectors")
    spread = distinct.select("node", "copies", "vector", "buckets", F.size("vector").alias("size"),
                             F.posexplode("buckets").alias("table", "bucket"))
    groups = bucket_groups(spread, ["table", "bucket", "size"], _GROUP)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = _Members(batch["first"]), _Members(batch["second"])
            for k, table in enumerate(batch["table"].to_pylist()):
                found = _links(table, first.take(k), second.take(k) if second.present[k] else None, min_cosine)
                if len(found["node"]):
                    yield pa.RecordBatch.from_pydict(found)

    links = staged(groups.select("table", "first", "second").mapInArrow(linked, "node long, n long, other long"), "vector-links")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("node").agg(F.sum("n").alias("n"))
    known = (distinct.select("node", "least", "copies").join(counted, "node", "left").join(components, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(least, "component").select("node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.select("id", node).join(known, "node", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
