"""Near-duplicate embeddings by a random-projection tree forest.

A tree splits the vectors again and again at the median along a random direction. Vectors
close to a split go to both sides, so that a close pair is seldom parted, and many trees with
their own directions catch the pairs that one tree parts. Only vectors in one leaf are compared.

The directions and medians are fitted on a bounded sample; every vector is then sent down every
tree. A leaf that holds many vectors is compared in blocks, so no group has to fit in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledgerline.llm.components import connected_components, pair_up_blocks, smallest_linked
from ledgerline.sources.sinks import cut_lineage


@dataclass
class Forest:
    """Trees as arrays over their nodes: leaves have no left child (-1)."""

    directions: np.ndarray
    medians: np.ndarray
    left: np.ndarray
    right: np.ndarray
    roots: list[int]
    spill: float

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves that they reach; a row has one leaf or more in each tree."""
        rows = np.tile(np.arange(len(vectors)), len(self.roots))
        nodes = np.repeat(np.array(self.roots), len(vectors))
        done_rows, done_nodes = [], []
        while len(rows):
            at_leaf = self.left[nodes] < 0
            done_rows.append(rows[at_leaf])
            done_nodes.append(nodes[at_leaf])
            rows, nodes = rows[~at_leaf], nodes[~at_leaf]
            past = np.einsum("ij,ij->i", vectors[rows], self.directions[nodes]) - self.medians[nodes]
            low, high = past <= self.spill, past >= -self.spill
            rows, nodes = np.concatenate([rows[low], rows[high]]), np.concatenate([self.left[nodes[low]], self.right[nodes[high]]])
        return np.concatenate(done_rows), np.concatenate(done_nodes)


def fit_forest(sample: np.ndarray, trees: int, leaf_rows: float, spill: float, seed: int = 7) -> Forest:
    """Split a sample of unit vectors until a node holds at most leaf_rows of them."""
    rng = np.random.default_rng(seed)
    directions, medians, left, right, roots = [], [], [], [], []

    def grow(rows: np.ndarray) -> int:
        node = len(left)
        direction = rng.standard_normal(sample.shape[1])
        direction /= np.linalg.norm(direction)
        past = sample[rows] @ direction
        median = float(np.median(past)) if len(rows) else 0.0
        directions.append(direction)
        medians.append(median)
        left.append(-1)
        right.append(-1)
        low, high = rows[past <= median], rows[past > median]
        if len(rows) > leaf_rows and len(low) and len(high):
            left[node] = grow(low)
            right[node] = grow(high)
        return node

    for _ in range(trees):
        roots.append(grow(np.arange(len(sample))))
    return Forest(np.array(directions), np.array(medians), np.array(left), np.array(right), roots, spill)


def embedding_duplicates(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
    trees: int = 8,
    spill: float = 0.02,
    leaf_rows: int = 1000,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Link vectors of equal label whose cosine (in double precision) is at least the given one.

    Returns one row per input row: the id, n_links (other vectors linked directly),
    component_id (the smallest id reachable over links) and kept (true where that is the id
    itself). Vectors link with nothing, and are kept, if they or their label are null, if they
    are zero or empty, or if they hold a null or non-finite component; so do rows with a null
    id. Vectors of different length do not link. Equal vectors are compared as one and counted
    each. Rows that repeat an id share a component. An empty table gives an empty result.

    The trees are fitted on sample_rows vectors at most. Leaves hold about leaf_rows vectors
    while the table has under leaf_rows * sample_rows / 8; for more, raise sample_rows.
    Vectors of another length than most in the sample are all compared with each other.
    """
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    ).withColumn("key", F.xxhash64("label", "vector"))
    usable = rows.where(
        """id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x <> 0)
        AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"""
    )
    distinct = usable.groupBy("key", "label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = cut_lineage(distinct, "vectors")
    forest = _fit(distinct, trees, leaf_rows, spill, sample_rows)
    placed = distinct.mapInArrow(_place(forest), StructType([*distinct.schema, *_PLACES]))
    groups = pair_up_blocks(placed, ["leaf", "label"], "key", leaf_rows).groupBy("leaf", "label", "first", "second")
    found = cut_lineage(groups.applyInArrow(_compare(cosine), "key long, id long, links long, lowest long"), "links")
    links = distinct.join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").select(
        "key", F.col("id").alias("first_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    linked = usable.select("key", "id").join(links, "key")
    components = connected_components(
        found.select("id", "lowest").union(linked.where("id <> first_id").select("id", "first_id")).toDF("a", "b")
    )
    alone = rows.join(usable.select("key").distinct(), "key", "left_anti").selectExpr("id", "0L AS links")
    return (
        linked.select("id", "links")
        .union(alone)
        .join(components, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("links").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.expr("component_id IS NULL OR component_id = id").alias("kept"),
        )
    )


_PLACES = [StructField("leaf", LongType()), StructField("leaves", ArrayType(LongType()))]


def _fit(vectors: DataFrame, trees: int, leaf_rows: int, spill: float, sample_rows: int) -> Forest:
    total = vectors.count()
    share = min(1.0, 0.9 * sample_rows / max(total, 1))
    found = [r.vector for r in vectors.sample(share, seed=7).select("vector").limit(sample_rows).collect()]
    width = Counter(map(len, found)).most_common(1)[0][0] if found else 1
    sample = np.array([v for v in found if len(v) == width], np.float64).reshape(-1, width)
    return fit_forest(_unit(sample), trees, max(8.0, leaf_rows * len(sample) / max(total, 1)), spill)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _stack(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _place(forest: Forest) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeat each vector for each leaf that it reaches, with the list of all of them."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = forest.directions.shape[1]
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
            same = np.flatnonzero(lengths == width)
            rows, leaves = forest.leaves(_unit(_stack(batch.column("vector").take(pa.array(same)), width)))
            other = np.flatnonzero(lengths != width)
            rows, leaves = np.concatenate([same[rows], other]), np.concatenate([leaves, -lengths[other].astype(np.int64)])
            order = np.lexsort((leaves, rows))
            rows, leaves = rows[order], leaves[order]
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(leaves, pa.int64()))
            out = [c.take(pa.array(rows)) for c in [*batch.columns, lists]]
            yield pa.RecordBatch.from_arrays([*out[:-1], pa.array(leaves, pa.int64()), out[-1]], [*batch.schema.names, "leaf", "leaves"])

    return place


def _compare(cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Links within one leaf: how many each vector has, and the smallest id that it reaches.

    A pair that shares several leaves counts in the first of them only.
    """

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id").combine_chunks()
        ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
        vectors = group.column("vector").combine_chunks()
        unit = _unit(_stack(vectors, len(vectors[0])))
        near = np.triu(unit @ unit.T >= cosine, 1)
        if group.column("first")[0] != group.column("second")[0]:
            near &= block[:, None] != block[None, :]
        left, right = np.nonzero(near)
        lists = group.column("leaves").to_pylist()
        leaf, most = group.column("leaf")[0].as_py(), max(map(len, lists))
        earlier = np.array([[x if x < leaf else None for x in row] + [None] * (most - len(row)) for row in lists], np.float64)
        links = np.zeros(len(ids), np.int64)
        for start in range(0, len(left), 50_000):
            a, b = left[start : start + 50_000], right[start : start + 50_000]
            new = ~(earlier[a][:, :, None] == earlier[b][:, None, :]).any(axis=(1, 2))
            np.add.at(links, a[new], copies[b[new]])
            np.add.at(links, b[new], copies[a[new]])
        root = smallest_linked(len(ids), left, right)
        told = (links > 0) | (root != np.arange(len(ids)))
        return pa.table({"key": group.column("key").to_numpy()[told], "id": ids[told], "links": links[told], "lowest": ids[root[told]]})

    return compare
