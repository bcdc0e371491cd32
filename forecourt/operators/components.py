"""Connected components by iterative graph contraction.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration merges every vertex into a connected vertex with a lower
hash, shrinking the graph by a constant factor. The iteration count is therefore logarithmic even
for a single long chain, and a fully contracted component needs no further work.

This implementation considers all vertices reachable through a task's edges, not just direct
neighbours. That avoids a long tail of iterations that each do very little work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from forecourt.operators.joins import Lookup
from forecourt.schemas import COUNT, build_schema
from forecourt.workspace import write_scratch_table

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of the undirected edges ``(a, b)``, ignoring self-loops.

    Returns ``(vertex, leader)``, where ``leader`` is an arbitrary member of the component that
    serves as the representative for all of its vertices.
    """
    edges, edge_count = write_scratch_table(_normalize_edges(edges), "edges")
    if not edge_count:
        return edges.toDF("vertex", "leader")

    mappings: list[Lookup] = []
    while edge_count:
        coalesced = edges.coalesce(math.ceil(edge_count / edges_per_task))
        # Repartition so that labels from a single input partition do not stay in a single task.
        candidates = _find_local_representatives(
            coalesced, edges_per_task, seed=len(mappings)
        ).repartition("vertex")
        leaders = candidates.groupBy("vertex").agg(
            min_by("leader", "hash").alias("leader")
        )
        mappings.append(Lookup(leaders, "vertex"))
        contracted = _relabel_vertices(
            _relabel_vertices(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        edges, edge_count = write_scratch_table(_normalize_edges(contracted), "edges")

    labels = mappings.pop()
    while mappings:
        previous = mappings.pop().table.toDF("vertex", "target")
        labels = Lookup(
            _relabel_vertices(previous, "target", labels).toDF("vertex", "leader"),
            "vertex",
        )
    return labels.table


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _relabel_vertices(df: DataFrame, column: str, leaders: Lookup) -> DataFrame:
    """Replace each vertex in ``column`` with its leader, if it has one."""
    joined = leaders.join(df, on=column)
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")


def _find_local_representatives(
    edges: DataFrame, chunk_size: int, seed: int
) -> DataFrame:
    """Map each vertex to the reachable vertex with the lowest ``hash``, per chunk of edges.

    The helpers are nested so they are pickled by value; executors do not need this package.
    """

    def find_roots(a: np.ndarray, b: np.ndarray, num_vertices: int) -> np.ndarray:
        root = np.arange(num_vertices)
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
            unmerged = root[a] != root[b]
            a, b = root[a[unmerged]], root[b[unmerged]]
        return root

    def label_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        endpoints = pa.concat_tables(
            pa.Table.from_struct_array(table[col]) for col in ("a", "b")
        )
        by_hash = endpoints.group_by(["hash", "vertex"]).aggregate([]).sort_by("hash")
        indices = pc.index_in(endpoints["vertex"], by_hash["vertex"]).to_numpy()
        leaders = by_hash.take(find_roots(*np.split(indices, 2), len(by_hash)))
        labels = {
            "vertex": by_hash["vertex"],
            "leader": leaders["vertex"],
            "hash": leaders["hash"],
        }
        return pa.table(labels).to_batches()

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield from label_chunk(chunk)
                chunk = []
        if chunk:
            yield from label_chunk(chunk)

    hashed_endpoints = (
        struct(
            xxhash64(lit(seed), col).alias("hash"), F.col(col).alias("vertex")
        ).alias(col)
        for col in ("a", "b")
    )
    vertex_type = edges.schema["a"].dataType
    schema = build_schema(vertex=vertex_type, leader=vertex_type, hash=COUNT)
    return edges.select(*hashed_endpoints).mapInArrow(label_partition, schema)
