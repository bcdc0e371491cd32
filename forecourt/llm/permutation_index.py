"""Approximate maximum inner product search (MIPS) using a permutation index.

Based on Amato and Savino, "Approximate similarity search in metric spaces using inverted files"
(2008). Each vector is represented by a permutation, the ranked list of its nearest pivots, and is
added to each of those pivots' posting lists along with the pivot's rank. A query scans the posting
lists of its own nearest pivots to compute the Spearman footrule distance between permutations, then
reranks the closest candidates by inner product.

The index is hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster.
Every query block is searched against every shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from forecourt.llm.pivot_files import (
    SHARD_ARRAY_DTYPES,
    PivotShard,
    nearest_pivots,
    pad_or_truncate,
)
from forecourt.llm.sampling import bounded_sample
from forecourt.llm.tasks import prepare_tasks
from forecourt.workspace import checkpoint, write_scratch_table

_MAX_TASKS = 1 << 20


@dataclass(frozen=True)
class IndexConfig:
    """Index settings. Vectors are indexed by the nearest ``order_length`` sampled ``pivots``."""

    pivots: int = 2048
    order_length: int = 96
    rows_per_shard: int = 16_384
    queries_per_block: int = 16_384


@dataclass(frozen=True)
class PermutationIndex:
    """An index over ``(vec_id, embedding)`` rows. Build it with ``PermutationIndex.of``.

    Rows are dropped from both the index and the queries if the id is null, or if the vector is
    null, all zeros, or has a null or non-finite component. Shorter vectors are zero-padded. Rows
    are deduplicated by id, keeping the lexicographically largest vector. Other columns are ignored.
    """

    shards: DataFrame
    shard_count: int
    pivots: Broadcast[np.ndarray]
    shape: IndexConfig

    @classmethod
    def of(
        cls, embeddings: DataFrame, config: IndexConfig = IndexConfig(), seed: int = 0
    ) -> PermutationIndex:
        """Build the index. Only the bounded pivot sample is collected to the driver."""
        spark = embeddings.sparkSession
        prepare_tasks(spark)
        valid_df, n_rows = write_scratch_table(
            _filter_valid_embeddings(embeddings), "vectors"
        )
        sample = bounded_sample(
            valid_df.select("vector").distinct(), config.pivots, seed
        ).toArrow()
        pivots = spark.sparkContext.broadcast(
            _select_diverse_pivots(_to_padded_matrix(sample["vector"]))
        )

        def build_shard(key: tuple, shard_rows: pa.Table) -> pa.Table:
            shard_rows = shard_rows.sort_by("id")
            ids = shard_rows["id"].to_numpy()
            matrix = _to_padded_matrix(shard_rows["vector"])
            shard = PivotShard.of(ids, matrix, pivots.value, config.order_length)
            return pa.table({"shard": [key[0].as_py()], **shard.as_columns()})

        n_shards = max(1, math.ceil(n_rows / config.rows_per_shard))
        schema = ", ".join(
            ["shard long", *(f"{name} binary" for name in SHARD_ARRAY_DTYPES)]
        )
        keyed_df = valid_df.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)))
        shards = (
            keyed_df.repartition(2 * n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(build_shard, schema)
        )
        return cls(checkpoint(shards), n_shards, pivots, config)

    def search(
        self, queries: DataFrame, neighbours: int, rerank_factor: int = 16
    ) -> DataFrame:
        """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each neighbour.

        The score is the double-precision inner product. Ties are broken by smallest id, and a
        query's own id is excluded. Candidates are not capped: each shard reranks ``rerank_factor``
        times ``neighbours`` distinct vectors in footrule order, then doubles that depth until the
        results stop improving. The result is empty if there are no queries or no other rows.
        """
        pivots = self.pivots
        order_length = self.shape.order_length
        valid_df, n_queries = write_scratch_table(
            _filter_valid_embeddings(queries), "queries"
        )
        # The index is replicated per block, so use large blocks unless that leaves cores idle.
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            1,
            math.ceil(n_queries / self.shape.queries_per_block),
            n_cores // self.shard_count,
        )

        def search_shard(shard_row: pa.Table, block: pa.Table) -> pa.Table:
            hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            if len(shard_row) and len(block):
                shard = PivotShard.from_row(shard_row)
                vectors = _to_padded_matrix(block["vector"])
                permutations = nearest_pivots(vectors, pivots.value, order_length)
                vectors = pad_or_truncate(vectors, shard.vectors.shape[1])
                for query in zip(block["id"].to_pylist(), vectors, permutations):
                    ids, scores = shard.nearest(
                        *query, neighbours, rerank_factor * neighbours
                    )
                    hits.append((np.full(len(ids), query[0]), ids, scores))
            return pa.table(
                list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
            )

        # Work per group is not proportional to its byte size, so Spark must not coalesce partitions.
        n_partitions = min(2 * self.shard_count * n_blocks, _MAX_TASKS)
        shards_df = self.shards.withColumn("block", _explode_range(n_blocks))
        queries_df = valid_df.withColumn(
            "block", pmod(xxhash64("id", lit(1)), lit(n_blocks))
        )
        shard_groups, query_groups = (
            df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
            for df in (
                shards_df,
                queries_df.withColumn("shard", _explode_range(self.shard_count)),
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            shard_groups.cogroup(query_groups)
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= neighbours)
        )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    return (
        df.filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .select(col("vec_id").cast("long").alias("id"), vector.alias("vector"))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _select_diverse_pivots(sample: np.ndarray, max_cosine: float = 0.95) -> np.ndarray:
    """Return unit pivots, dropping near-duplicates of earlier ones that would crowd out others."""
    scaled = sample / np.abs(sample).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return unit_vectors[
        ~np.tril(unit_vectors @ unit_vectors.T > max_cosine, -1).any(axis=1)
    ]
