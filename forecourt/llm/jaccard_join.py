"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplication: documents with identical shingle sets are collapsed into one representative.
2. Prefix filter: sets are bucketed into tiles, keyed by a size band and one of the set's rarest
   shingles. Similar sets are close in size and share one of those shingles (Bayardo, Ma and
   Srikant, "Scaling up all pairs similarity search", WWW 2007), so every match shares a tile.
3. Bitmap filter: within a tile, the Hamming distance between two hashed bitmaps gives an upper
   bound on the overlap (Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity
   joins", 2017).
4. Verification: the sorted shingle arrays of the remaining candidate pairs are intersected.

Shingles are compared by 58-bit hashes. For two texts of 20,000 words, the probability of a hash
collision is about one in a billion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    arrays_overlap,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from forecourt.llm.sampling import most_frequent
from forecourt.llm.shingles import RarityOrder, overlap, parity_bitmap, shingle_sets
from forecourt.llm.tasks import (
    map_partitions,
    map_slices,
    lengths_to_offsets,
    select_texts,
    sanitize_text,
)
from forecourt.operators.components import connected_components
from forecourt.operators.joins import Lookup
from forecourt.workspace import write_scratch_table

# Maximum number of frequent shingles to broadcast (16 bytes each). The selection only affects speed.
MAX_FREQUENT_SHINGLES = 250_000
# Each tile is split across tasks in blocks of about this many sets.
SETS_PER_BLOCK = 500

_TILES_RECALLED = 4
_COARSE_BITMAP_WORDS = 4
_MIN_REPEATS_PER_SLICE = 3
_COUNTING_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-word shingles reach ``percent`` Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80
    bits_per_difference: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the percentage is 1 to 100."
            )
        if self.bits_per_difference < 1:
            raise ValueError(
                "A bitmap needs at least one bit per shingle that may differ."
            )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees an overlap with any matching set's prefix."""
        return min(size, size * (100 - self.percent) // 100 + 1)

    def bitmap_bits(self, size: int) -> int:
        """Return a power-of-two bitmap width that grows with the set size to avoid saturation."""
        min_bits = self.bits_per_difference * self.prefix_length(size)
        return max(64 * _COARSE_BITMAP_WORDS, 1 << min_bits.bit_length())

    def allows(self, diff_size: Column) -> Column:
        """Check if sets of ``size_a`` and ``size_b`` match, given their symmetric difference size."""
        total_size = col("size_a") + col("size_b")
        return (100 + self.percent) * diff_size <= (100 - self.percent) * total_size


class JaccardJoin:
    """A Jaccard similarity self-join of ``docs`` (``doc_id``, ``text``).

    Texts are never truncated. A null text or one without words has an empty shingle set and matches
    nothing. Repeated rows count as duplicates and are all returned. A null ``doc_id`` sorts last.
    Empty input yields empty results. Other columns do not affect matching.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> None:
        self._docs, self._similarity = docs, similarity
        self._texts = select_texts(docs, _row_key().alias("row_key"))
        self._rows = _materialize(
            _compute_profiles(self._texts, similarity), "profiles"
        )
        self._sets = _materialize(_distinct_sets(self._rows), "sets")
        self._tiles = _materialize(self._shared_tiles(), "tiles")

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``representative_id``.

        The representative is the smallest id among documents with the same shingle set.
        """
        return self._rows_with_first(self._sets).select(
            "doc_id", "n_shingles", col("first.doc_id").alias("representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching representatives: ``doc_id_a <= doc_id_b``, ``shared`` and ``jaccard``.

        A near-duplicate cluster has quadratically many pairs; ``components`` avoids listing them.
        """
        singleton_components = self._tiles.withColumn("side", col("node"))
        edges = self._verified(self._compare_in_blocks(singleton_components))
        matches = _join_pair_nodes(edges, self._sets.select("node", "first"))
        return matches.select(
            least("first_a", "first_b")["doc_id"].alias("doc_id_a"),
            greatest("first_a", "first_b")["doc_id"].alias("doc_id_b"),
            "shared",
            expr("shared / (size_a + size_b - shared)").alias("jaccard"),
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

        The component id is the smallest id in the row's connected component.
        """
        return self._rows_with_first(self._first_of_component()).select(
            "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
        )

    def one_per_component(self) -> DataFrame:
        """Deduplicate ``docs``, keeping the full row with the smallest id in each component.

        If several rows have the same id and text, only one is kept.
        """
        labelled = self._rows_with_first(self._first_of_component())
        representative_keys = _materialize(
            labelled.select("first.row_key").distinct(), "keepers"
        )
        rows = self._docs.select(_row_key().alias("row_key"), struct("*").alias("row"))
        return (
            rows.dropDuplicates(["row_key"])
            .join(representative_keys, "row_key", "semi")
            .select("row.*")
        )

    def _rows_with_first(self, sets: DataFrame) -> DataFrame:
        """Add each row's representative as ``first``. A row with an empty set represents itself."""
        rows = self._rows.select(
            "doc_id", "n_shingles", "digest", _row_sort_key().alias("own")
        )
        joined = rows.join(sets.select("digest", "first"), "digest", "left")
        return joined.withColumn("first", coalesce("first", "own"))

    def _shared_tiles(self) -> DataFrame:
        """Return the postings (``node``, ``rarer``, ``anchor``) of tiles with more than one set.

        ``rarer`` counts the set's shingles that are rarer than the tile's, and the anchor is the
        set with the lowest count. Among near duplicates, that is the one with the fewest edits,
        which most of the others match.
        """
        # Bands group sizes by bit length. A set is also indexed in the bands of any larger match.
        max_match_size = expr(f"size * 100 div {self._similarity.percent}")
        bands = sequence(length(F.bin("size")), length(F.bin(max_match_size)))
        postings = (
            self._sets.select("node", "prefix", explode(bands).alias("band"))
            .select("node", "band", posexplode("prefix").alias("rarer", "shingle"))
            .select("node", "rarer", xxhash64("band", "shingle").alias("tile"))
        )
        anchor = min_by("node", "rarer").alias("anchor")
        tiles = postings.groupBy("tile").agg(anchor, count("*").alias("sets"))
        shared_tiles = _materialize(
            tiles.filter(col("sets") > 1).drop("sets"), "anchors"
        )
        return postings.join(shared_tiles, "tile")

    def _first_of_component(self) -> DataFrame:
        """Map each ``digest`` to its component's ``first`` row without enumerating all edges.

        Each set is first compared with the anchors of its tiles, which connects most of a
        near-duplicate cluster in linear time. A second pass only compares sets not yet connected.
        """
        non_anchors = self._tiles.filter(col("node") != col("anchor"))
        anchor_pairs = non_anchors.select("anchor", "node").toDF("a", "b").distinct()
        initial_components = connected_components(
            self._verified(anchor_pairs).select("a", "b")
        )

        postings = non_anchors.join(
            initial_components.toDF("node", "leader"), "node", "left"
        )
        postings = postings.select(
            "tile", "node", "rarer", coalesce("leader", "node").alias("side")
        )
        cross_edges = self._verified(
            self._compare_in_blocks(_materialize(postings, "sides"))
        )
        components = connected_components(
            cross_edges.select("a", "b").union(initial_components)
        ).toDF("node", "leader")

        sets = self._sets.select("node", "digest", "first")
        members = _materialize(sets.join(components, "node", "left"), "members")
        connected = members.filter(col("leader").isNotNull())
        representatives = _materialize(
            connected.groupBy("leader").agg(F.min("first").alias("first")), "firsts"
        )
        singletons = members.filter(col("leader").isNull()).select("digest", "first")
        return (
            connected.drop("first")
            .join(representatives, "leader")
            .select("digest", "first")
            .union(singletons)
        )

    def _compare_in_blocks(self, postings: DataFrame) -> DataFrame:
        """Return cross-component pairs ``a < b`` that share a tile and pass the cheap filters.

        ``side`` identifies a set's current component. Sets outside a tile's largest component probe
        every block of the tile, so the largest component is never compared with itself and no task
        processes an entire large tile. Similar sets share many tiles, so each posting includes its
        set's previous few tiles, and pairs that share one of those are skipped.
        """
        component_sizes = postings.groupBy("tile", "side").count()
        tiles = component_sizes.groupBy("tile").agg(
            F.max(struct("count", "side"))["side"].alias("largest_side"),
            ceil(F.sum("count") / SETS_PER_BLOCK).alias("blocks"),
            count("*").alias("sides"),
        )
        multi_component_tiles = _materialize(
            tiles.filter(col("sides") > 1), "contested"
        )
        rarity_window = Window.partitionBy("node").orderBy("rarer", "tile")
        lookback_window = rarity_window.rowsBetween(-_TILES_RECALLED, -1)
        # Long texts have many tiles and large bitmaps, so replicate only a folded bitmap per tile.
        coarse_bitmap = _fold_bitmap(col("bitmap"), lit(_COARSE_BITMAP_WORDS)).alias(
            "coarse"
        )
        entries = (
            postings.join(multi_component_tiles, "tile")
            .withColumn("earlier", collect_list("tile").over(lookback_window))
            .join(self._sets.select("node", "size", coarse_bitmap), "node")
        )

        def alias_columns(suffix: str) -> list[Column]:
            columns = "side", "rarer", "earlier", "size", "coarse"
            aliased = (col(column).alias(f"{column}_{suffix}") for column in columns)
            return [col("tile"), col("node").alias(suffix), *aliased]

        is_probe = col("side") != col("largest_side")
        all_blocks = explode(sequence(lit(0).cast("long"), col("blocks") - 1))
        probes = entries.filter(is_probe).select(
            *alias_columns("a"), all_blocks.alias("block")
        )
        block_id = pmod(xxhash64("node"), col("blocks"))
        members = entries.select(
            *alias_columns("b"), block_id.alias("block"), is_probe.alias("probes_too")
        )
        return (
            probes.join(members, ["tile", "block"])
            .filter("side_a != side_b AND (a < b OR NOT probes_too)")
            .filter(
                self._quick_bounds_allow_link()
                & ~arrays_overlap("earlier_a", "earlier_b")
            )
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )

    def _quick_bounds_allow_link(self) -> Column:
        """Build a predicate combining the positional, size and coarse bitmap filters.

        Spark compiles it into the join, so most pairs are never materialised. In the tile of a
        pair's rarest shared shingle, all rarer shingles are in the symmetric difference.
        """
        xor_words = (
            _xor(col("coarse_a")[n], col("coarse_b")[n])
            for n in range(_COARSE_BITMAP_WORDS)
        )
        rarer_count = col("rarer_a").cast("long") + col("rarer_b")
        size_diff = F.abs(col("size_a") - col("size_b"))
        return self._similarity.allows(
            greatest(rarer_count, size_diff, sum(map(bit_count, xor_words)))
        )

    def _bitmaps_allow_link(self) -> Column:
        bitmap_a = col("bitmap_a")
        bitmap_b = col("bitmap_b")
        num_words = least(F.size(bitmap_a), F.size(bitmap_b))
        xor_words = zip_with(
            _fold_bitmap(bitmap_a, num_words), _fold_bitmap(bitmap_b, num_words), _xor
        )
        hamming_distance = aggregate(
            xor_words, lit(0).cast("long"), lambda acc, x: acc + bit_count(x)
        )
        size_filter = self._similarity.allows(F.abs(col("size_a") - col("size_b")))
        return size_filter & self._similarity.allows(hamming_distance)

    def _shingles_of(self, nodes: DataFrame) -> DataFrame:
        """Recompute sorted shingle arrays for ``nodes`` on demand, since few sets need them."""
        shingle_words = self._similarity.shingle_words

        def compute_shingles(batch: pa.RecordBatch) -> dict:
            sets = shingle_sets(batch["text"], shingle_words)
            return {
                "node": batch["node"],
                "shingles": [shingles.tobytes() for shingles in sets],
            }

        node_lookup = Lookup(
            self._sets.join(nodes, "node").select("node", "first.row_key"), "row_key"
        )
        texts = (
            node_lookup.join(self._texts, "inner")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        return _materialize(
            map_slices(texts, compute_shingles, "node long, shingles binary"),
            "shingles",
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs by full bitmap, then exact similarity, adding sizes and a ``shared`` count."""

        def compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                shingles_a, shingles_b = (
                    [
                        np.frombuffer(value.as_buffer(), np.uint64)
                        for value in batch[column]
                    ]
                    for column in ("shingles_a", "shingles_b")
                )
                yield {
                    "a": batch["a"],
                    "b": batch["b"],
                    "size_a": list(map(len, shingles_a)),
                    "size_b": list(map(len, shingles_b)),
                    "shared": list(map(overlap, shingles_a, shingles_b)),
                }

        pairs_with_bitmaps = _join_pair_nodes(
            pairs, self._sets.select("node", "size", "bitmap")
        )
        pairs = _materialize(
            pairs_with_bitmaps.filter(self._bitmaps_allow_link()).select("a", "b"),
            "candidates",
        )
        nodes = pairs.select(explode(array("a", "b")).alias("node")).distinct()
        schema = "a long, b long, size_a long, size_b long, shared long"
        overlaps = map_partitions(
            _join_pair_nodes(pairs, self._shingles_of(nodes)), compute_overlaps, schema
        )
        return overlaps.filter(
            self._similarity.allows(expr("size_a + size_b - 2 * shared"))
        )


def _materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table and return that table.

    Spark can split skewed keys when joining to a table, but not when joining to an aggregate.
    """
    return write_scratch_table(df, f"jaccard-{name}")[0]


def _xor(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(second)


def _fold_bitmap(bitmap: Column, words: Column) -> Column:
    """XOR-fold a bitmap to at most ``words`` words, giving the same set's bitmap at that width."""

    def xor_chunk(acc: Column, start: Column) -> Column:
        return zip_with(acc, F.slice(bitmap, start, words), _xor)

    starts = sequence(words + 1, F.size(bitmap), words)
    folded = aggregate(starts, F.slice(bitmap, 1, words), xor_chunk)
    return when(F.size(bitmap) > words, folded).otherwise(bitmap)


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the columns of ``nodes`` to the pairs ``(a, b)``, suffixed ``_a`` and ``_b``."""
    for endpoint in "ab":
        pairs = pairs.join(
            nodes.toDF(endpoint, *(f"{name}_{endpoint}" for name in nodes.columns[1:])),
            endpoint,
        )
    return pairs


def _row_key() -> Column:
    """Build a join key that identifies a row's text even when ids are null or duplicated.

    The type matches the one read back from Parquet, as a cast in the join would add a shuffle.
    """
    return struct("doc_id", xxhash64(sanitize_text())).cast(
        "struct<id: long, hash: long>"
    )


def _row_sort_key() -> Column:
    """Build a sort key that orders rows by id, with nulls last."""
    return struct(col("doc_id").isNull().alias("anonymous"), "doc_id", "row_key")


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Return each distinct non-empty set's smallest ``node``, ``first`` row and profile."""
    return (
        rows.filter(col("n_shingles") > 0)
        .groupBy("digest", col("n_shingles").alias("size"))
        .agg(
            F.min("node").alias("node"),
            F.min(_row_sort_key()).alias("first"),
            *(any_value(name).alias(name) for name in ("bitmap", "prefix")),
        )
    )


def _build_rarity_order(texts: DataFrame, shingle_words: int) -> RarityOrder:
    """Build a global rarity order by summing the counts of shingles that recur within a slice."""

    def count_frequent_shingles(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"].unique(), shingle_words)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        is_frequent = counts >= _MIN_REPEATS_PER_SLICE
        return {
            "shingle": shingles[is_frequent].view(np.int64),
            "count": counts[is_frequent],
        }

    schema = "shingle long, count long"
    partial_counts = map_slices(
        texts.select("text"),
        count_frequent_shingles,
        schema,
        size=_COUNTING_SLICE_BYTES,
    )
    counts = _materialize(
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")),
        "recurring",
    )
    top_shingles = most_frequent(counts, MAX_FREQUENT_SHINGLES)
    shingles = top_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return RarityOrder(shingles[order], top_shingles["count"].to_numpy()[order])


def _compute_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's ``node`` id, set size, 128-bit digest, bitmap and rarest shingles."""
    shingle_words = similarity.shingle_words
    broadcast_order = texts.sparkSession.sparkContext.broadcast(
        _build_rarity_order(texts, shingle_words)
    )

    def profile_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], shingle_words)
        prefixes = [
            broadcast_order.value.first(s, similarity.prefix_length(len(s)))
            for s in sets
        ]
        offsets = lengths_to_offsets(list(map(len, prefixes)))
        return {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "n_shingles": list(map(len, sets)),
            "digest": list(map(xxhash.xxh3_128_digest, sets)),
            "bitmap": [parity_bitmap(s, similarity.bitmap_bits(len(s))) for s in sets],
            "prefix": pa.ListArray.from_arrays(
                offsets, np.concatenate(prefixes).view(np.int64)
            ),
        }

    schema = (
        "doc_id long, row_key struct<id: long, hash: long>, n_shingles long, digest binary, "
        "bitmap array<long>, prefix array<long>"
    )
    return map_slices(texts, profile_batch, schema).withColumn(
        "node", monotonically_increasing_id()
    )
