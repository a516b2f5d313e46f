"""Generate near-duplicate candidates with an LSH forest of MinHash signatures.

Each tree sorts documents by their signature read from a different offset, so adjacent documents
share the longest common prefix. A region is an LSH bucket: the documents that share a prefix of
length `min_depth`. In a sparse region, every pair of members is a candidate. In a dense region,
the prefix is extended until fewer than `leaf_size` neighbours remain.
Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search".
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from outlay.distributed.lookup import Lookup
from outlay.distributed.staging import self_contained, stage
from outlay.functions.formulas import named_exprs
from outlay.llm.corpus import map_texts
from outlay.llm.shingles import Similarity

# Number of tree levels below a region's root used to sort its members.
BRANCH_DEPTH = 12
# Size of the 1-bit MinHash sketch stored with each entry to prune dissimilar candidates.
SKETCH_BITS = 128
SKETCH_DEVIATIONS = 5.5
SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters. A document in at least `crowded_trees` dense regions is crowded."""

    trees: int = 32
    min_depth: int = 5
    leaf_size: int = 8
    crowded_trees: int = 2

    def miss_chance(self, similarity: float) -> float:
        """Return an upper bound on the probability of missing a pair with this similarity."""
        collision_prob = similarity**self.min_depth
        return sum(
            math.comb(self.trees, n_shared)
            * collision_prob**n_shared
            * (1 - collision_prob) ** (self.trees - n_shared)
            for n_shared in range(self.crowded_trees)
        )

    def max_distance(self, similarity: Similarity) -> int:
        """Return the largest Hamming distance expected between sketches of similar documents."""
        n_bits = min(SKETCH_BITS, self.trees * self.min_depth)
        mismatch_prob = (100 - similarity.percent) / 200
        stddev = math.sqrt(n_bits * mismatch_prob * (1 - mismatch_prob))
        return math.ceil(n_bits * mismatch_prob + SKETCH_DEVIATIONS * stddev)


def compute_signatures(
    texts: DataFrame, similarity: Similarity, forest: ForestConfig
) -> DataFrame:
    """Replace `text` with the size, digest, MinHash signature and sketch of its shingle set."""
    schema = "n_shingles long, set_digest binary, signature binary, sketch_0 long, sketch_1 long"
    return map_texts(texts, _make_signature_fn(similarity, forest), schema)


@self_contained
def shared_entries(nodes: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return one entry per `node` and tree, keeping only regions with multiple `members`."""
    prefix_bytes = 2 * forest.min_depth
    entries = nodes.selectExpr(
        "*", f"explode(sequence(0, {forest.trees - 1})) AS tree"
    ).select(
        *("node", "sketch_0", "sketch_1"),
        *named_exprs(
            region=f"xxhash64(tree, substring(signature, tree * {prefix_bytes} + 1, {prefix_bytes}))",
            branch=f"substring(signature, (tree + 1) * {prefix_bytes} + 1, {2 * BRANCH_DEPTH})",
        ),
    )
    region_sizes = (
        entries.groupBy("region")
        .agg(*named_exprs(members="count(*)"))
        .filter("members > 1")
    )
    return Lookup.build(region_sizes, ["region"], "members").attach(
        entries, spread_by="node"
    )


def find_prefix_neighbours(
    entries: DataFrame, forest: ForestConfig, max_distance: int
) -> DataFrame:
    """Return neighbour pairs (`node`, `other`) with sketch `distance` and a `sparse` region flag.

    Only dense regions are split across partitions, which keeps them from overloading one task.
    """
    is_dense = F.col("members") > forest.leaf_size

    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*overlap, batch])
            yield _pair_leaf_neighbours(
                rows, rows.num_rows - batch.num_rows, forest.leaf_size, max_distance
            )
            overlap = [rows.slice(max(rows.num_rows - forest.leaf_size, 0))]

    return (
        entries.repartitionByRange(
            "region", F.when(is_dense, F.struct("branch", "node"))
        )
        .sortWithinPartitions("region", "branch", "node")
        .mapInArrow(
            generate_pairs, "node long, other long, distance int, sparse boolean"
        )
    )


@self_contained
def spokes(entries: DataFrame, forest: ForestConfig) -> DataFrame:
    """Pair each crowded `node` with the hub (`other`) of each of its dense regions.

    The hub is the member with the highest `weight`, the total size of its dense regions across all
    trees. Among many variants of one text this is the original, to which they are all most similar.
    """
    node_window = "OVER (PARTITION BY node)"
    crowded_entries = stage(
        entries.filter(f"members > {forest.leaf_size}")
        .select(
            *("region", "node", "sketch_0", "sketch_1"),
            *named_exprs(
                weight=f"sum(members) {node_window}", trees=f"count(*) {node_window}"
            ),
        )
        .filter(f"trees >= {forest.crowded_trees}")
    )
    hubs = crowded_entries.groupBy("region").agg(
        *named_exprs(
            hub="max(struct(weight, -node, node, sketch_0, sketch_1))",
            members="count(*)",
        )
    )
    distance_expr = (
        "bit_count(sketch_0 ^ hub.sketch_0) + bit_count(sketch_1 ^ hub.sketch_1)"
    )
    return (
        Lookup.build(hubs, ["region"], "members")
        .attach(crowded_entries, spread_by="node")
        .select(
            "node",
            *named_exprs(other="hub.node", distance=distance_expr, weight="hub.weight"),
        )
        .filter("node != other")
        .distinct()
    )


def _make_signature_fn(
    similarity: Similarity, forest: ForestConfig
) -> Callable[[bytes], tuple]:
    n_hashes = forest.trees * forest.min_depth
    multipliers, offsets = np.random.default_rng(0).integers(
        2**32, size=(2, n_hashes, 1), dtype=np.uint32
    )
    multipliers |= 1

    def compute_signature(text: bytes) -> tuple:
        shingles = similarity.hashed_shingles(text)
        shingles_u32 = shingles.astype(np.uint32)
        minhashes = np.full(n_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles_u32), SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles_u32[start : start + SHINGLE_BATCH_SIZE]
            permuted += offsets
            np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
        signature = (minhashes * np.uint32(0x9E3779B1) >> 16).astype("<u2")
        sketch = (
            np.packbits(signature[:SKETCH_BITS] & 1)
            .tobytes()
            .ljust(SKETCH_BITS // 8, b"\0")
        )
        # The sort keys of the last trees wrap around to the start of the signature.
        wrapped_signature = np.resize(signature, n_hashes + BRANCH_DEPTH).tobytes()
        digest = xxh3_128_digest(shingles.tobytes())
        return (
            len(shingles),
            digest,
            wrapped_signature,
            *np.frombuffer(sketch, "<i8").tolist(),
        )

    return compute_signature


def _pair_leaf_neighbours(
    rows: pa.RecordBatch, n_overlap: int, leaf_size: int, max_distance: int
) -> pa.RecordBatch:
    """Pair each of the sorted `rows` after the first `n_overlap` with earlier rows in its leaf."""
    region_ids = rows["region"].to_numpy()
    node_ids = rows["node"].to_numpy()
    branches = np.frombuffer(b"".join(rows["branch"].to_pylist()), "<u2").reshape(
        -1, BRANCH_DEPTH
    )
    prefix_lengths = np.full((leaf_size, len(node_ids)), -1)
    for lag in range(1, leaf_size + 1):
        shared_levels = np.logical_and.accumulate(
            branches[lag:] == branches[:-lag], axis=1
        ).sum(axis=1)
        prefix_lengths[lag - 1, lag:] = np.where(
            region_ids[lag:] == region_ids[:-lag], shared_levels, -1
        )

    leaf_depth = prefix_lengths[-1] + 1
    pair_mask = prefix_lengths >= leaf_depth
    pair_mask[0] = prefix_lengths[0] >= 0
    pair_mask[:, :n_overlap] = False
    lag_indices, later_indices = np.nonzero(pair_mask)
    earlier_indices = later_indices - lag_indices - 1
    sketches = np.stack(
        [rows["sketch_0"].to_numpy(), rows["sketch_1"].to_numpy()]
    ).view(np.uint64)
    distances = np.bitwise_count(
        sketches[:, later_indices] ^ sketches[:, earlier_indices]
    ).sum(axis=0, dtype=np.int32)
    is_sparse = rows["members"].to_numpy()[later_indices] <= leaf_size
    pairs = {
        "node": node_ids[later_indices],
        "other": node_ids[earlier_indices],
        "distance": distances,
        "sparse": is_sparse,
    }
    return pa.record_batch(pairs).filter(distances <= max_distance)
