"""Shared helpers for near-duplicate detection: tiled pairwise comparison of large groups, and connected components."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.runtime import checkpoint_frame

TILE_KEYS = ("group", "low_block", "high_block")


def assign_tiles(
    members_df: DataFrame, weight: Column, is_resolved: Column | None = None
) -> DataFrame:
    """Assign each ``node`` to the tiles in which it is compared with the other nodes of its ``group``.

    Each group is hash-partitioned into blocks with a total ``weight`` of about 1. A tile is a pair of blocks, so it
    stays small regardless of group size. Each node pair is compared in exactly one tile, either across two blocks
    or within a single block. Nodes flagged by ``is_resolved`` are only compared with unflagged nodes.
    """
    members_df = members_df.select(
        "group",
        "node",
        weight.alias("load"),
        (F.lit(False) if is_resolved is None else is_resolved).alias("settled"),
    )
    is_resolved, block, other_block = F.col("settled"), F.col("block"), F.col("partner")
    block_counts = {
        name: F.ceil(
            F.sum(F.when(condition, F.least("load", F.lit(1.0))).otherwise(0.0))
        ).alias(name)
        for name, condition in (
            ("settled_blocks", is_resolved),
            ("open_blocks", ~is_resolved),
        )
    }
    group_sizes_df = members_df.groupBy("group").agg(
        *block_counts.values(), F.count("*").alias("nodes")
    )
    group_sizes_df = checkpoint_frame(
        group_sizes_df.filter((F.col("nodes") > 1) & (F.col("open_blocks") > 0))
    )
    node_hash = F.xxhash64("node")
    node_block = F.when(
        is_resolved, -1 - F.pmod(node_hash, "settled_blocks")
    ).otherwise(F.pmod(node_hash, "open_blocks"))
    other_blocks = F.sequence(
        F.when(is_resolved, 0).otherwise(-F.col("settled_blocks")),
        F.col("open_blocks") - 1,
    )
    return (
        members_df.join(group_sizes_df, "group")
        .select(
            "group",
            "node",
            node_block.alias("block"),
            F.explode(other_blocks).alias("partner"),
        )
        .withColumns(
            {
                "low_block": F.least(block, other_block),
                "high_block": F.greatest(block, other_block),
            }
        )
        .select(*TILE_KEYS, "node", "block")
    )


def apply_per_tile(
    tiles_df: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to the rows of each tile."""
    return tiles_df.groupBy(*TILE_KEYS).applyInArrow(lambda tile: compare(tile), schema)


def tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a boolean mask of the pairs to compare."""
    block, low_block, high_block = (
        tile[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    left = np.flatnonzero(block == low_block)
    right = np.flatnonzero(block == high_block)
    return left, right, (left[:, None] < right) | (low_block[0] != high_block[0])


def local_roots(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges as row indices ``src`` and ``dst``."""
    node_ids, node_indices = np.unique(nodes, return_inverse=True)
    parent = np.arange(len(node_ids))
    src = node_indices[src]
    dst = node_indices[dst]
    while src.size:
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return node_ids[parent[node_indices]]


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``pairs_df`` is a two-column edge list. Large-star and small-star steps (Kiveris et al., 2014) reduce each
    component to a star in a number of rounds polylogarithmic in its size. Neighbours are only aggregated,
    never collected into lists, so nodes may have any degree.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("lowest")
    oriented_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("node"),
        F.least(*pairs_df.columns).alias("root"),
    )
    edges_df = checkpoint_frame(oriented_df.filter(node != root).distinct())
    while True:
        endpoints_df = edges_df.unionByName(
            edges_df.select(root.alias("node")), allowMissingColumns=True
        )
        node_stats_df = endpoints_df.groupBy("node").agg(
            F.min(root).alias("lowest"), F.count("*").alias("degree")
        )
        unconverged_df = checkpoint_frame(
            node_stats_df.filter(
                min_neighbour.isNotNull() & (F.col("degree") > 1)
            ).drop("degree")
        )
        if unconverged_df.isEmpty():
            return edges_df
        large_star_df = edges_df.join(
            unconverged_df.withColumnRenamed("node", "root"), "root", "left"
        )
        large_star_df = checkpoint_frame(
            large_star_df.select(node, F.coalesce(min_neighbour, root).alias("root"))
        )
        parents_df = checkpoint_frame(
            large_star_df.groupBy("node").agg(F.min(root).alias("lowest"))
        )
        relinked_node = F.when(root == min_neighbour, node).otherwise(root)
        edges_df = checkpoint_frame(
            large_star_df.join(parents_df, "node")
            .select(relinked_node.alias("node"), min_neighbour.alias("root"))
            .distinct()
        )


def with_component_leaders(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add a ``leader`` column holding the minimum ``first`` value in each node's connected component."""
    components_df = checkpoint_frame(
        nodes_df.join(roots_df, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    leaders_df = components_df.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("nodes")
    )
    joined_df = components_df.join(
        checkpoint_frame(leaders_df.filter(F.col("nodes") > 1).drop("nodes")),
        "root",
        "left",
    )
    return joined_df.withColumn("leader", F.coalesce("leader", "first")).drop("root")
