"""Merge fitted random forests and prune them to a minimum split size, which MLlib does not support."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wearwatch.runtime import new_scratch_path
from wearwatch.sources import files

# The maximum tree depth that MLlib supports, used in place of unlimited depth.
MAX_TREE_DEPTH = 30


class PruningSpec(NamedTuple):
    """Keeps the first ``trees`` trees, pruned at ``max_depth`` and at nodes with fewer than ``min_split`` rows."""

    trees: int
    max_depth: int
    min_split: int


def merge_forests(
    forests: Sequence[RandomForestClassificationModel],
) -> RandomForestClassificationModel:
    """Merge the trees of several forests into one model, preserving their order."""
    sc = SparkSession.active().sparkContext
    jvm_package = sc._jvm.org.apache.spark.ml.classification
    trees = [tree for forest in forests for tree in forest._java_obj.trees()]
    java_trees = sc._gateway.new_array(
        jvm_package.DecisionTreeClassificationModel, len(trees)
    )
    java_trees[:] = trees
    first = forests[0]
    java_model = jvm_package.RandomForestClassificationModel(
        first.uid, java_trees, first.numFeatures, first.numClasses
    )
    return RandomForestClassificationModel(
        java_model.set(java_model.numTrees(), len(trees))
    )


def prune_forest(
    forest: RandomForestClassificationModel, min_split: int
) -> RandomForestClassificationModel:
    """Turn nodes with fewer than ``min_split`` rows into leaves by unlinking their children in the saved node table."""
    spark = SparkSession.active()
    node = F.col("nodeData")
    leaf_node = node.withField("leftChild", F.lit(-1)).withField(
        "rightChild", F.lit(-1)
    )
    pruned_node = (
        F.when(node.rawCount < min_split, leaf_node).otherwise(node).alias("nodeData")
    )
    with files.OwnFolders(spark) as scratch:
        original_path, pruned_path = (
            scratch.claim(new_scratch_path(spark, "forest")) for _ in range(2)
        )
        forest.save(original_path)
        spark.read.parquet(f"{original_path}/data").select(
            "treeID", pruned_node
        ).write.parquet(f"{pruned_path}/data")
        for subdir in ("metadata", "treesMetadata"):
            files.copy(spark, f"{original_path}/{subdir}", f"{pruned_path}/{subdir}")
        return RandomForestClassificationModel.load(pruned_path)
