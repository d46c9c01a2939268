"""Tests that running totals, quantiles and splits stay exact when a group spans multiple blocks and tasks."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearwatch import runtime
from wearwatch.operators import ordering, splits
from wearwatch.operators.distributions import Distribution, value_counts


@pytest.fixture(params=["one block", "many blocks"])
def any_scale(request, monkeypatch, setting):
    """Run a test twice: once with the small-data query plans and once with the large-data plans."""
    if request.param == "many blocks":
        monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
        monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", -1)
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_running_totals_match_python_reference(spark, any_scale):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", None]), step, rng.randrange(9))
        for step in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, step int, amount int")
    totals_df = ordering.running_totals(
        df, ["key"], [F.desc("step")], {"sum": F.col("amount")}
    )
    expected = set()
    for key in ("hot", "a", None):
        group = [row for row in reversed(rows) if row[0] == key]
        sums = list(itertools.accumulate(row[2] for row in group))
        expected |= {
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group, sums)
        }
    assert {
        tuple(row)
        for row in totals_df.select(*df.columns, "sum_so_far", "sum_total").collect()
    } == expected


def test_row_number_orders_strings_by_code_point(spark, any_scale):
    texts = [
        "",
        "H",
        "L",
        "l",
        "M ",
        "é",
        "Ｚ",
        "😀",
        *[f"type {number}" for number in range(60)],
    ]
    numbered_df = ordering.with_row_number(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        [],
        ["text"],
        "n",
    )
    assert dict(numbered_df.select("n", "text").collect()) == dict(
        enumerate(sorted(texts), start=1)
    )


def test_box_statistics_match_numpy(spark, any_scale):
    rng = random.Random(2)
    groups = {
        "distinct": [1e9 + rng.lognormvariate(0, 1) for _ in range(301)],
        "tied": [0.1] * 200 + [float(rng.randrange(4)) for _ in range(100)],
        "four": [1.0, 2.0, 3.0, 4.0],
        "one": [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    counts_df = value_counts(
        spark.createDataFrame(rows, "name string, x double"), ["name"], "x"
    )
    box_stats = {
        row.name: row
        for row in Distribution(counts_df, ["name"]).box_statistics().collect()
    }
    for name, values in groups.items():
        stats = box_stats[name]
        inliers = [
            value for value in values if stats.lower_fence <= value <= stats.upper_fence
        ]
        assert [stats.q1, stats.q2, stats.q3] == pytest.approx(
            np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-14
        )
        assert stats.spread**2 / stats.value_count == pytest.approx(np.var(values))
        assert (stats.lower_whisker, stats.upper_whisker) == (
            min(inliers),
            max(inliers),
        )
        assert stats.outlier_count == len(values) - len(inliers)
    assert (
        box_stats["none"].value_count,
        box_stats["none"].q2,
        box_stats["none"].outlier_count,
    ) == (0, None, 0)


def classes(spark, num_rows):
    return spark.range(num_rows).withColumn(
        "falha_maquina", (F.col("id") % 31 == 0).cast("int")
    )


def held_out(split_df):
    return {
        row.id for row in split_df.filter("split = 'holdout'").select("id").collect()
    }


@pytest.mark.parametrize("count", [1, 6, 155, 12_000])
def test_stratified_split_holds_out_20_percent_of_each_class_rounded_up(spark, count):
    split_df = splits.stratified_split(classes(spark, count))
    sizes = split_df.groupBy("falha_maquina", "class_rows").agg(
        F.count("*"), F.count_if(F.col("split") == "holdout")
    )
    for _, class_rows, row_count, holdout_count in sizes.collect():
        assert (class_rows, holdout_count) == (row_count, math.ceil(row_count / 5))


@pytest.mark.parametrize("split", [splits.stratified_split, splits.random_split])
def test_splits_depend_on_seed_but_not_partitioning_or_id_order(spark, split):
    df = classes(spark, 12_000)
    holdout_ids = held_out(split(df))
    assert holdout_ids == held_out(
        split(df.repartition(5).sortWithinPartitions(F.desc("id")))
    )
    assert abs(len(holdout_ids) - 2400) <= 2 * math.sqrt(12_000)
    assert abs(
        sum(reading_id < 6000 for reading_id in holdout_ids) - 1200
    ) <= 2 * math.sqrt(6000)
    assert len(holdout_ids & held_out(split(df, seed=43))) < 600


def test_folds_are_balanced_within_each_class(spark):
    train_df = splits.stratified_split(classes(spark, 1003)).filter("split = 'train'")
    sizes = train_df.groupBy("falha_maquina", splits.fold_number(5)).count()
    for _, folds, spread in (
        sizes.groupBy("falha_maquina")
        .agg(F.count("*"), F.max("count") - F.min("count"))
        .collect()
    ):
        assert folds == 5 and spread <= 1


def test_random_split_rejects_out_of_range_holdout_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.random_split(classes(spark, 1), 1.0)
