"""Mix sources to target weights using only DataFrame functions.

Each source's documents are ordered pseudorandomly by hash, and a running total of their sizes is computed across
tasks. The source is sampled in that order for as many epochs as needed and truncated exactly at its word budget.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.documents import (
    DOC_ID,
    WORD_PATTERN,
    wrap_rows,
    document_key,
    unwrap_rows,
    text_or_empty,
    word_count,
)
from wearwatch.operators.ordering import with_row_number, running_totals
from wearwatch.runtime import broadcast_if_small, checkpoint_frame, stored

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightAssigner = Callable[[DataFrame], DataFrame]


def round_robin_weights(weights: Sequence[float]) -> WeightAssigner:
    """Assign ``weights`` round-robin to the sources, sorted by code point with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_df = with_row_number(sources, [], [F.asc_nulls_last("source")], "place")
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[index]
        ).drop("place")

    return assign_weights


def weights_by_name(weights: dict[str, float], default: float = 0.0) -> WeightAssigner:
    """Look up weights by source name. Unlisted sources, including the null source, get ``default``."""
    weight_map = F.create_map(
        *[
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    weight = F.coalesce(
        F.try_element_at(weight_map.cast("map<string,double>"), "source"),
        F.lit(float(default)),
    )
    return lambda sources: sources.withColumn("weight", weight)


def _first_words(text: Column, count: Column) -> Column:
    suffix = F.element_at(F.split(text, F.lit(WORD_PATTERN), count.cast("int") + 1), -1)
    return F.left(text, F.length(text) - F.length(suffix))


def _split_total(total: Column, chunk_size: Column) -> Column:
    """Split a positive ``total`` into an array of full ``chunk_size`` values followed by any remainder."""
    return F.transform(
        F.sequence(total, F.lit(1), -chunk_size),
        lambda remaining: F.least(remaining, chunk_size),
    )


def _explode_into_chunks(df: DataFrame, chunk_size: Column) -> DataFrame:
    """Emit each ``row`` once per ``chunk_size`` of its ``taken`` words, and repartition the chunks across tasks."""
    chunks = df.select(
        "row",
        "size",
        F.posexplode(_split_total(F.col("taken"), chunk_size)).alias("lot", "taken"),
    )
    # Chunks are small until they are expanded, so AQE would coalesce them without an explicit partition count.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(n_partitions, "lot", "row.text").drop("lot")


@dataclass(frozen=True)
class Mixture:
    """Allocates ``volume`` times the corpus's word count to sources by weight, capping each at ``max_epochs``.

    Budget that a source cannot fill is redistributed to the others by weight. A null source is treated like any
    other, and a source without a positive weight contributes nothing.
    """

    weigh: WeightAssigner
    volume: float = 1.0
    max_epochs: float = 1.0
    source: str = "source"
    seed: int = 0
    lot_words: int = 1_000_000

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size`` in words, ``source_size``, ``target``, words ``taken`` and ``source`` per row.

        For each source, ``taken`` includes repeats and sums to the rounded target. It is 0 for texts without words.
        Duplicate rows are counted separately and sort next to each other, so the cutoff may fall between them.
        """
        plan_df = self._planned(docs)
        return plan_df.select(
            F.col("key.id").alias(DOC_ID),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, emitting a row each time it is sampled and dropping rows without words.

        In each source, the document that exhausts the budget is truncated after its last sampled word. Rows with
        the same id, text and source are represented by one of them. However many duplicates there are, their output
        copies are distributed across tasks in chunks of about ``lot_words`` words.
        """
        taken, size = F.col("taken"), F.col("size")
        allocations = (
            self._planned(docs)
            .filter(taken > 0)
            .groupBy(F.struct("key", "source").alias("slot"))
            .agg(F.max(size).alias("size"), F.sum(taken).alias("taken"))
        )
        join_key = F.struct(
            document_key().alias("key"), F.col(self.source).alias("source")
        )
        allocations = stored(allocations, "shares")
        df = (
            wrap_rows(docs, slot=join_key)
            .dropDuplicates(["slot"])
            .join(allocations, "slot")
            .drop("slot")
        )
        chunk_size = size * F.ceil(self.lot_words / size)
        if not allocations.filter(taken > chunk_size).isEmpty():
            df = df.filter(taken <= chunk_size).unionByName(
                _explode_into_chunks(df.filter(taken > chunk_size), chunk_size)
            )
        df = df.select("row", size, F.explode(_split_total(taken, size)).alias("words"))
        text, n_words = F.col("row.text"), F.col("words")
        return unwrap_rows(
            df, F.when(n_words < size, _first_words(text, n_words)).otherwise(text)
        )

    def _targets(self, sizes: DataFrame) -> DataFrame:
        """Compute each source's ``target`` by water-filling: its weight times a common level, up to its cap.

        Sources saturate in order of cap / weight. Each source gives a candidate level by assuming that only those
        before it are saturated. No candidate exceeds the true level and one equals it, so the maximum is used.
        """
        sources = checkpoint_frame(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        weight = F.greatest("weight", F.lit(0.0))
        cap = F.col("source_size") * float(self.max_epochs)
        cumulative_df = running_totals(
            self.weigh(sources).withColumn("full_at", F.try_divide(cap, weight)),
            [],
            [F.asc_nulls_last("full_at"), "source"],
            {"words": F.col("source_size"), "weight": weight},
        )
        allocated = (F.col("words_so_far") - F.col("source_size")) * float(
            self.max_epochs
        )
        active_weight = F.col("weight_total") - F.col("weight_so_far") + weight
        levels = F.when(
            weight > 0,
            F.try_divide(
                F.col("words_total") * float(self.volume) - allocated, active_weight
            ),
        )
        level = cumulative_df.agg(F.max(levels)).first()[0] or 0.0
        return cumulative_df.select(
            F.struct("source").alias("origin"),
            F.least(cap, weight * level).alias("target"),
        )

    def _planned(self, docs: DataFrame) -> DataFrame:
        size = F.col("size")
        source_size = F.col("source_size")
        sizes = docs.select(
            document_key().alias("key"),
            F.col(self.source).alias("source"),
            word_count(text_or_empty()).alias("size"),
        )
        sizes = stored(
            sizes.withColumn("copy", F.monotonically_increasing_id()), "sizes"
        )
        # ``copy`` only breaks ties between identical rows, so that a large group of duplicates can span tasks.
        sort_keys = ["draw", "key", "copy"]
        hashed_df = sizes.withColumn("draw", F.xxhash64(F.lit(self.seed), "key"))
        plan_df = (
            running_totals(hashed_df, ["source"], sort_keys, {"words": size})
            .withColumns(
                {"source_size": F.col("words_total"), "origin": F.struct("source")}
            )
            .join(broadcast_if_small(self._targets(sizes)), "origin")
        )
        budget = F.round("target").cast("long")
        epoch_size = F.greatest(source_size, F.lit(1))
        last_epoch_words = F.greatest(
            F.least(budget % epoch_size - (F.col("words_so_far") - size), size),
            F.lit(0),
        )
        return plan_df.withColumn(
            "taken",
            F.call_function("div", budget, epoch_size) * size + last_epoch_words,
        )
