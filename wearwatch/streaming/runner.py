"""Shared streaming utilities: triggers, checkpoints and deduplication."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wearwatch.runtime import session_defaults

DEFAULT_INTERVAL = "5 seconds"

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
# Streaming state retains every key seen, so store it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that resumes from ``output_dir/checkpoint``.

    The query triggers every ``interval``. If that is None, it processes all available data and stops. State is
    stored in RocksDB unless the session configures another state store provider.
    """
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with session_defaults(spark, _ROCKSDB_STATE_SETTINGS):
        return triggered_writer.option(
            "checkpointLocation", f"{output_dir}/checkpoint"
        ).start()


def _first_in_batch(*keys: pa.Array) -> pa.Array:
    row_indices = np.arange(len(keys[0]))
    key_columns = {f"key_{index}": key for index, key in enumerate(keys)}
    first_rows = (
        pa.table({**key_columns, "row": row_indices})
        .group_by(list(key_columns), use_threads=False)
        .aggregate([("row", "min")])
    )
    return pa.array(np.isin(row_indices, first_rows["row_min"].to_numpy()))


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, however far apart the duplicates arrive.

    There is deliberately no watermark, as it would drop late rows and evict old keys; the state store
    holds only the keys. Streaming deduplication has no map-side step, so rows are first deduplicated
    within each Arrow batch to keep a hot key from overloading one task. Only the key columns leave
    the JVM.
    """
    is_first = F.arrow_udf(_first_in_batch, "boolean").asNondeterministic()
    return stream_df.filter(is_first(*keys)).dropDuplicates(list(keys))
