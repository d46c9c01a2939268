"""Cluster runtime helpers for shared scratch storage, materialization and concurrent jobs."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import wearwatch
from wearwatch.errors import WearwatchError
from wearwatch.sources.files import OwnFolders

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(wearwatch)

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Small row groups, with size checks starting at the first row, keep tables with very wide rows splittable.
_SCRATCH_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}
_NUMBER_TABLE_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.enable.dictionary": "false",
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise WearwatchError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="wearwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/wearwatch/{purpose}-{uuid.uuid4().hex}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class _SettingRefCounts(Counter):
    """Reference counts per session and config key. Pickles as an empty counter when serialized with a task."""

    def __init__(self) -> None:
        super().__init__()
        self.lock = threading.Lock()

    def __reduce__(self) -> tuple:
        return type(self), ()


_DEFAULTS_IN_USE = _SettingRefCounts()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` the caller has not configured until the last context using them, in any thread, exits."""
    with _DEFAULTS_IN_USE.lock:
        managed_keys = [
            key
            for key in settings
            if _DEFAULTS_IN_USE[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _DEFAULTS_IN_USE[spark, key] += 1
    try:
        yield
    finally:
        with _DEFAULTS_IN_USE.lock:
            for key in managed_keys:
                _DEFAULTS_IN_USE[spark, key] -= 1
                if not _DEFAULTS_IN_USE[spark, key]:
                    del _DEFAULTS_IN_USE[spark, key]
                    spark.conf.unset(key)


def stored(df: DataFrame, purpose: str, owner: OwnFolders | None = None) -> DataFrame:
    """Materialize a large result like :func:`checkpoint_frame`, but as compressed Parquet to allow column pruning.

    Upstream shuffle files are cleaned up right after the write, so a multi-step job only needs enough disk
    for its largest step. An optional ``owner`` can delete the table once it is no longer needed.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    if owner:
        owner.claim(path)
    with session_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.options(**_SCRATCH_TABLE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_numeric(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize narrow numeric rows like :func:`stored`, but without dictionary encoding for much faster writes."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.options(**_NUMBER_TABLE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized lookup table if its estimated size is within the limit.

    Larger tables get a sort-merge join hint, leaving adaptive query execution to handle skewed keys.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df.hint("merge")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown so that expensive columns are evaluated only once.

    A regular filter is pushed below the projection that parses the cells, repeating the parse for every column
    reference. Conditionally exploding a single-element array keeps the same rows and is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Return the same rows, with downstream operators compiled separately from upstream ones.

    Whole-stage codegen fuses a chain of row-level operators into one method. The JVM does not JIT-compile methods
    over 8,000 bytes, and interpreting them is several times slower.
    """
    return filter_without_pushdown(df, F.lit(True))


def map_concurrently(
    work: Callable[[Item], Result], items: Iterable[Item], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Jobs inherit the caller's job group and scheduler pool. Pending items are cancelled after a failure.
    """
    with_local_properties = inheritable_thread_target(SparkSession.active())
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [pool.submit(with_local_properties(work), item) for item in items]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables using :func:`map_concurrently`."""
    return map_concurrently(lambda step: step(), steps, len(steps))
