"""Spark session configuration and shared storage for intermediate job results."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wattmill.sources.files import Folder

T = TypeVar("T")

# Static settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Runtime defaults that jobs apply to any session, unless the user has already set them.
JOB_DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Deduplication yields nearly one group per row, so the first-level hash map mostly misses.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Readings compress 20x; a larger input split would spill during aggregation.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Lower the open cost so that a split of this size can still pack many small input files.
    "spark.sql.files.openCostInBytes": "512k",
    # Spark's default Parquet timestamp type (INT96) has no statistics for skipping old rows.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A Python worker holds several copies of each Arrow batch outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
MAX_CONCURRENT_ACTIONS = 8
# Folders created by `stage` within the innermost `temporary_stages` block.
_STAGED_FOLDERS: ContextVar[list[Folder]] = ContextVar("staged")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("wattmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    return prepare_session(spark)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the job defaults and set the session time zone to UTC, which all sources use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    _apply_defaults(spark, JOB_DEFAULTS)
    return spark


def _apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for any config keys that the user has not set."""
    applied_keys = _apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for work that adaptive query execution cannot tune.

    Local mode uses one partition per core unless the user has set the shuffle partition count.
    """
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark) and spark.conf.get(conf_key, None) is None:
        return cores
    return max(cores, int(spark.conf.get(conf_key)))


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a session on a single machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wattmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique folder path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/wattmill-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint so that the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet under the checkpoint root and read them back.

    Unlike a checkpoint, the files give Spark accurate size statistics. A join broadcasts them only
    if they are small. Otherwise it shuffles both sides, so Spark can handle skew on the other side.
    """
    spark = rows.sparkSession
    staging_dir = new_run_folder(rows.sparkSession)
    if (staged_folders := _STAGED_FOLDERS.get(None)) is not None:
        staged_folders.append(Folder(spark, staging_dir))
    rows.write.parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete only the folders that `stage` created within this block.

    Write results before exiting, since DataFrames created in the block cannot be read afterwards.
    """
    staged_folders: list[Folder] = []
    token = _STAGED_FOLDERS.set(staged_folders)
    try:
        yield
    finally:
        _STAGED_FOLDERS.reset(token)
        for folder in staged_folders:
            folder.remove()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
