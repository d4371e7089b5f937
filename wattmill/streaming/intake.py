"""Incremental loading of source tables into streaming jobs.

A file stream discovers new source files and tracks processed ones in its checkpoint. Rows are
projected to the job's input columns and split by arrival order into staged partitions called
deliveries, one per micro-batch. Initial and incremental runs work alike for any number of files.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, floor, lit

from wattmill.operators.projection import union_by_name
from wattmill.session import default_settings, get_parallelism
from wattmill.sources.files import Folder
from wattmill.sources.tables import read_table, table_path, stream_table
from wattmill.streaming.job import StreamJob, for_each_batch, trigger

log = logging.getLogger(__name__)

DELIVERIES = 3
MIN_FILE_ROWS = 20_000
# Integer expressions that increase with arrival order. Site readings only have file row order.
_ARRIVAL_ORDER_EXPRS = {
    "device_events": "unix_micros(ingested_at)",
    "landing_lines": "line_id",
    "site_readings": "_metadata.row_index",
}
_DELIVERY_COLUMN = "delivery"
Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (identity transform)."""
    return rows


def consume_table(
    job: StreamJob,
    data_dir: str,
    table: str,
    every: str | None = None,
    prepare: Transform = unchanged,
) -> DataFrame:
    """Run `process_new_files` on a single table and return the job's result."""
    process_new_files(job, data_dir, {table: prepare}, every)
    return job.result()


def process_new_files(
    job: StreamJob,
    data_dir: str,
    tables: Mapping[str, Transform],
    every: str | None = None,
) -> None:
    """Stream unprocessed files through their table's transform and then through `job`.

    Each delivery contains a slice of every table. If `every` sets a trigger interval, such as
    `30 seconds`, the job polls for new files until it is stopped.
    """
    spark = job.lakehouse.spark
    intake_dir = _intake_folder(job)

    def union_sources(read_source: Callable[[str], DataFrame]) -> DataFrame:
        source_dfs = []
        for table, prepare in tables.items():
            df = prepare(read_source(table))
            input_cols = [column for column in job.inputs if column in df.columns]
            source_dfs.append(
                df.select(
                    *input_cols, expr(_ARRIVAL_ORDER_EXPRS[table]).alias(f"_{table}")
                )
            )
        return union_by_name(source_dfs)

    def replay_batch(batch_df: DataFrame, batch_id: int) -> None:
        replay(batch_df, job, 1 if every else DELIVERIES, f"arrival-{batch_id}")

    _validate_sources_unchanged(
        intake_dir, [Folder(spark, table_path(data_dir, name)) for name in tables]
    )
    stream_df = union_sources(
        lambda table: stream_table(spark, table_path(data_dir, table), table)
    )
    writer = for_each_batch(stream_df, replay_batch).trigger(**trigger(every))
    writer.start(
        checkpointLocation=intake_dir.child("files").location
    ).awaitTermination()
    if not job.checkpoint.exists():
        # No files have arrived yet, so run an empty batch to create the job's tables.
        replay(
            union_sources(lambda table: read_table(spark, data_dir, table)).limit(0),
            job,
            1,
            "start",
        )
    if not every:
        job.finish()


def replay(rows: DataFrame, job: StreamJob, deliveries: int, name: str) -> None:
    """Replay rows through a job in deliveries ordered by the columns not in `job.inputs`.

    Deliveries are moved into the job's input directory one at a time, and the job resumes from
    its checkpoint for each. An interrupted replay continues with the remaining deliveries, and a
    completed replay with the same `name` is not reprocessed.
    """
    intake_dir = _intake_folder(job)
    staging_dir = intake_dir.child(f"waiting/{name}")
    inbox_dir = intake_dir.child("inbox")
    input_df = rows.select(*job.inputs)
    delivered_dir = inbox_dir.child(name)
    is_resumed = staging_dir.is_committed()
    if not is_resumed:
        _split_into_deliveries(rows, job.inputs, staging_dir, deliveries)
    if not inbox_dir.exists() and not staging_dir.names(_DELIVERY_COLUMN):
        input_df.limit(0).write.parquet(
            staging_dir.child(f"{_DELIVERY_COLUMN}=0").location
        )

    def process_available_files() -> None:
        reader = job.lakehouse.spark.readStream.schema(input_df.schema)
        query = job.start(reader.parquet(inbox_dir.location, recursiveFileLookup=True))
        query.awaitTermination()
        state_operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        if dropped_count := sum(op.numRowsDroppedByWatermark for op in state_operators):
            log.warning(
                "%s dropped %d updates to intervals beyond its horizon",
                job.name,
                dropped_count,
            )

    if delivered_dir.exists():
        process_available_files()
    for delivery_id in staging_dir.partition_numbers(_DELIVERY_COLUMN):
        staging_dir.child(f"{_DELIVERY_COLUMN}={delivery_id}").move_into(delivered_dir)
        process_available_files()
    if not is_resumed:
        # Safe to delete: this call created these copies, and the job has committed all of them.
        delivered_dir.remove()


def _intake_folder(job: StreamJob) -> Folder:
    return job.lakehouse.folder(f"intake.{job.name}")


def _validate_sources_unchanged(intake_dir: Folder, sources: list[Folder]) -> None:
    """Raise if a source has been moved or rewritten since the first run.

    Files are tracked by path, so a moved file would be processed twice and a rewritten one skipped.
    """
    fingerprint = repr([(source.uri(), source.file_version()) for source in sources])
    marker_name = f"source-{hashlib.sha256(fingerprint.encode()).hexdigest()}"
    if intake_dir.names("source-") not in ([], [marker_name]):
        raise ValueError(
            f"The source of {intake_dir.location} has been moved or rewritten. Add new rows as further "
            "files to the folder of a table, or start again in a new output folder."
        )
    intake_dir.child(marker_name).touch()


def _split_into_deliveries(
    rows: DataFrame, kept: Sequence[str], target_dir: Folder, num_deliveries: int
) -> None:
    spark = rows.sparkSession
    delivery_id = lit(0)
    options = {}
    if num_deliveries > 1:
        order_cols = [
            col(name).cast("double") for name in rows.columns if name not in kept
        ]
        bound_exprs = [
            array(F.min(order_col), F.max(order_col)) for order_col in order_cols
        ]
        row_count, *bounds = rows.agg(count("*"), *bound_exprs).first()
        normalized_positions = [
            (order_col - lower) / (lit(upper).cast("double") - lower + 1)
            for order_col, (lower, upper) in zip(order_cols, bounds)
        ]
        delivery_id = floor(coalesce(*normalized_positions) * num_deliveries)
        # Limit file size so that each delivery has about one file per task.
        options = {
            "maxRecordsPerFile": max(
                MIN_FILE_ROWS, row_count // (num_deliveries * get_parallelism(spark))
            )
        }
    writer = rows.select(*kept, delivery_id.alias(_DELIVERY_COLUMN)).write.partitionBy(
        _DELIVERY_COLUMN
    )
    # Allow one concurrent writer per delivery so tasks can skip sorting before the write.
    with default_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_deliveries + 1)}
    ):
        writer.options(**options).parquet(target_dir.location, "overwrite")
