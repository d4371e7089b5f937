"""Write deliveries to a landing directory as text files and stream them back line by line."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

from wattmill.functions.numeric import null_to_zero
from wattmill.operators.projection import union_by_name
from wattmill.session import register_pickle_by_value, stage, get_parallelism
from wattmill.sources.files import Folder
from wattmill.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS

register_pickle_by_value(__name__)

# Longer files roll over into `1~<name>`, `2~<name>` and so on, so tasks can write in parallel.
LINES_PER_PART = 1_000_000
_PART_PREFIX = r"\A(\d{1,9})~"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Glob patterns cannot be negated, so this one spells out all names that do not end in `.csv`.
_NON_CSV_GLOB = "{*[!v],*[!s]v,*[!c]sv,*[!.]csv,v,sv,csv}"


def _escape_path_segment(name: Column) -> Column:
    """URL-encode a string as one path segment, preventing path traversal and hidden file names."""
    escaped = url_encode(name)
    for pattern, replacement in {
        r"\+": "%20",
        r"\*": "%2A",
        r"\A\.": "%2E",
        r"\A_": "%5F",
    }.items():
        escaped = regexp_replace(escaped, pattern, replacement)
    return escaped


def _unescape_path_segment(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _split_batches_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches sorted by `path` into slices that each contain a single path."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        run_ends = path_runs.run_ends.to_pylist()
        for path, start, end in zip(
            path_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield path, batch[start:end]


def _write_lines(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
    for index, batch in enumerate(batches):
        if index == 0:
            header = (
                batch["line_text"][0].as_py() if batch["is_header"][0].as_py() else ""
            )
            file.write(f"{header}\n".encode())
        records = (
            batch["line_text"].filter(pc.invert(batch["is_header"])).cast(pa.string())
        )
        if len(records):
            (joined,) = pc.binary_join(
                pa.ListArray.from_arrays([0, len(records)], records), "\n"
            )
            file.writelines([joined.as_buffer(), b"\n"])


def write_landing_files(
    lines: DataFrame, root: Folder, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write landing lines to `root/<folder>/<file_name>` from the executors.

    Spark's built-in writers cannot set file names. Each file is written to a hidden temporary
    path and then renamed, so a failed or duplicate task never exposes a partial file. Every part
    starts with a header line, which is blank if the part has no header.
    """
    root_uri = root.uri().replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for path, path_batches in groupby(
            _split_batches_by_path(batches), key=itemgetter(0)
        ):
            target_path = posixpath.normpath(f"{base_path}/{path}")
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
            file_system.create_dir(posixpath.dirname(target_path))
            with file_system.open_output_stream(temp_path) as file:
                _write_lines(file, (batch for _, batch in path_batches))
            file_system.move(temp_path, target_path)
        yield from ()

    part_index = floor((col("line_no") - 2) / lines_per_part)
    part_name = concat_ws(
        "~", when(part_index > 0, part_index), _escape_path_segment(col("file_name"))
    )
    # For a file named just `.csv`, escaping the leading dot would also remove its extension.
    extension_only_name = concat(greatest(part_index, lit(0)), lit("~.csv"))
    part_name = when(col("file_name") == ".csv", extension_only_name).otherwise(
        part_name
    )
    (
        lines.withColumn(
            "path", concat_ws("/", _escape_path_segment(col("folder")), part_name)
        )
        .repartition(get_parallelism(lines.sparkSession), "path")
        .sortWithinPartitions("path", "line_no", "line_id")
        .select("path", (col("line_no") == 1).alias("is_header"), "line_text")
        .mapInArrow(write_partition, "path string")
        .write.format("noop")
        .save(mode="append")
    )


def stream_csv_lines(spark: SparkSession, root: Folder) -> DataFrame:
    """Stream the lines of CSV files arriving under `root`, processing each file once.

    Non-CSV files are never opened, as they may be huge or unreadable. Each yields one row with a
    null `value`.
    """
    reader_options = {"recursiveFileLookup": True, **NO_FILE_AGE_LIMIT_OPTIONS}
    metadata_exprs = [
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
    ]
    csv_lines = spark.readStream.options(**reader_options).text(
        root.location, lineSep="\n", pathGlobFilter="*.csv"
    )
    non_csv_files = spark.readStream.options(**reader_options).load(
        root.location, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=_NON_CSV_GLOB
    )
    return union_by_name(
        [
            csv_lines.selectExpr(*metadata_exprs, "value"),
            non_csv_files.selectExpr(*metadata_exprs),
        ]
    )


def add_line_metadata(
    batch: DataFrame, root: Folder, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Derive `folder`, `file_name`, `line_no` and `line_text` for a `stream_csv_lines` micro-batch.

    Large files are read in blocks by multiple tasks. Lines are numbered within their block, then
    offset by the line counts of the preceding blocks. Every scan of the batch returns the same
    lines in the same order, so a first pass can count them and the lines need no sorting.
    """
    lines = batch.withColumn("read_order", monotonically_increasing_id())
    root_depth = urlsplit(root.uri()).path.rstrip("/").count("/")
    relative_path = regexp_replace(
        "path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{root_depth}}}/", ""
    )
    part_name = substring_index("relative", "/", -1)
    part_index = null_to_zero(
        regexp_extract(part_name, _PART_PREFIX, 1).try_cast("bigint")
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_metadata = stage(
        lines.groupBy("path", "block")
        .agg(count("*").alias("count"), F.min("read_order").alias("first_read"))
        .withColumn("relative", _unescape_path_segment(relative_path))
        .select(
            "path",
            "block",
            "first_read",
            _unescape_path_segment(regexp_replace("relative", r"/?[^/]*\z", "")).alias(
                "folder"
            ),
            _unescape_path_segment(regexp_replace(part_name, _PART_PREFIX, "")).alias(
                "file_name"
            ),
            (part_index * lines_per_part).alias("before_part"),
            null_to_zero(F.sum("count").over(preceding_window)).alias("before_block"),
        )
    )
    part_line_no = col("before_block") + col("read_order") - col("first_read") + 1
    line_no = when(part_line_no == 1, part_line_no).otherwise(
        col("before_part") + part_line_no
    )
    return lines.join(block_metadata, ["path", "block"]).select(
        "folder",
        "file_name",
        line_no.alias("line_no"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
