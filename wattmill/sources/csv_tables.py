"""Read and write source tables as folders of CSV files, and load them into bronze tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from wattmill.functions.numeric import null_to_zero
from wattmill.session import prepare_session, run_concurrently
from wattmill.sources.files import Folder
from wattmill.sources.lakehouse import Lakehouse
from wattmill.sources.tables import SCHEMAS, column_types, read_table, table_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multi-line CSV files are not splittable, so keep exported files small.
ROWS_PER_FILE = 1_000_000
# Empty marker file indicating that CSV fields in the same folder may contain line breaks.
MULTI_LINE_MARKER = "_MULTI_LINE"


def write_csv(df: DataFrame, output_dir: str, mode: str = "error") -> None:
    """Write `df` as UTF-8 CSV files that round-trip through `read_csv`."""
    df.write.options(
        **_CSV_OPTIONS,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(output_dir, mode)
    Folder(df.sparkSession, output_dir).child(MULTI_LINE_MARKER).touch()


def read_csv(
    spark: SparkSession, location: str, schema: str, multi_line: bool | None = None
) -> DataFrame:
    """Read CSV files with a header, with or without byte-order mark, under a declared schema.

    Empty text and NaN become null. Two columns are added: `source_file`, and `rejected_text`,
    which holds the raw text of a record that does not fit the schema and is null otherwise.

    A record takes one line, so that many tasks can share a file, unless `multi_line` or a
    `MULTI_LINE_MARK` in the folder says otherwise.
    """
    prepare_session(spark)
    if multi_line is None:
        source = Folder(spark, location)
        multi_line = (
            not source.file_version() and source.child(MULTI_LINE_MARKER).exists()
        )
    nullify_templates = {
        "string": "nullif({0}, '') AS {0}",
        "double": "nanvl({0}, NULL) AS {0}",
    }
    select_exprs = [
        nullify_templates.get(type_name, "{0}").format(name)
        for name, type_name in column_types(schema).items()
    ]
    return (
        spark.read.schema(f"{schema}, rejected_text string")
        .options(
            **_CSV_OPTIONS,
            multiLine=multi_line,
            columnNameOfCorruptRecord="rejected_text",
        )
        .csv(location)
        .selectExpr(
            *select_exprs, "_metadata.file_path AS source_file", "rejected_text"
        )
    )


def load_csv_table(lakehouse: Lakehouse, location: str, name: str) -> DataFrame:
    """Overwrite `bronze.<name>` with valid CSV records and `quarantine.<name>` with malformed ones.

    Rejected records are counted during the bronze write, so clean files are parsed only once.
    """
    records = read_csv(lakehouse.spark, location, SCHEMAS[name])
    is_rejected = col("rejected_text").isNotNull()
    observation = Observation()
    valid_records = records.observe(
        observation, count_if(is_rejected).alias("rejects")
    ).filter(~is_rejected)
    bronze_table = lakehouse.replace(
        f"bronze.{name}", valid_records.drop("source_file", "rejected_text")
    )
    rejected_records = records.filter(is_rejected & lit(observation.get["rejects"] > 0))
    lakehouse.replace(f"quarantine.{name}", rejected_records)
    return bronze_table


def load_through_csv(
    lakehouse: Lakehouse, data_dir: str, table_names: Sequence[str]
) -> list[DataFrame]:
    """Export each source table as CSV to its own landing folder, then load it into bronze."""

    def export_and_load(name: str) -> DataFrame:
        landing_dir = lakehouse.folder(f"landing.{name}").location
        write_csv(read_table(lakehouse.spark, data_dir, name), landing_dir, "overwrite")
        return load_csv_table(lakehouse, landing_dir, name)

    return run_concurrently(
        lakehouse.spark, [partial(export_and_load, name) for name in table_names]
    )


def load_bronze(
    lakehouse: Lakehouse, data_dir: str, table_names: Sequence[str]
) -> list[DataFrame]:
    """Overwrite bronze tables from `<name>.parquet` in `data_dir`, falling back to `<name>.csv`."""
    spark = lakehouse.spark

    def load_table(name: str) -> DataFrame:
        if Folder(spark, table_path(data_dir, name)).exists():
            return lakehouse.replace(
                f"bronze.{name}", read_table(spark, data_dir, name)
            )
        return load_csv_table(lakehouse, f"{data_dir}/{name}.csv", name)

    return run_concurrently(spark, [partial(load_table, name) for name in table_names])


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls in `columns` over all rows."""
    return null_to_zero(
        F.sum(expr(" + ".join(f"int({column} IS NULL)" for column in columns)))
    )
