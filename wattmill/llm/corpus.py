"""Corpus table schemas and helpers shared by all operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit
from pyspark.sql.types import AtomicType, VariantType

from wattmill.session import prepare_session
from wattmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table with its declared schema."""
    return (
        prepare_session(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(table_path(data_dir, table_name))
    )


def text_or_empty(text_col: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text_col, lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs_df.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )


def sortable_columns(docs_df: DataFrame) -> list[str]:
    """Return the atomic, non-variant column names, for use as deterministic sort tie-breakers."""
    return [
        field.name
        for field in docs_df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]


def is_held_out(num_folds: int) -> Column:
    """Flag documents in the first of `num_folds` deterministic folds; false for a null `doc_id`."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(0)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder of {filename}, or set TOKENIZER_DIR.")
    return os.path.join(tokenizer_dir, filename)
