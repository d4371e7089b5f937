"""Five-stage pipeline that turns raw documents into a source-mixed stream of token IDs.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Outputs are written to Parquet and read back, so losing an executor recomputes at most part of a stage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    size,
    spark_partition_id,
)

from wattmill.llm import pfair, pieces, simhash
from wattmill.llm.corpus import read_corpus_table, resolve_tokenizer_path
from wattmill.llm.jobs import PIECE_MODEL
from wattmill.llm.language import LanguageProfiles
from wattmill.llm.quality import QualityModel
from wattmill.session import new_run_folder, prepare_session, temporary_stages
from wattmill.sources.files import Folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match no language in the corpus, such as those without letters."""
    docs = _select_document_columns(spark, docs)
    return docs.filter(LanguageProfiles.learn(docs).identify("text")["recognised"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the base rules or the model trained on the `labels` table."""
    docs = _select_document_columns(spark, docs)
    model = QualityModel.learn(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.judge("text")["kept"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster."""
    return simhash.drop_near_duplicates(
        _select_document_columns(spark, docs), shingle_words=3, max_distance=3
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave documents in training order, oversampling small sources to their target weights."""
    return pfair.mix_sources(_select_document_columns(spark, docs)).select(
        *DOCUMENT_COLUMNS
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into SentencePiece `ids` and flag whether they decode to the original text.

    Null text is treated as empty. Sort by `shard` and `row_in_shard` to restore the training order.
    """
    shard, row_in_shard = _storage_order_columns(docs)
    prepare_session(spark)
    encoded_df = docs.select(
        *DOCUMENT_COLUMNS,
        shard.alias("shard"),
        row_in_shard.alias("row_in_shard"),
        pieces.round_trip("text", resolve_tokenizer_path(PIECE_MODEL)).alias("coded"),
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "shard",
        "row_in_shard",
        size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        expr("coded.decoded = coalesce(text, '')").alias("decodes_exactly"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final output.

    Each stage writes to a subdirectory of `output_dir` named after it; `output_dir` defaults to a
    new shared directory. Rerunning with the same directory resumes after the last committed stage.
    """
    output_root = Folder(spark, output_dir or new_run_folder(spark))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        stage_output = output_root.child(name)
        if not stage_output.is_committed():
            attempt_dir = Folder(
                spark, f"{output_root.location}/_attempt-{uuid.uuid4().hex}/{name}"
            )
            with temporary_stages():
                transform(spark, docs, sf_dir).write.parquet(attempt_dir.location)
            attempt_dir.move_into(output_root)
        docs = spark.read.parquet(stage_output.location)
    return docs


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    prepare_session(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def _storage_order_columns(docs: DataFrame) -> tuple[Column, Column]:
    """Return shard and row index sort keys, since Spark orders input files by size, not name."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return spark_partition_id(), monotonically_increasing_id()
    part_number = regexp_extract(
        file_metadata["file_name"], r"^part-(\d+)", 1
    ).try_cast("int")
    return coalesce(part_number, lit(0)), file_metadata["row_index"]
