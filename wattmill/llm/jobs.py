"""Entry points for the corpus operators. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from wattmill.llm import pfair, pieces, simhash, spot_signatures, token_files, warc
from wattmill.llm.corpus import is_held_out, read_corpus_table, resolve_tokenizer_path
from wattmill.llm.language import LanguageProfiles
from wattmill.llm.licenses import scan_licenses
from wattmill.llm.quality import QualityModel
from wattmill.llm.suffix_tree import SuffixTree
from wattmill.session import new_run_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
SCORING_FOLDS = 10
LANGUAGE_FOLDS = 5


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a suffix tree on 90% of the documents and score all documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(SCORING_FOLDS)
    tree = SuffixTree.learn(docs_df.filter(~held_out))
    return tree.score(docs_df).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_depth",
    )


def pfair_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave all documents into a single stream, upweighting small sources."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return pfair.mix_sources(docs_df.select("doc_id", "source"))


def arrow_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token IDs to Arrow files, read them back and return a summary row per document."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    output_path = _folder(spark, output_dir)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        docs_df, output_path, tokenizer_path, token_files.PackingSettings(END_ID)
    )
    tokens_df = token_files.read_token_files(spark, output_path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of its token IDs and decoded text."""
    round_trip_col = pieces.round_trip(
        "text", resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    docs_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", round_trip_col.alias("coded")
    )
    joined_ids = array_join(col("coded.ids").cast("array<string>"), " ")
    return docs_df.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def seekable_warc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and read back record metadata."""
    output_path = _folder(spark, output_dir)
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_path)
    return warc.read_records(spark, output_path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def boosted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and predict whether to keep each document."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model = QualityModel.learn(docs_df, read_corpus_table(spark, data_dir, "labels"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return docs_df.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id",
        *[
            f"verdict.{name}"
            for name in (*count_fields, "base_failed", "kept", "score")
        ],
    )


def hypervector_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language prototypes on 80% of the documents and predict every document's language."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_FOLDS)
    prediction = LanguageProfiles.learn(docs_df.filter(~held_out)).identify("text")
    return docs_df.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.recognised",
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by spot signature similarity."""
    return spot_signatures.cluster_similar_documents(
        read_corpus_table(spark, data_dir, "documents")
    )


def golay_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate cluster."""
    components_df = simhash.near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return docs_df.select("doc_id", scan_licenses("text").alias("scan")).select(
        "doc_id",
        *[f"scan.{name}" for name in ("n_words", "n_base", "first_word", "last_word")],
        *[
            array_join(f"scan.{name}", ",").alias(name)
            for name in ("base_labels", "labels")
        ],
        "scan.score",
    )


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir.rstrip("/") if output_dir else new_run_folder(spark)
