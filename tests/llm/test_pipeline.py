"""Tests for each corpus pipeline stage and for resuming an interrupted run."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import row_counts
from wattmill.llm.corpus import SCHEMAS, read_corpus_table, resolve_tokenizer_path
from wattmill.llm.jobs import PIECE_MODEL


def test_drops_injected_documents_at_expected_stage_and_resumes_after_failure(
    spark, sample, documents, tmp_path, monkeypatch
):
    labels = read_corpus_table(spark, sample, "labels")
    high_quality_df = documents.join(labels.filter("quality = 1"), "doc_id").orderBy(
        "n_chars", "doc_id"
    )
    clean_doc = high_quality_df.filter("n_chars > 8000").first()
    # Synthetic cases: no letters, symbol noise, an exact duplicate, and a duplicate with one extra word.
    injected_texts = [
        "12 34 " * 40,
        clean_doc.text.replace(" ", "### "),
        clean_doc.text,
        clean_doc.text + " more",
    ]
    rows = [
        (10**6 + n, text, clean_doc.lang, "planted", len(text))
        for n, text in enumerate(injected_texts)
    ]
    corpus = documents.union(spark.createDataFrame(rows, SCHEMAS["documents"]))
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    def fail_stage(*args):
        raise RuntimeError("stopped by the test")

    stages = corpus_pipeline.STAGES
    output_dir = tmp_path / "out"
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="stopped by the test"):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))

    stage_outputs = [
        spark.read.parquet(str(output_dir / name)).collect() for name, _ in stages[:3]
    ]
    retained_indices = [
        {row.doc_id - 10**6 for row in rows if row.source == "planted"}
        for rows in stage_outputs
    ]
    assert retained_indices == [{1, 2, 3}, {2, 3}, set()]
    text_by_id = {row.doc_id: row.text for row in stage_outputs[-1]}
    assert clean_doc.text in text_by_id.values() and len(
        set(text_by_id.values())
    ) == len(stage_outputs[-1])

    ordered_rows = result_df.orderBy("shard", "row_in_shard").collect()
    mixed_df = corpus_pipeline.mix_sources(
        spark, spark.read.parquet(str(output_dir / stages[2][0])), ""
    )
    assert [row.doc_id for row in ordered_rows] == [
        row.doc_id for row in mixed_df.collect()
    ]
    assert {row.doc_id for row in ordered_rows} == set(text_by_id)
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    for row in ordered_rows:
        assert (
            row.ids == tokenizer.encode(text_by_id[row.doc_id], add_eos=True)
            and row.decodes_exactly
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, sample, odd_documents, no_documents, name, stage
):
    assert stage(spark, no_documents, sample).collect() == []
    result_df = stage(spark, odd_documents, sample)
    columns = list(corpus_pipeline.DOCUMENT_COLUMNS)
    if name == "sentencepiece":
        assert row_counts((row.doc_id,) for row in result_df.collect()) == row_counts(
            odd_documents[["doc_id"]]
        )
    else:
        assert result_df.columns == columns
        assert (
            set()
            < set(row_counts(result_df))
            <= set(row_counts(odd_documents[columns]))
        )
