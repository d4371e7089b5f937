"""Sample and synthetic corpus fixtures for the corpus operator tests."""

import pytest

from tests.llm.support import make_edge_case_rows
from wattmill.llm.corpus import read_corpus_table

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "node",
        "key",
        "count",
        "score",
        "kept",
        "slot",
        "position",
        "lot",
        "pile",
        "size",
    ),
    *(
        "identity",
        "copy",
        "signatures",
        "fingerprint",
        "root",
        "_salt",
        "good",
        "shard",
        "coded",
    ),
)


@pytest.fixture(scope="session")
def documents(spark, sample):
    return read_corpus_table(spark, sample, "documents")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Edge cases: null, empty and very long text, null and duplicate IDs, duplicate rows, extra columns."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    extra_columns = [f"'x' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES] + [
        "map(1, 2) AS `odd.name`"
    ]
    return (
        spark.createDataFrame(make_edge_case_rows(), schema)
        .coalesce(3)
        .selectExpr("*", *extra_columns)
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.filter("length(text) < 0")


@pytest.fixture(params=["documents", "odd_documents", "no_documents"])
def corpus(request):
    return request.getfixturevalue(request.param)
