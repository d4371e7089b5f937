"""Tests that Pfair mixing keeps each source within one block of its target share at every slot."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import row_counts
from wattmill.llm import pfair


def make_skewed_documents(spark, num_rows=900):
    source_expr = "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 30 = 0 THEN NULL ELSE 'mid' END AS source"
    return spark.range(num_rows).selectExpr("id AS doc_id", source_expr)


def assert_fair(mixed_rows, block_rows=1):
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    weights = {row.source: row.target_weight for row in mixed_rows}
    block_counts = Counter()
    for slot, row in enumerate(mixed_rows[::block_rows]):
        assert (
            row.release <= row.slot == slot < row.deadline
            and row.block == block_counts[row.source]
        )
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - weight * (slot + 1)) < 1
            for source, weight in weights.items()
        )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_absolute_source_lag_stays_below_one_block(shares):
    block_counts = [0] * len(shares)
    for num_slots, source in enumerate(pfair.earliest_deadline_first(shares), 1):
        block_counts[source] += 1
        assert all(
            abs(n - Fraction(num_slots * s, sum(shares))) < 1
            for n, s in zip(block_counts, shares)
        )
    assert block_counts == shares


def test_apportions_exact_shares_when_possible():
    assert pfair.apportion_slots([1 / 3, 1 / 2, 1 / 6]).tolist() == [2, 3, 1]
    rng = random.Random(2)
    weights = np.array([rng.random() for _ in range(50)] + [1e-12])
    shares = pfair.apportion_slots(weights)
    assert shares.min() == 1 and shares.sum() <= pfair.MAX_PERIOD
    assert shares / shares.sum() == pytest.approx(weights / weights.sum(), abs=2e-5)


@pytest.mark.parametrize("block_rows", [1, 7])
def test_oversamples_small_sources_until_all_rows_are_sampled(spark, block_rows):
    weights = {"hot": 0.5, "mid": 0.3, None: 0.2, "absent": 9}
    mixed_rows = pfair.mix_sources(
        make_skewed_documents(spark), weights, block_rows
    ).collect()
    assert_fair(mixed_rows, block_rows)
    assert sorted(row.doc_id for row in mixed_rows if row.epoch == 0) == list(
        range(900)
    )
    assert (
        len({(row.doc_id, row.epoch) for row in mixed_rows})
        == len(mixed_rows)
        < 1200 + 3 * block_rows
    )
    assert all(row.target_weight == weights[row.source] for row in mixed_rows)
    assert all(
        row.source == mixed_rows[row.slot * block_rows].source for row in mixed_rows
    )


def test_fixed_length_mix_depends_on_seed_but_not_partitioning(spark):
    def sample_doc_ids(docs, seed):
        mixed_rows = pfair.mix_sources(
            docs, {"hot": 1, "mid": 3}, slots=100, seed=seed
        ).collect()
        assert Counter(row.source for row in mixed_rows) == {"hot": 25, "mid": 75}
        return [row.doc_id for row in mixed_rows]

    baseline_ids = sample_doc_ids(make_skewed_documents(spark), seed=0)
    assert (
        baseline_ids
        == sample_doc_ids(make_skewed_documents(spark).repartition(3), seed=0)
        != sample_doc_ids(make_skewed_documents(spark), seed=1)
    )


def test_replicates_only_heavily_oversampled_sources():
    def get_replica_counts(source_sizes, sample_counts, bucket_counts):
        return pfair.compute_replica_counts(
            *map(np.array, (source_sizes, sample_counts, bucket_counts)), tasks=100
        ).tolist()

    assert get_replica_counts([9000, 1000], [9000, 3000], [720, 80]) == [1, 1]
    assert get_replica_counts([9000, 1000], [0, 0], [720, 80]) == [1, 1]
    assert get_replica_counts([9000, 1], [9000, 9000], [800, 1]) == [1, 50]
    assert get_replica_counts([2**33, 2], [2**33, 2**33], [800, 1]) == [1, 2**16]


def test_heavily_oversampled_source_keeps_order_across_epochs(spark):
    docs = spark.range(1004).selectExpr(
        "id AS doc_id", "if(id < 3, 'tiny', 'large') AS source"
    )
    mixed_rows = pfair.mix_sources(docs, {"tiny": 2, "large": 1}).collect()
    assert_fair(mixed_rows)
    tiny_samples = [
        (row.epoch, row.doc_id) for row in mixed_rows if row.source == "tiny"
    ]
    first_epoch_ids = [doc_id for _, doc_id in tiny_samples[:3]]
    assert sorted(first_epoch_ids) == [0, 1, 2] and len(tiny_samples) >= 2000
    assert tiny_samples == [
        (i // 3, first_epoch_ids[i % 3]) for i in range(len(tiny_samples))
    ]


def test_mix_preserves_all_input_rows_and_columns(corpus):
    mixed_df = pfair.mix_sources(corpus)
    rows = mixed_df.collect()
    columns = ["doc_id", "text", "lang", "source"]
    assert_fair(rows)
    assert row_counts(
        [row[name] for name in columns] for row in rows if not row.epoch
    ) == row_counts(corpus[columns])
    assert sorted(mixed_df.columns) == sorted({*corpus.columns, *pfair.MIX_COLUMNS})


def test_rejects_invalid_weights_and_too_many_sources(spark):
    with pytest.raises(ValueError, match="finite"):
        pfair.mix_sources(make_skewed_documents(spark), {"hot": float("nan")})
    with pytest.raises(ValueError, match="at most"):
        pfair.mix_sources(spark.range(5000).selectExpr("id AS doc_id", "id AS source"))
