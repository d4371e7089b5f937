"""Mix sources to target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Block `k` of a source with weight `w` is released at slot `floor(k / w)` and is due before slot
`ceil((k + 1) / w)`. Each slot takes the released block with the earliest deadline, so after `n`
slots every source is less than one block away from its target of `w * n` blocks.

The schedule is periodic when the weights share a common denominator. A single period is computed
and broadcast, and each row derives its slot arithmetically, so no task processes the whole mix. To
limit skew, large sources are split into hash buckets, and heavily oversampled sources are
replicated, with their epochs divided among the replicas.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from wattmill.llm.batches import segment_offsets, segment_positions
from wattmill.llm.corpus import sortable_columns
from wattmill.session import get_parallelism

MAX_PERIOD = 65_536
MAX_SOURCES = 4096
# A source's default weight is its row count raised to this power, which upweights small sources.
SIZE_EXPONENT = 0.7
MIX_COLUMNS = (
    "position",
    "slot",
    "block",
    "release",
    "deadline",
    "epoch",
    "target_weight",
)
_BUCKETS_PER_TASK = 8
_MAX_EPOCHS_PER_REPLICA = 65_536


def apportion_slots(
    weights: Sequence[float], max_period: int = MAX_PERIOD
) -> np.ndarray:
    """Return the slot count for each positive weight in a period of at most `max_period` slots.

    Proportions are exact if such a period exists; otherwise the largest remainder method is used.
    """
    ratios = np.asarray(weights, float) / math.fsum(weights)
    period = math.lcm(
        *(Fraction(x).limit_denominator(max_period).denominator for x in ratios)
    )
    if period <= max_period and np.allclose(
        ratios * period, np.rint(ratios * period), 1e-12, 0
    ):
        return np.rint(ratios * period).astype(np.int64)
    quotas = ratios * (max_period - len(ratios))
    shares = np.floor(quotas).astype(np.int64)
    shares[
        np.argsort(shares - quotas, kind="stable")[: round(quotas.sum()) - shares.sum()]
    ] += 1
    return shares.clip(1)


def earliest_deadline_first(shares: Sequence[int]) -> np.ndarray:
    """Return the source index for each slot in one period. Ties go to the lowest index."""
    shares = [int(share) for share in shares]
    period, scheduled = sum(shares), [0] * len(shares)
    pending = [(0, source) for source in range(len(shares))]
    released = []
    schedule = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source = heapq.heappop(pending)
            deadline = -(-(scheduled[source] + 1) * period // shares[source])
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        schedule.append(source)
        scheduled[source] += 1
        heapq.heappush(pending, (scheduled[source] * period // shares[source], source))
    return np.array(schedule)


def compute_replica_counts(
    sizes: np.ndarray, quotas: np.ndarray, buckets: np.ndarray, tasks: int
) -> np.ndarray:
    """Return the number of replicas per source; each has all the rows and a subset of the epochs.

    One replica is enough unless a bucket would produce more than one task's share of the output,
    or a single row would explode into too many epochs.
    """
    epochs = -(-quotas // sizes)
    min_for_skew = np.ceil(
        quotas / np.minimum(buckets, sizes) * tasks / max(quotas.sum(), 1)
    )
    min_for_memory = np.ceil(epochs / _MAX_EPOCHS_PER_REPLICA)
    return (
        np.maximum(np.minimum(min_for_skew, epochs), min_for_memory)
        .clip(1)
        .astype(np.int64)
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_rows: int = 1,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave the rows of each `source` in blocks of `block_rows`, and return them in order.

    Within a source, rows are sampled in a pseudorandom order based on `doc_id` and `seed`. An
    exhausted source starts its next `epoch`. The mix has `slots` blocks; by default it ends once
    every row has been sampled, so rows may repeat but none is dropped.

    All input columns are kept, and `MIX_COLUMNS` are added, replacing any with the same name: the
    row's `position` and its block's `slot` in the mix, the `block` index within its source, the
    block's `release` and `deadline`, the `epoch`, and the source's `target_weight` as rounded by
    `apportion_slots`.

    Null sources, duplicate rows and null ids get no special treatment. Sources without a positive
    weight are excluded, and weights for missing sources are ignored. Empty input returns an empty
    DataFrame. Raises `ValueError` if there are more than `MAX_SOURCES` sources.
    """
    if block_rows < 1 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "Blocks need at least one row, and weights must be finite, not negative."
        )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in MIX_COLUMNS
    ]
    keyed_df = docs.select(
        struct(col("source").cast("string").alias("name")).alias("source"),
        xxhash64("doc_id", lit(seed)).alias("lot"),
        struct("*").alias("row"),
    )
    sizes = _count_rows_by_source(keyed_df)
    if weights is None:
        weights = {name: size**SIZE_EXPONENT for name, size in sizes.items()}
    sizes = {name: size for name, size in sizes.items() if weights.get(name, 0) > 0}
    if not sizes:
        # A placeholder source with zero slots produces an empty result with the correct schema.
        sizes, weights, slots = {None: 1}, {None: 1}, 0

    tasks = get_parallelism(docs.sparkSession)
    shares = apportion_slots([weights[name] for name in sizes])
    sources, schedule, slots = _build_schedule(sizes, shares, block_rows, slots, tasks)
    sources, schedule = (
        broadcast(docs.sparkSession.createDataFrame(t)) for t in (sources, schedule)
    )

    period = int(shares.sum())
    sampled_df = (
        _with_row_numbers(keyed_df.join(sources, "source"), sortable_columns(docs))
        .filter("lane * size + number < quota")
        .withColumn("last_epoch", expr("(quota - 1 - number) DIV size"))
        .withColumn("epoch", explode(sequence("lane", "last_epoch", "lanes")))
        .withColumn("draw", expr("epoch * size + number"))
        .withColumn("block", expr(f"draw DIV {block_rows}"))
        .withColumn("turn", expr("block % share"))
        .join(schedule, ["source_no", "turn"])
        .withColumn("slot", expr(f"(block DIV share) * {period} + slot_in_period"))
    )
    mixed_df = sampled_df.select(
        *[col("row").getField(name).alias(name) for name in passthrough_cols],
        expr(f"slot * {block_rows} + draw % {block_rows}").alias("position"),
        "slot",
        "block",
        expr(f"(block * {period}) DIV share").alias("release"),
        expr(f"((block + 1) * {period} + share - 1) DIV share").alias("deadline"),
        "epoch",
        (col("share") / period).alias("target_weight"),
    )
    # Slots are contiguous, so they can be range-partitioned evenly without a sampling pass.
    partition_id = expr(f"CAST((slot * {tasks}) DIV {max(slots, 1)} AS int)")
    return mixed_df.repartitionById(tasks, partition_id).sortWithinPartitions(
        "position"
    )


def _count_rows_by_source(df: DataFrame) -> dict[str | None, int]:
    counts = (
        df.groupBy("source").count().orderBy("source").limit(MAX_SOURCES + 1).collect()
    )
    if len(counts) > MAX_SOURCES:
        raise ValueError(
            f"Group the sources: a mix takes at most {MAX_SOURCES} of them."
        )
    return {source.name: count for source, count in counts}


def _build_schedule(
    sizes: Mapping[str | None, int],
    shares: np.ndarray,
    block_rows: int,
    slots: int | None,
    tasks: int,
) -> tuple[pa.Table, pa.Table, int]:
    """Return per-source metadata, the slot lookup table for one period and the total slot count."""
    schedule = earliest_deadline_first(shares)
    counts = np.array(list(sizes.values()))
    slots_by_source = np.argsort(schedule, kind="stable")
    if slots is None:
        periods, offset = np.divmod((counts - 1) // block_rows, shares)
        last_slots = (
            periods * len(schedule)
            + slots_by_source[segment_offsets(shares)[:-1] + offset]
        )
        slots = int(last_slots.max()) + 1
    periods, remainder = divmod(slots, len(schedule))
    blocks = periods * shares + np.bincount(schedule[:remainder], minlength=len(shares))
    buckets = np.ceil(counts / counts.sum() * tasks * _BUCKETS_PER_TASK).astype(
        np.int64
    )
    source_metadata = {
        "source": pa.StructArray.from_arrays(
            [pa.array(sizes.keys(), pa.string())], ["name"]
        ),
        "source_no": np.arange(len(shares)),
        "size": counts,
        "share": shares,
        "quota": blocks * block_rows,
        "piles": buckets,
        "lanes": compute_replica_counts(counts, blocks * block_rows, buckets, tasks),
    }
    slot_lookup = {
        "source_no": schedule[slots_by_source],
        "turn": segment_positions(shares),
        "slot_in_period": slots_by_source,
    }
    return pa.table(source_metadata), pa.table(slot_lookup), slots


def _with_row_numbers(df: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Number each source's rows from 0 in bucket order, identically in every replica (`lane`)."""
    bucketed_df = df.withColumn("pile", pmod("lot", "piles"))
    # Safe to collect: there are at most `_BUCKETS_PER_TASK` buckets per task plus one per source.
    sizes = bucketed_df.groupBy("source_no", "pile").count().toArrow()
    sizes = sizes.sort_by([("source_no", "ascending"), ("pile", "ascending")])
    starts = segment_offsets(sizes["count"].to_numpy())
    sources = sizes["source_no"].to_numpy()
    offsets = pa.array(starts[:-1] - starts[sources.searchsorted(sources)])
    offsets_df = df.sparkSession.createDataFrame(
        sizes.drop("count").append_column("earlier", offsets)
    )
    tie_break_cols = [col("row").getField(name) for name in tie_breakers]
    bucket_window = Window.partitionBy("source_no", "pile", "lane").orderBy(
        "lot", *tie_break_cols
    )
    return (
        bucketed_df.join(broadcast(offsets_df), ["source_no", "pile"])
        .withColumn("lane", expr("explode(sequence(0L, lanes - 1))"))
        .withColumn("number", col("earlier") + row_number().over(bucket_window) - 1)
    )
