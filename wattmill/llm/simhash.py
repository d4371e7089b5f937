"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and Golay fuzzy keys.

Fingerprints are deduplicated, then bucketed by fuzzy key. Every pair within a Hamming distance of
three shares a key, and each candidate pair is verified against its exact distance. Tasks emit a
spanning forest of their matches instead of all pairs, and hot keys are split across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wattmill.llm.batches import (
    map_chunks,
    segment_ids,
    cache_per_worker,
    segment_positions,
    runs,
    segment_sums,
)
from wattmill.llm.components import assign_component_ids
from wattmill.llm.corpus import select_id_and_text, sortable_columns, text_or_empty
from wattmill.llm.golay import KEY_PLANS, MAX_DISTANCE, GolayKeys
from wattmill.llm.words import flatten_non_empty, strings_to_bytes
from wattmill.session import stage, get_parallelism

SHINGLE_WORDS = 3
HASH_SEED = 42
# A hot key's fingerprints are split into blocks of about this size, which are compared pairwise.
BLOCK_SIZE = 2048
_PAIRS_PER_BATCH = 1 << 20
_BUCKET_COLUMNS = ("plan", "key", "tile")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the signed 64-bit SimHash: the bits set in over half of a text's shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Each shingle, duplicates
    included, is joined with single spaces and hashed with XXH64. Text shorter than `shingle_words`
    words forms a single shingle, and null or blank text returns zero.
    """

    def simhash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(_majority_bits(*_shingle_hashes(texts, shingle_words)))

    return map_chunks(simhash_texts, text_or_empty(text), "long")


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the lowest id in the connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, including those
    of blank texts. Returns one row per input row. Matching uses only the text, so duplicate and
    null ids create no edges, and a component with only null ids has a null id. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    nodes_df = select_id_and_text(docs).select(
        "doc_id", simhash("text", shingle_words).alias("node")
    )
    return _with_components(nodes_df, max_distance).select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the lowest id in each connected component, preserving all columns.

    Null ids sort last, and ties on id are broken by row content.
    """
    row_key = struct(
        isnull("doc_id").alias("unnumbered"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias("identity")
    nodes_df = docs.select(
        "doc_id", row_key, simhash("text", shingle_words).alias("node")
    )
    components = _with_components(nodes_df, max_distance).groupBy("root")
    canonical_df = stage(components.agg(F.min("identity").alias("identity")))

    # Each task keeps one row per key before the shuffle, however many duplicates there are.
    tie_break_cols = [col("row").getField(name) for name in sortable_columns(docs)]
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(*tie_break_cols)
    )
    ranked_df = docs.select(row_key, struct("*").alias("row")).withColumn(
        "copy", row_number
    )
    return (
        ranked_df.filter("copy = 1")
        .join(canonical_df, "identity", "left_semi")
        .select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges spanning each near-duplicate component of the distinct `node` values."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The keys cover distances from 0 to {MAX_DISTANCE}.")
    get_golay = cache_per_worker(GolayKeys)
    tasks = get_parallelism(fingerprints.sparkSession)

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for plan in range(len(KEY_PLANS)):
                keys, row_indices, is_home = get_golay().keys(nodes, plan)
                columns = [
                    np.full(len(keys), plan, np.int8),
                    keys,
                    is_home,
                    nodes[row_indices],
                ]
                yield pa.record_batch(columns, ["plan", "key", "is_home", "node"])

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _align_batches_to_buckets(batches):
            yield _build_spanning_forest(batch, offsets, max_distance)

    nodes_df = fingerprints.select("node").repartition(tasks, "node")
    keyed_df = nodes_df.mapInArrow(
        generate_keys, "plan byte, key long, is_home boolean, node long"
    )
    return (
        _tile_hot_keys(keyed_df, block_size)
        .repartition(tasks, *_BUCKET_COLUMNS)
        .sortWithinPartitions("key", "plan", "tile", desc("is_home"))
        .mapInArrow(verify_candidates, "node long, other long")
    )


def _with_components(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    nodes_df = stage(nodes_df)
    distinct_df = stage(nodes_df.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    edges_df = find_spanning_edges(distinct_df, max_distance)
    return nodes_df.join(
        assign_component_ids(distinct_df, edges_df, "component_id"), "node"
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text."""
    words, offsets = flatten_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    buffer, starts = strings_to_bytes(pc.binary_join_element_wise(words, "", " "))
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, (word_counts - shingle_words + 1).clip(1), 0
    )
    start_idx = np.repeat(offsets[:-1], shingle_counts) + segment_positions(
        shingle_counts
    )
    end_idx = start_idx + np.repeat(word_counts.clip(max=shingle_words), shingle_counts)
    spans = map(slice, starts[start_idx].tolist(), (starts[end_idx] - 1).tolist())
    hashes = map(
        xxh64_intdigest, map(buffer.tobytes().__getitem__, spans), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, "<u8", len(start_idx)), shingle_counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, counting bits via byte histograms."""
    bit_table = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
    )
    bin_offsets = segment_ids(counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ bit_table
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _tile_hot_keys(keyed_df: DataFrame, block_size: int) -> DataFrame:
    """Split hot keys into blocks and assign one tile per block pair; other keys get one tile."""
    hot_keys_df = (
        keyed_df.groupBy("plan", "key").count().filter(col("count") > 2 * block_size)
    )
    hot_keys_df = stage(
        hot_keys_df.select("plan", "key", ceil(col("count") / block_size).alias("lots"))
    )
    num_blocks = coalesce("lots", lit(1))
    block = pmod(xxhash64("node"), num_blocks)
    other_block = col("other_lot")
    tile = least(block, other_block) * num_blocks + greatest(block, other_block)
    return (
        keyed_df.join(hot_keys_df, ["plan", "key"], "left")
        .withColumn("other_lot", explode(sequence(lit(0), num_blocks - 1)))
        .filter((other_block != block) | (num_blocks == 1))
        .select("plan", "key", tile.alias("tile"), "is_home", "node")
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rechunk sorted batches at bucket boundaries and yield each with its bucket offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        columns = [rows[name].to_numpy() for name in _BUCKET_COLUMNS]
        is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        offsets = np.append(0, np.flatnonzero(is_boundary) + 1)
        pending = [rows[offsets[-1] :]]
        yield rows[: offsets[-1]], offsets
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _build_spanning_forest(
    batch: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Match each row against earlier `is_home` rows in its bucket and return a spanning forest."""
    nodes = batch["node"].to_numpy()
    sizes = np.diff(offsets)
    home_counts = segment_sums(batch["is_home"].to_numpy(zero_copy_only=False), offsets)
    candidate_counts = np.minimum(
        segment_positions(sizes), np.repeat(home_counts, sizes)
    )
    bucket_starts = np.repeat(offsets[:-1], sizes)
    parents = np.arange(len(nodes))
    for chunk in runs(candidate_counts, _PAIRS_PER_BATCH):
        left = chunk.start + segment_ids(candidate_counts[chunk])
        right = bucket_starts[left] + segment_positions(candidate_counts[chunk])
        is_match = (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= max_distance
        )
        parents = _union_components(parents, left[is_match], right[is_match])
    non_root = nodes != nodes[parents]
    return pa.record_batch({"node": nodes[non_root], "other": nodes[parents[non_root]]})


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest in which every row points directly to its root."""
    while (disjoint := parents[left] != parents[right]).any():
        left = parents[left[disjoint]]
        right = parents[right[disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
