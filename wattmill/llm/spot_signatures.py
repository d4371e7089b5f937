"""Near-duplicate detection with spot signatures (Theobald, Siddharth and Paepcke, 2008).

Stopwords indicate natural-language prose, as opposed to menus and advertisements. Each stopword
occurrence is an anchor, and forms a signature with a short chain of the content words after it. A
document's fingerprint is its signature set, and documents are compared by Jaccard similarity.

Everything here is a Spark SQL expression or a DataFrame operation; no Python runs on executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wattmill.llm.components import (
    assign_component_ids,
    find_component_roots,
    with_group_minimum,
)
from wattmill.llm.corpus import text_or_empty
from wattmill.session import stage

# Stopwords for English, German, French and Spanish: articles, forms of "to be" and linking words.
COMMON_WORDS = """
    a an and are as at be by for from in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les pas pour que qui sur un une
    al con del el es las los para por se una y
""".split()
SIGNATURE_BITS = 44
THRESHOLD = 0.8
# Skewed buckets are salted into blocks of about this many sets, each with its own join key.
BLOCK_SIZE = 256
# Prevents rounding error from pruning a pair that lies exactly on the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSettings:
    """Signature settings: anchor words, content words per chain, and the stride between them."""

    anchors: Sequence[str] = tuple(COMMON_WORDS)
    chain_length: int = 2
    distance: int = 1


def signature_set(
    text: Column | str, settings: SpotSettings = SpotSettings()
) -> Column:
    """Return the sorted, distinct spot signature hashes of the full text.

    Words are lowercased sequences of letters and digits. Chains truncated by the end of the text
    are kept. If a text has no anchors, every word is used as an anchor, so the set is empty only
    when the text is null or has no words.
    """
    anchors = list(settings.anchors)

    def hash_signature(anchor: Column, content_words: Column, offset: Column) -> Column:
        steps = [i * settings.distance - 1 for i in range(1, settings.chain_length + 1)]
        chain = [get(content_words, offset + step) for step in steps]
        return shiftrightunsigned(xxhash64(anchor, *chain), 64 - SIGNATURE_BITS)

    def build_signatures(words: Column, content_words: Column) -> Column:
        positions = transform(words, lambda word, pos: when(word.isin(anchors), pos))
        anchor_positions = F.filter(positions, lambda pos: pos.isNotNull())
        # An anchor's position minus the number of earlier anchors is its content word offset.
        anchored = transform(
            anchor_positions,
            lambda pos, i: hash_signature(words[pos], content_words, pos - i),
        )
        fallback = transform(
            words, lambda word, pos: hash_signature(word, content_words, pos + 1)
        )
        return when(F.size(content_words) < F.size(words), anchored).otherwise(fallback)

    def extract_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~word.isin(anchors))
        return _let(
            content_words, lambda content_words: build_signatures(words, content_words)
        )

    words = regexp_extract_all(lower(text_or_empty(text)), lit(r"[\p{L}\p{N}]+"), 0)
    return sort_array(array_distinct(_let(words, extract_signatures)))


def format_signatures(signatures: Column | str) -> Column:
    """Format a signature set as a space-separated string of hexadecimal values."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def length_band(size: Column, threshold: float = THRESHOLD) -> Column:
    """Bin set sizes so that pairs meeting `threshold` fall in the same or adjacent bands."""
    return floor(log(greatest(size, lit(1))) / (1e-6 - math.log(threshold)))


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Returns 0 without comparing the sets if their sizes alone rule out reaching `threshold`.
    """
    sizes = F.size(left), F.size(right)
    overlap = F.size(array_intersect(left, right))
    return (
        when(greatest(*sizes) == 0, 1.0)
        .when(least(*sizes) < (threshold - _EPSILON) * greatest(*sizes), 0.0)
        .otherwise(
            _let(overlap, lambda overlap: overlap / (sizes[0] + sizes[1] - overlap))
        )
    )


def are_similar(
    left: Column | str, right: Column | str, threshold: float = THRESHOLD
) -> Column:
    """Return whether two sets meet `threshold`, comparing only the same or adjacent bands."""
    bands = length_band(F.size(left), threshold), length_band(F.size(right), threshold)
    return (F.abs(bands[0] - bands[1]) <= 1) & (
        jaccard_similarity(left, right, threshold) >= threshold
    )


def cluster_similar_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    settings: SpotSettings = SpotSettings(),
    lot_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id` and `class_id`, the minimum id in the document's connected component.

    Documents are connected if their similarity meets `threshold`, with no false negatives.
    Candidates are bucketed by adjacent length bands and by their rarest signatures. Each set is
    first compared with the representative (most typical set) of each of its buckets, which merges
    large groups of near-duplicates in linear time. After that, only sets in different components
    are compared, and only if their sizes allow enough overlap.

    Returns one row per input row. Texts without words form one cluster. Duplicate and null ids
    create no edges, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    fingerprints = docs.select(
        "doc_id", signature_set("text", settings).alias("signatures")
    )
    fingerprints = stage(
        fingerprints.withColumn("digest", unhex(md5(format_signatures("signatures"))))
    )
    distinct_sets = fingerprints.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), first("signatures").alias("signatures")
    )
    # The node id is shuffled with every signature, so use a compact number. Staging keeps it stable.
    node_columns = {"node": monotonically_increasing_id(), "size": F.size("signatures")}
    sets = stage(distinct_sets.withColumns(node_columns))
    candidate_sets = _build_candidate_sets(sets, threshold)
    prefix_index = _build_prefix_index(candidate_sets, threshold)

    roots = find_component_roots(
        _verified(
            _pair_with_representatives(prefix_index, threshold),
            candidate_sets,
            threshold,
        )
    )
    labeled_index = prefix_index.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    pairs = _pair_across_components(stage(labeled_index), threshold, lot_size)
    clusters = assign_component_ids(
        sets, _verified(pairs, candidate_sets, threshold).union(roots), "class_id"
    )
    clusters_by_digest = sets.join(clusters, "node").select("digest", "class_id")
    return fingerprints.join(clusters_by_digest, "digest").select("doc_id", "class_id")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row; Spark would otherwise recompute it on each use in a lambda."""
    return transform(array(value), func)[0]


def _build_candidate_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's `size` and the signatures `shared` with other sets, rarest first.

    These are sufficient to compute the similarity of any two sets. Sets whose fraction of shared
    signatures is below `threshold` cannot match any other set and are dropped.
    """
    postings = sets.select("node", explode("signatures").alias("signature"))
    counts = stage(postings.groupBy("signature").count().filter("count > 1"))
    by_frequency = sort_array(collect_list(struct("count", "signature")))
    return stage(
        postings.join(counts, "signature")
        # The join spreads each set across partitions, so partial aggregation would only grow the shuffle.
        .repartition("node")
        .groupBy("node")
        .agg(by_frequency["signature"].alias("shared"))
        .join(sets.select("node", "size"), "node")
        .filter(F.size("shared") >= (threshold - _EPSILON) * col("size"))
    )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures, in both its own length band and the next.

    This is prefix filtering: with signatures sorted rarest first, two similar sets must share a
    signature whose suffix, including itself, covers at least `threshold` of each set. An entry's
    `shape` holds that suffix length (`remaining`), the set's `size`, and a `guest` flag marking
    the copy replicated to the next band.
    """
    band = length_band(col("size"), threshold) + col("guest").cast("int")
    entries = (
        sets.select(
            "node", "size", F.size("shared").alias("listed"), posexplode("shared")
        )
        .withColumn("remaining", col("listed") - col("pos"))
        .filter(col("remaining") >= (threshold - _EPSILON) * col("size"))
        .withColumn("guest", explode(lit([False, True])))
        .withColumn("bucket", xxhash64("col", band))
    )
    shape = struct("size", "remaining", "guest").alias("shape")
    return stage(entries.select("bucket", shape, "node"))


def _passes_positional_filter(shape: Column, other: Column, threshold: float) -> Column:
    """Return whether two index entries have enough signatures remaining to meet `threshold`."""
    min_overlap = (
        (threshold - _EPSILON) / (1 + threshold) * (shape["size"] + other["size"])
    )
    return least(shape["remaining"], other["remaining"]) >= min_overlap


def _pair_with_representatives(entries: DataFrame, threshold: float) -> DataFrame:
    """Pair each set with its bucket's representative.

    The representative has the smallest fraction of signatures rarer than the bucket's. Edits
    introduce rare signatures, so among near-duplicates it is the set closest to the original.
    """
    rank = struct(-col("shape.remaining") / col("shape.size"), "node", "shape")
    with_representative = with_group_minimum(
        entries.withColumn("rank", rank), "bucket", "rank", "leader"
    )
    candidates = with_representative.filter(
        _passes_positional_filter(col("shape"), col("leader.shape"), threshold)
    )
    return candidates.select("node", col("leader.node").alias("other"))


def _pair_across_components(
    entries: DataFrame, threshold: float, lot_size: int
) -> DataFrame:
    """Pair sets in a bucket that pass the positional filter and are in different components.

    Both checks run before any pairs are generated: the first on each bucket's distinct shapes, the
    second on each block's distinct components. As a result, boilerplate shared by many dissimilar
    documents generates no pairs, and no join key has more than one block (`lot`) on its right side.
    """
    shapes = stage(
        entries.groupBy("bucket", "shape").agg(
            ceil(count("*") / lot_size).alias("lots")
        )
    )
    shape_pairs = (
        shapes.drop("lots")
        .join(shapes.withColumnRenamed("shape", "other_shape"), "bucket")
        .filter("NOT (shape.guest AND other_shape.guest)")
        .filter(_passes_positional_filter(col("shape"), col("other_shape"), threshold))
    )
    salted_entries = entries.join(shapes, ["bucket", "shape"]).selectExpr(
        "bucket",
        "shape AS other_shape",
        "pmod(xxhash64(node), lots) AS lot",
        "root AS other_root",
        "node AS other",
    )
    block_keys = ["bucket", "other_shape", "lot"]
    return (
        entries.join(shape_pairs, ["bucket", "shape"])
        .withColumn("lot", explode(sequence(lit(0), col("lots") - 1)))
        .join(salted_entries.drop("other").distinct(), block_keys)
        .filter("root < other_root")
        .join(salted_entries, [*block_keys, "other_root"])
        .select("node", "other")
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    node_signatures = sets.select("node", "size", "shared")
    overlap = F.size(array_intersect("shared", "other_shared"))
    total_size = col("size") + col("other_size")
    return (
        pairs.filter("node != other")
        .distinct()
        .join(node_signatures, "node")
        .join(node_signatures.toDF("other", "other_size", "other_shared"), "other")
        .filter(
            _let(overlap, lambda overlap: overlap / (total_size - overlap)) >= threshold
        )
        .select("node", "other")
    )
