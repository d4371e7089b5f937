"""Lookup joins that measure the dimension table and broadcast it only if it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
SALT_BUCKETS = 64


def join_dimension(
    facts_df: DataFrame,
    dimension_df: DataFrame,
    join_key: str,
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `facts_df` to a static `dimension_df` with one row per `join_key`.

    Intended for streaming queries, where Spark cannot adapt the plan to key skew. A dimension too
    large to broadcast is replicated across salt buckets, and the facts are salted by `spread_by`.
    """
    if _size_in_bytes(dimension_df) <= max_broadcast_bytes:
        return facts_df.join(broadcast(dimension_df), join_key, how)
    salted_facts_df = facts_df.withColumn(
        "_salt", pmod(F.hash(spread_by), lit(SALT_BUCKETS))
    )
    salted_dimension_df = dimension_df.withColumn(
        "_salt", explode(lit(list(range(SALT_BUCKETS))))
    )
    return salted_facts_df.join(salted_dimension_df, [join_key, "_salt"], how).drop(
        "_salt"
    )


def prefilter_by_keys(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop unmatched facts ahead of a join with `lookup_df`, without a shuffle.

    If the key set is too large to broadcast, return all facts and leave the filtering to that join.
    """
    keys_df = lookup_df.select(join_key)
    if _size_in_bytes(keys_df) > max_broadcast_bytes:
        return facts_df
    return facts_df.join(broadcast(keys_df), join_key, "left_semi")


def _size_in_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
