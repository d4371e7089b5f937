"""Projection helpers for cases that plain `withColumn` does not cover."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It
    cannot do so across a generator, and exploding a single-element array adds no rows.
    """
    return df.withColumn(output_col, explode(array(expr)))


def explode_failed_checks(
    df: DataFrame,
    check_name_col: str,
    checks: Mapping[str, tuple[Column, Mapping[str, Column]]],
) -> DataFrame:
    """Return one row per input row and failed check.

    `checks` maps each check's name, returned in `check_name_col`, to its failure condition and the
    columns that describe the failure.
    """
    check_results = [
        when(
            failed,
            struct(
                lit(name).alias(check_name_col),
                *[c.alias(n) for n, c in details.items()],
            ),
        )
        for name, (failed, details) in checks.items()
    ]
    return (
        df.filter(reduce(or_, [failed for failed, _ in checks.values()]))
        .withColumn("_finding", explode(array(*check_results)))
        .filter(col("_finding").isNotNull())
        .select(*df.columns, "_finding.*")
    )


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
