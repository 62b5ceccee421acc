"""Reshaping helpers for long-format reports with one row per table, column or rule."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from deedflow.functions.gaps import is_floating
from deedflow.functions.numbers import is_finite

ColumnsByLabel = Mapping[str, Mapping[str, Column]]


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that names each row's source."""
    labelled_dfs = (
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def explode_labelled(label_col: str, columns_by_label: ColumnsByLabel) -> Column:
    """Build a generator expression with one row per label: ``label_col``, then its columns."""
    return inline(_entries(label_col, columns_by_label))


def aggregate_to_rows(
    df: DataFrame, label_col: str, aggregates: ColumnsByLabel
) -> DataFrame:
    """Compute all ``aggregates`` in one pass and return one row per label, even for empty input."""
    return df.agg(_entries(label_col, aggregates).alias("entries")).select(
        inline("entries")
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and a double ``value``, keeping finite values.

    Doubles cannot represent every 64-bit integer, so ``whole`` holds the exact value for integer
    columns and is null otherwise.
    """

    def build_value_columns(name: str) -> dict[str, Column]:
        integer_value = lit(None) if is_floating(df.schema[name]) else col(name)
        return {
            "value": col(name).cast("double"),
            "whole": integer_value.cast("bigint"),
        }

    columns_by_label = {name: build_value_columns(name) for name in columns}
    return df.select(*keep, explode_labelled("column_name", columns_by_label)).filter(
        is_finite(col("value"))
    )


def _entries(label_col: str, columns_by_label: ColumnsByLabel) -> Column:
    structs = (
        struct(
            lit(label).alias(label_col),
            *(column.alias(name) for name, column in columns.items())
        )
        for label, columns in columns_by_label.items()
    )
    return array(*structs)
