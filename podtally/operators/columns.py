"""Avoid repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so later filters do not recompute them.

    Catalyst pushes a filter below ``withColumn`` by inlining the column's expression, which
    doubles the cost of parsing and pattern matching. It does not push one below the generator
    that produces the column, and this one-row generator stays inside whole-stage code generation.
    """
    row = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(row)))
