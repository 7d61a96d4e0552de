"""Projections that need more than a `select`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column while preventing repeated evaluation of its expensive expression.

    Predicate pushdown inlines a projected expression into every filter condition that uses it.
    Wrapping it in a generator prevents this, since those filters cannot be pushed below one.
    """
    return df.withColumn(col_name, F.explode_outer(F.array(expr)))
