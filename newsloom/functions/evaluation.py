"""Helpers that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(expr: Column | str) -> Column:
    """Wrap a column or SQL expression in a single-row generator, for use in ``withColumn`` or ``select``.

    Spark inlines a column's definition into every filter that references it, which would repeat JSON parsing
    or tokenisation many times per row. It never inlines across a generator.
    """
    return (
        F.expr(f"explode(array({expr}))")
        if isinstance(expr, str)
        else F.explode(F.array(expr))
    )


def with_sequential_columns(input_df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace one column per SQL expression. Each may reference earlier ones without recomputing them."""
    for name, expression in expressions.items():
        input_df = input_df.withColumn(name, F.expr(expression))
    return input_df
