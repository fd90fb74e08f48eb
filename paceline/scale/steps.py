"""Barriers that prevent re-evaluation and oversized codegen methods in long expression chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row instead of in every filter or lambda that references it.

    The result is a single-element generator, so it must be selected as a top-level expression.
    """
    return F.explode(F.array(value))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Make Spark generate a separate method for downstream expressions, leaving rows unchanged.

    Whole-stage codegen otherwise fuses all expressions into one method, and the JVM does not
    JIT-compile methods over 8,000 bytes. Predicate pushdown and column pruning still apply.
    """
    return df.withColumn("_step", evaluate_once(F.lit(0))).drop("_step")
