"""Shuffle partition sizing based on row counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession

# Session config: target average number of rows per sort or aggregation task.
TASK_ROWS_KEY = "spark.paceline.taskRows"
DEFAULT_TASK_ROWS = 150_000


def compute_task_count(spark: SparkSession, max_rows: int) -> int:
    """Return the task count for ``max_rows``: 1, or a multiple of the default parallelism."""
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max_rows / int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))
    return 1 if num_tasks <= 1 else math.ceil(num_tasks / num_cores) * num_cores


def repartition_by_row_count(
    df: DataFrame, max_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``max_rows`` to limit task size.

    Spark sizes partitions by compressed bytes. The data is many times larger in each downstream
    sort or aggregation, so a chain of them would spill.
    """
    num_partitions = compute_task_count(df.sparkSession, max_rows)
    return (
        df.repartition(*keys)
        if num_partitions == 1
        else df.repartition(num_partitions, *keys)
    )
