"""Task sizing based on row count.

Spark sizes tasks by compressed bytes. A sales row takes a few bytes in a file or shuffle, but a
hundred or more in a sort or hash table, so stages that buffer rows are sized by row count instead.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.shelfcast.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 25_000


def task_count(df: DataFrame) -> int:
    """Return a task count that bounds the rows per task. ``df`` should be cheap to count.

    Counts above the default parallelism are rounded up to a multiple of it to run in full waves.
    """
    spark, row_count = df.sparkSession, df.count()
    max_rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    parallelism = spark.sparkContext.defaultParallelism
    required_tasks = math.ceil(row_count / max_rows_per_task)
    if required_tasks > parallelism:
        return math.ceil(required_tasks / parallelism) * parallelism
    return max(required_tasks, min(parallelism, row_count // _MIN_ROWS_PER_TASK), 1)
