"""Shuffle partition sizing based on row counts.

Spark sizes tasks by compressed bytes. An hourly count takes a few bytes compressed but about 200 in memory once
features are added, so default-sized tasks would each sort millions of wide rows.
"""

from __future__ import annotations

import math
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ROWS_PER_TASK = 500_000


def estimate_task_count(*dfs: DataFrame) -> int | None:
    """Estimate the number of tasks needed for the DataFrames' input rows, or return None if one per core is enough.

    The DataFrames are not evaluated: row counts come from the Parquet footers of their input files, regardless of
    file name. Files in other formats count as empty.
    """
    spark = dfs[0].sparkSession
    input_files = {unquote(file) for df in dfs for file in df.inputFiles()}
    if not input_files:
        return None
    escaped_paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", file) for file in sorted(input_files)
    ]
    footer_scan_df = (
        spark.read.schema(StructType())
        .option("ignoreCorruptFiles", True)
        .parquet(*escaped_paths)
    )
    num_tasks = math.ceil(footer_scan_df.count() / ROWS_PER_TASK)
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large DataFrame by ``keys`` to bound task size.

    Downstream windows and aggregations on the same keys reuse this partitioning.
    """
    num_partitions = estimate_task_count(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows
