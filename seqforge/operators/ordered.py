"""Running aggregates over long ordered sequences without one-task windows.

A window partitioned only by a group key puts the whole group in one task.  A
topic partition or a file may hold a large share of all rows, so we cut each
group into chunks of consecutive order values, run the window inside chunks,
and carry the chunk-level aggregate across chunks through a small summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def max_before(df: DataFrame, group: Sequence[str], order: str, value: str,
               out: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``group`` with
    a smaller ``order`` (null for the first row).  ``order`` is an integer.
    """
    group = list(group)
    chunked = df.withColumn("_chunk", F.expr(f"`{order}` div {int(chunk_size)}"))
    per_chunk = chunked.groupBy(*group, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*group, "_chunk", F.max("_chunk_max").over(earlier).alias("_carried"))
    inside = Window.partitionBy(*group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local", F.max(value).over(inside))
    return (local.join(carried, [*group, "_chunk"])
            .withColumn(out, F.greatest("_carried", "_local"))
            .drop("_chunk", "_carried", "_local"))
