"""Dense numbering of rows in a global order without one task seeing every row.

The rows are range-partitioned and sorted by the order, each row takes its
position within its partition, and per-partition offsets (one row per
partition, so a bounded broadcast) turn that into a global sequence. The
sorted frame is checkpointed first so both uses see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.operators.joins import checkpoint_dir


def number_rows(df: DataFrame, order_cols: list[str], start: int = 1, name: str = "seq") -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_cols`` (a total order)."""
    checkpoint_dir(df.sparkSession)
    ordered = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    counts = ordered.groupBy("__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mono").alias("__first")
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    numbered = ordered.join(F.broadcast(offsets), "__part").withColumn(
        name, F.lit(start) + F.col("__offset") + (F.col("__mono") - F.col("__first"))
    )
    return numbered.drop("__part", "__mono", "__first", "__offset")
