"""Global ranking without funnelling a table through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition.  ``dense_rank_desc`` instead range-partitions the distinct values,
sorts each partition locally, counts each partition (one small row per
partition) and adds the counts of the partitions before it as an offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def dense_rank_desc(values: DataFrame, col: str, rank_col: str = "rank") -> DataFrame:
    """Dense rank of the distinct non-null values of ``col``, 1 for the largest.

    ``values`` may hold repeats; they are removed first (with partial
    aggregation), so equal values share a rank and ranks have no gaps.
    """
    spark = values.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    # After the local sort, monotonically_increasing_id numbers the rows of
    # each partition 0, 1, 2, ... in its lower 33 bits, above the partition id.
    ordered = (
        distinct.repartitionByRange(parts, F.desc(col))
        .sortWithinPartitions(F.desc(col))
        .select(
            col,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .select(
            col,
            "_part",
            (F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33) + 1).alias("_pos"),
        )
    )
    # The borders of the ranges are sampled, so positions and counts must come
    # from one and the same partitioning.
    ensure_checkpoint_dir(spark)
    ordered = ordered.checkpoint()
    # One row per partition: how many values precede it in the global order.
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    return ordered.join(F.broadcast(offsets), "_part").select(
        col, (F.col("_before") + F.col("_pos")).cast("bigint").alias(rank_col)
    )
