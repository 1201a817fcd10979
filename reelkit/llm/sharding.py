"""A reproducible shuffle into equally long shards.

Rows are numbered from 0 in an order that depends on their values alone.  A
Feistel network permutes the numbers, so a row's place in the shuffled order,
and with it its shard and slot, is computed from its number without sorting by
random keys.  The network works on pairs of digits to a base just above the
square root of the row count; a result past the last row is permuted again
until it lands on one (cycle walking).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 4
#: With n rows some 4 * sqrt(n) places lie past the last row: few rows cannot walk further than
#: this, and for many rows every step back is all but certain.
MAX_WALK = 64
#: Copies of one row are numbered in blocks of this many.
COPY_BLOCK = 1 << 16


def number_rows(rows: DataFrame, buckets: int = 4096) -> DataFrame:
    """``rows`` with ``row_number`` from 0 without gaps, and ``row_count``.

    Rows are ordered by a hash of all their columns, then by the columns, so
    equal tables get equal numbers however they are partitioned.  Equal rows
    are folded before the sort and unfolded after it, so no task sorts a large
    group of copies.
    """
    names = rows.columns
    columns = [f"c{i}" for i in range(len(names))]
    folded = rows.toDF(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    folded = folded.withColumn("_hash", F.xxhash64(*columns)).withColumn(
        "_bucket", F.pmod("_hash", F.lit(buckets))
    )
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # One row for each bucket, whatever the size of the table.
    offsets = (
        folded.groupBy("_bucket")
        .agg(F.sum("_copies").alias("_size"))
        .select(
            "_bucket",
            F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
            F.sum("_size").over(everywhere).alias("row_count"),
        )
    )
    inside = (
        Window.partitionBy("_bucket")
        .orderBy("_hash", *columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first = F.col("_offset") + F.coalesce(F.sum("_copies").over(inside), F.lit(0))
    blocks = F.sequence(F.lit(0), F.expr(f"(_copies - 1) div {COPY_BLOCK}"))
    in_block = F.least(F.lit(COPY_BLOCK), F.col("_copies") - F.col("_block") * COPY_BLOCK)
    return (
        folded.join(F.broadcast(offsets), "_bucket")
        .withColumn("_first", first)
        .withColumn("_block", F.explode(blocks))
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), in_block - 1)))
        .select(
            *(F.col(c).alias(name) for c, name in zip(columns, names)),
            (F.col("_first") + F.col("_block") * COPY_BLOCK + F.col("_copy")).alias("row_number"),
            "row_count",
        )
    )


def permuted(number: Column, count: Column, seed: int) -> Column:
    """``number`` under a permutation of the integers from 0 to ``count`` - 1."""
    base = F.ceil(F.sqrt(count.cast("double"))).cast("long") + 1

    def network(value: Column) -> Column:
        digits = (((value - value % base) / base).cast("long"), value % base)
        for turn in range(ROUNDS):
            high, low = digits
            digits = (low, F.pmod(high + F.pmod(F.xxhash64(low, F.lit(seed + turn)), base), base))
        return digits[0] * base + digits[1]

    steps = F.sequence(F.lit(1), F.lit(MAX_WALK))
    walked = F.aggregate(
        steps, network(number), lambda at, _: F.when(at < count, at).otherwise(network(at))
    )
    return F.when(walked < count, walked).otherwise(
        F.raise_error(F.lit("the cycle walk did not end")).cast("long")
    )


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: a shuffle dealt out over ``n_shards``.

    Shard sizes differ by one row at most and slots count from 0 without gaps.
    The result depends on the rows, the seed and the shard count alone.  Nulls
    are values like any other, repeated rows get a place each, and an empty
    table stays empty.  Columns must be of types that can be grouped by;
    columns already named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    names = rows.columns
    columns = [f"c{i}" for i in range(len(names))]
    numbered = number_rows(rows.toDF(*columns))
    placed = numbered.withColumn(
        "place", permuted(F.col("row_number"), F.col("row_count"), seed)
    )
    return placed.select(
        *(F.col(c).alias(name) for c, name in zip(columns, names)),
        (F.col("place") % n_shards).cast("int").alias("shard"),
        F.expr(f"place div {n_shards}").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write rows with ``shard`` and ``slot`` to one folder a shard, in slot order.

    A shard is split into blocks of ``rows_per_file`` slots, one file each;
    ``path`` must not exist.
    """
    blocks = sharded.withColumn("block", F.expr(f"slot div {rows_per_file}"))
    (
        blocks.repartition("shard", "block")
        .sortWithinPartitions("shard", "block", "slot")
        .write.partitionBy("shard", "block")
        .parquet(path)
    )
