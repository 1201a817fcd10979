"""Places and running digests of rows in an order that spans all tasks.

Rows are sorted by ranges, so a group of any size is shared among tasks.  Each
task counts from its own first row; what the tasks before it hold of the same
group is then added from one small summary for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path

#: Odd, so that no power of it loses bits modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(exponents: np.ndarray) -> np.ndarray:
    """``BASE`` to each of ``exponents``, modulo 2**64."""
    result, base, left = np.ones(len(exponents), np.uint64), BASE, exponents.astype(np.uint64)
    while left.any():
        result = np.where(left & np.uint64(1), result * np.uint64(base), result)
        base, left = base * base & _MASK, left >> np.uint64(1)
    return result


def _longs(batch: pa.RecordBatch, names: list[str]) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def _with(batch: pa.RecordBatch, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """``batch`` with ``columns``, which replace those of the same name."""
    made = {n: pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for n, c in columns.items()}
    return pa.RecordBatch.from_pydict({**dict(zip(batch.schema.names, batch.columns)), **made})


def in_order(
    rows: DataFrame, group: list[str], order: list[str], digests: tuple[str, ...] = ()
) -> DataFrame:
    """``rows`` with ``row``, their number from 0 in the whole order, and ``place``, from 1 in their group.

    ``group`` names columns of longs without nulls.  Each of ``digests``, also
    longs, becomes a digest of its values from the group's first row to this
    one, and ``<name>_before`` that up to the row before it, 0 for the first.
    The result is a table in the session's checkpoint folder.
    """
    spark = rows.sparkSession
    before = [f"{name}_before" for name in digests]
    extra = [T.StructField(n, T.LongType()) for n in ("row", "place", *before)]
    final = T.StructType([*rows.schema.fields, *extra])
    local = T.StructType([*final.fields, T.StructField("part", T.IntegerType()), T.StructField("open", T.BooleanType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n_rows, place, sums, is_open = None, 0, 0, [0] * len(digests), True
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack(_longs(batch, group), axis=1)
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
            new[0] = last is not None and (keys[0] != last).any()
            # The group that goes on from the last batch starts ``place`` rows before this one.
            start = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
            places = np.arange(len(keys)) - np.where(start < 0, -place, start) + 1
            opened = (start < 0) & is_open
            columns = {"row": np.arange(n_rows, n_rows + len(keys)), "place": places, "open": opened}
            for i, (name, values) in enumerate(zip(digests, _longs(batch, list(digests)))):
                terms = values.view(np.uint64) * _powers(places)
                totals = np.cumsum(terms)
                skipped = np.where(start > 0, totals[np.maximum(start, 1) - 1], np.uint64(0))
                totals = totals - skipped + np.where(start < 0, np.uint64(sums[i]), np.uint64(0))
                columns |= {name: totals, before[i]: totals - terms}
                sums[i] = int(totals[-1])
            last, place, is_open, n_rows = keys[-1], int(places[-1]), bool(opened[-1]), n_rows + len(keys)
            yield _with(batch, columns).select(local.names)

    path = scratch_path(spark, "ordered")
    keys = [*group, *order]
    (
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("*", *(F.lit(0).cast("long").alias(f.name) for f in extra), F.spark_partition_id().alias("part"))
        .withColumn("open", F.lit(True))
        .mapInArrow(number, local)
        .write.parquet(path)
    )
    table = spark.read.schema(local).parquet(path)
    ends = F.struct("row", F.struct(*group).alias("group"), "place", "open", F.struct(*digests, F.lit(0)).alias("sums"))
    summaries = table.groupBy("part").agg(F.min(ends).alias("first"), F.max(ends).alias("last")).orderBy("part").collect()

    # One entry for each task: rows before it, and what they add to its first group.
    n_parts = summaries[-1].part + 1 if summaries else 0
    rows_before, place_before = np.zeros(n_parts, np.int64), np.zeros(n_parts, np.int64)
    sums_before = np.zeros((len(digests), n_parts), np.uint64)
    n_rows, group_now, place, sums = 0, None, 0, [0] * len(digests)
    for part, first, last in summaries:
        if first.group != group_now:
            place, sums = 0, [0] * len(digests)
        rows_before[part], place_before[part], sums_before[:, part] = n_rows, place, sums
        own = list(last.sums)[: len(digests)]
        if last.open:
            power = pow(BASE, place, 1 << 64)
            place, sums = place + last.place, [(s + power * o) & _MASK for s, o in zip(sums, own)]
        else:
            place, sums = last.place, [o & _MASK for o in own]
        n_rows, group_now = n_rows + last.row + 1, last.group

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, opened = _longs(batch, ["part", "open"])
            row, place = _longs(batch, ["row", "place"])
            shift = np.where(opened, place_before[part], 0)
            columns = {"row": row + rows_before[part], "place": place + shift}
            power = _powers(shift)
            for name, sums in zip([*digests, *before], [*sums_before, *sums_before]):
                own = _longs(batch, [name])[0].view(np.uint64)
                columns[name] = own * power + np.where(opened, sums[part], np.uint64(0))
            yield _with(batch, columns).select(final.names)

    return table.mapInArrow(add, final)
