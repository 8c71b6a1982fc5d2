"""Running totals over a global order, without a single-task window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakeload.llm.tables import stored

_SLICE, _SUM = "_slice", "_sum_in_slice"


def _running(group: list[str], value: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carry = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64)
            keys = [batch.column(g).to_numpy(zero_copy_only=False) for g in group]
            starts = np.zeros(len(values), bool)
            for key in keys:
                starts[1:] |= key[1:] != key[:-1]
            first = tuple(key[0] for key in keys)
            starts[0] = True
            total = np.cumsum(values)
            at = np.flatnonzero(starts)
            before = (total - values)[at]
            if first == last:
                before[0] -= carry
            sums = total - np.repeat(before, np.diff(np.append(at, len(values))))
            last, carry = tuple(key[-1] for key in keys), sums[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums)],
                                             [*batch.schema.names, _SUM])
    return run


def running_total(df: DataFrame, group: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of the long column ``value`` up to and including each row, per group.

    Rows are range-sorted by ``group`` and ``order``, which splits a group of any size over many
    tasks; each task sums its own slice and one row per slice and group carries the offsets. The
    order must be total for reproducible sums, and group columns must not be null.
    """
    ranged = (df.repartitionByRange(*group, *order)
              .sortWithinPartitions(*group, *order)
              .withColumn(_SLICE, F.spark_partition_id()))
    schema = T.StructType([*ranged.schema.fields, T.StructField(_SUM, T.LongType())])
    summed = stored(ranged.mapInArrow(_running(group, value), schema), "running")
    before = Window.partitionBy(*group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (summed.groupBy(*group, _SLICE).agg(F.sum(value).alias("_slice_sum"))
               .withColumn("_before", F.coalesce(F.sum("_slice_sum").over(before), F.lit(0)))
               .drop("_slice_sum"))
    return (summed.join(offsets, [*group, _SLICE])
            .withColumn(out, F.col(_SUM) + F.col("_before"))
            .drop(_SLICE, _SUM, "_before"))
