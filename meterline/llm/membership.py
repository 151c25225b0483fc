"""A fixed-size membership filter that prunes rows before an exact join.

The filter is a bit table of a bounded size, whatever the number of values put
in, so it may be sent to every task. It never rejects a value that was put in; the
few others it lets through are dropped by the exact join that follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import distinct, mix

#: Bits of the table as a power of two; 2**24 bits take 2 MB.
TABLE_POWER = 24

#: The same for the largest table, of 32 MB, and the bits that a table has for each value expected, if that is told.
MOST_POWER, VALUE_BITS = 28, 4


class MembershipFilter:
    """Tells for 64-bit values whether they may be among those of a DataFrame column."""

    def __init__(self, table: np.ndarray):
        self._table = table

    @classmethod
    def of(cls, values: DataFrame, expected: int = 0) -> MembershipFilter:
        """Build the filter from a DataFrame with one ``long`` column; nulls are ignored.

        A table of the usual size lets ever more other values through as it
        fills; many ``expected`` values get a larger one.
        """
        power = min(max(TABLE_POWER, (VALUE_BITS * expected).bit_length()), MOST_POWER)
        marks = (values.toDF("value").dropna().mapInArrow(lambda batches: _marks(batches, power), "slot int, bits long")
                       .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toPandas())
        table = np.zeros(1 << (power - 6), np.uint64)
        table[marks["slot"].to_numpy()] = marks["bits"].to_numpy().astype(np.int64).view(np.uint64)
        return cls(table)

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        slot, bit = _place(values, len(self._table).bit_length() + 5)
        return (self._table[slot] >> bit) & np.uint64(1) == 1


def split_by(docs: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Part rows into those whose key is surely not in ``keys`` and the rest, with their ``key`` and ``row``.

    The first part, mostly nearly all rows, needs no join and so no shuffle of
    its texts. A null key is in the first part.
    """
    wanted = MembershipFilter.of(keys)
    keyed = docs.select(F.struct("*").alias("row"), key.cast("long").alias("key"))

    def part(held: bool) -> DataFrame:
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column("key")
                may = wanted.may_hold(pc.fill_null(values, 0).to_numpy()) & pc.is_valid(values).to_numpy(False)
                yield batch.filter(pa.array(may == held))

        return keyed.mapInArrow(choose, keyed.schema)

    return part(False).select("row.*"), part(True)


def without(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """The rows whose key is not among those of ``dropped``, a DataFrame of one column."""
    dropped = dropped.toDF("key")
    surely_kept, others = split_by(docs, key, dropped)
    return surely_kept.union(others.join(dropped, "key", "left_anti").select("row.*"))


def _place(values: np.ndarray, power: int) -> tuple[np.ndarray, np.ndarray]:
    place = mix(values.view(np.uint64)) >> np.uint64(64 - power)
    return (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)


def _marks(batches: Iterator[pa.RecordBatch], power: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slot, bit = _place(distinct(batch.column(0).to_numpy(zero_copy_only=False)), power)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slot.astype(np.int32)), pa.array((np.uint64(1) << bit).view(np.int64))], ["slot", "bits"])
