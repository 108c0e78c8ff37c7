"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crewscore.session import state_root

#: Buckets of IDs by which scans leave out rows that nothing needs.
ID_BUCKETS = 1 << 20

ArrowMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the shared checkpoint folder."""
    state_root(frame.sparkSession)
    return frame.checkpoint()


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, or a variant of it that no column of the frame has."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stream_by(tables: DataFrame, rows: DataFrame, keys: list[str], function: ArrowMap,
              schema: str, order: tuple[str, ...] = ()) -> DataFrame:
    """Stream each key's ``rows`` past the function right after the ``tables`` of that key.

    Unlike a grouped map, a task never holds a key's rows together, however many there are.
    """
    both = (tables.withColumn("is_row", F.lit(False))
            .unionByName(rows.withColumn("is_row", F.lit(True)), allowMissingColumns=True))
    return (both.repartition(*keys).sortWithinPartitions(*keys, "is_row", *order)
            .mapInArrow(function, schema))


class MarkedIds:
    """The buckets of some IDs, sent to every task in a bitmap of fixed size.

    ``filter`` drops most rows with other IDs before any work is spent on them; the few that
    share a bucket must be left out by a join.
    """

    def __init__(self, ids: DataFrame) -> None:
        marks = np.zeros(ID_BUCKETS, bool)
        marks[[row[0] for row in ids.select(self._bucket().alias("bucket")).distinct().collect()]] = True
        self._marks = ids.sparkSession.sparkContext.broadcast(np.packbits(marks))

    @staticmethod
    def _bucket():
        return F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).cast("int")

    def with_mark(self, frame: DataFrame) -> DataFrame:
        return frame.withColumn("bucket", self._bucket())

    def filter(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets = batch.column("bucket").to_numpy()
        return batch.filter(pa.array((self._marks.value[buckets // 8] >> (7 - buckets % 8)) & 1 == 1))
