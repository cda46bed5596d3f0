"""Matrices that tasks fill from their own rows, added up over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]],
           kind: type = np.float64) -> dict[int, np.ndarray]:
    """The sum of every named matrix that ``part`` makes of the batches of ``rows``, by name.

    A name stands for matrices of one shape.  Each task adds up its own and sends them row by row,
    so that no task meets more than one row of every other task's matrix.  Numbers are added in
    order of size: the result doesn't depend on which task comes first.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for name, matrix in part(batch):
                total[name] = total[name] + matrix if name in total else matrix.astype(kind)
        for name, matrix in total.items():
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(matrix), name, dtype=np.int32)), pa.array(np.arange(len(matrix), dtype=np.int32)),
                pa.array([line.tobytes() for line in matrix], pa.binary())], names=["name", "line", "cells"])

    def add(table: pa.Table) -> pa.Table:
        cells = np.stack([np.frombuffer(x.as_py(), dtype=kind) for x in table.column("cells")])
        cells.sort(axis=0)
        return table.slice(0, 1).set_column(2, "cells", pa.array([cells.sum(axis=0).tobytes()], pa.binary()))

    schema = "name int, line int, cells binary"
    found = rows.mapInArrow(fill, schema).groupBy("name", "line").applyInArrow(add, schema).toPandas().sort_values(["name", "line"])
    return {int(name): np.stack([np.frombuffer(x, dtype=kind) for x in lines["cells"]]) for name, lines in found.groupby("name")}
