"""Passing whole texts through Arrow-batched Python in Spark tasks.

A word is a maximal run of characters other than the space and the control characters tab
to carriage return.  ``bytes.split()`` cuts UTF-8 text at exactly these characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def binary(column: pa.Array) -> pa.Array:
    """The column's texts as an array of UTF-8 bytes."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())


def utf8(column: pa.Array) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes, nulls kept."""
    return binary(column).to_pylist()


def map_batches(rows: DataFrame, columns: list[str],
                work: Callable[[pa.RecordBatch], Iterable[dict]], schema: str) -> DataFrame:
    """Apply ``work`` to Arrow batches of ``columns`` in the tasks that read the rows.

    ``work`` gets one batch and yields dictionaries of equally long columns that match
    ``schema``.  Other columns of ``rows`` never reach Python, whatever their names.
    """
    out = StructType.fromDDL(schema)
    names = out.fieldNames()
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for made in work(batch):
                arrays = [made[n] if isinstance(made[n], pa.Array) else pa.array(made[n], arrow.field(n).type)
                          for n in names]
                yield pa.RecordBatch.from_arrays(
                    [a if a.type == arrow.field(n).type else a.cast(arrow.field(n).type)
                     for n, a in zip(names, arrays)], names=names)

    return rows.select(*[F.col(f"`{c}`") for c in columns]).mapInArrow(run, out)
