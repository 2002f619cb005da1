"""Running totals and previous rows within groups of any size.

A window over a group puts the whole group into one task.  Here rows are sorted into ranges of
(group, order) instead, and a group that reaches over several ranges takes along what its earlier
ranges add.  Such a group is the first or last one of each range it touches, so what has to be
sent to all tasks is a table with at most two rows a range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.session import new_output_path

RANGE = "_range"


def write_down(rows: DataFrame, job: str = "running") -> DataFrame:
    """``rows`` as a table in the shared work folder.

    A lost executor costs no earlier step, and later plans see the table's real size; after
    ``checkpoint()`` they would multiply the estimates of all joins before it.
    """
    path = new_output_path(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_ranges(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` written down in ranges of ``group`` and ``order``; the column ``RANGE`` numbers them."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written, so that a range holds the same rows when a task is run again.
    return write_down(rows.repartitionByRange(ranges, group, *order).withColumn(RANGE, F.spark_partition_id()))


def _at_edges(ranged: DataFrame, group: str) -> DataFrame:
    """Rows of the first and the last group of each range."""
    edges = (ranged.groupBy(RANGE).agg(F.min(group).alias("first"), F.max(group).alias("last"))
             .select(RANGE, F.explode(F.array_distinct(F.array("first", "last"))).alias(group)))
    return ranged.join(F.broadcast(edges), [RANGE, group])


def _earlier(group: str) -> Window:
    return Window.partitionBy(group).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)


def running(ranged: DataFrame, group: str, order: list[str],
            totals: dict[str, tuple[Callable[[Column], Column], Column, Callable[[Column, Column], Column]]]) -> DataFrame:
    """Add running totals within each ``group``, the row itself included.

    ``ranged`` comes from ``in_ranges``.  ``totals`` maps each new column to an aggregate function,
    its argument, and a function that joins two partial totals.  ``group`` has no nulls.
    """
    parts = _at_edges(ranged, group).groupBy(RANGE, group).agg(*[how(column).alias(name) for name, (how, column, _) in totals.items()])
    carried = parts.select(RANGE, group, *[how(F.col(name)).over(_earlier(group)).alias(f"_{name}") for name, (how, _, _) in totals.items()])
    inside = Window.partitionBy(RANGE, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.withColumns({name: how(column).over(inside) for name, (how, column, _) in totals.items()})
    return (found.join(F.broadcast(carried), [RANGE, group], "left")
            .withColumns({name: F.when(F.col(f"_{name}").isNull(), F.col(name)).otherwise(join(F.col(name), F.col(f"_{name}")))
                          for name, (_, _, join) in totals.items()})
            .drop(*[f"_{name}" for name in totals]))


def running_sum(ranged: DataFrame, group: str, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """``running`` for sums of columns without nulls."""
    return running(ranged, group, order, {name: (F.sum, column, lambda a, b: a + b) for name, column in sums.items()})


def previous(ranged: DataFrame, group: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the previous row's ``value`` in its group, null in the first row.

    ``value`` is not null, and ``order`` has no ties within a group.
    """
    ends = _at_edges(ranged, group).groupBy(RANGE, group).agg(F.max_by(value, F.struct(*order)).alias("_end"))
    carried = ends.select(RANGE, group, F.last("_end", ignorenulls=True).over(_earlier(group)).alias("_carried"))
    before = F.lag(value).over(Window.partitionBy(RANGE, group).orderBy(*order))
    return (ranged.withColumn(name, before).join(F.broadcast(carried), [RANGE, group], "left")
            .withColumn(name, F.coalesce(name, "_carried")).drop("_carried"))
