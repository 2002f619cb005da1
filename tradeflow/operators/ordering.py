"""Ordered numbering without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY ...)`` with no ``PARTITION BY`` makes Spark move every row
into one task.  Here the rows are range-partitioned on the order instead, each range is
tagged with its index and the tagged rows are checkpointed, so the ranges stay fixed even
if a task is retried.  Rows are numbered inside their range, and a range's offset is the
number of rows in all earlier ranges (a table with one row per range).  ``lead``/``lag``
become equi-joins on ``n +- k`` and ``ntile`` is arithmetic on ``n`` and the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.session import ensure_checkpoint_dir

_BUCKET = "_range_bucket"


def _order_cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_row_number(df: DataFrame, order, name: str = "n", buckets: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order``, which must be a total order."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_cols(order)
    tagged = (df.repartitionByRange(buckets, *cols)
              .withColumn(_BUCKET, F.spark_partition_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range: the window below runs over at most ``buckets`` rows.
    offsets = counts.select(
        _BUCKET,
        F.coalesce(F.sum("_rows").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*cols))
    return (tagged.join(F.broadcast(offsets), _BUCKET)
            .withColumn(name, (local + F.col("_offset")).cast("long"))
            .drop(_BUCKET, "_offset"))


def ntile_of(position: Column, total: Column, tiles: int) -> Column:
    """``NTILE(tiles)`` for 1-based ``position`` among ``total`` rows.

    The first ``total % tiles`` tiles hold one row more than the others; with fewer rows
    than tiles each row is its own tile.
    """
    q = F.floor(total / F.lit(tiles))
    r = total - q * F.lit(tiles)
    big = r * (q + 1)
    return F.when(position <= big, F.ceil(position / (q + 1))) \
        .otherwise(r + F.ceil((position - big) / q)).cast("int")
