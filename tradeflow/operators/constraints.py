"""Key, not-NULL and length rules checked before a load.

A keyed table here is a Parquet folder plus these rules; a load first computes the
violations of the incoming rows (and of their keys against the rows already stored) and
writes nothing if there is any.  All rules are evaluated in one pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A load would break the target table's key, not-NULL or length rules."""


def violations(rows: DataFrame, key: str, not_null: list[str], max_lengths: dict[str, int],
               existing: DataFrame | None = None) -> DataFrame:
    """One row per violation: ``key, rule, column_name, occurrences``.

    ``occurrences`` is the number of incoming rows carrying the row's key (plus one when
    the key is already stored in ``existing``).  A repeated key yields one
    ``duplicate_key`` row per row carrying it.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    if existing is not None:
        stored = existing.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_stored", F.lit(1))
        counts = counts.join(stored, key, "left").select(
            key, (F.col("_rows") + F.coalesce("_stored", F.lit(0))).alias("_rows"))
    counted = rows.join(counts.withColumnRenamed(key, "_k"), rows[key].eqNullSafe(F.col("_k"))).drop("_k")
    checks = [F.when(F.col(key).isNotNull() & (F.col("_rows") > 1),
                     F.struct(F.lit("duplicate_key").alias("rule"), F.lit(key).alias("column_name")))]
    for c in [key, *not_null]:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"))))
    for c, limit in max_lengths.items():
        checks.append(F.when(F.char_length(c) > limit,
                             F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name"))))
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return (counted.select(key, "_rows", F.explode(found).alias("_v"))
            .select(key, "_v.rule", "_v.column_name", F.col("_rows").cast("bigint").alias("occurrences")))


def require_no_violations(found: DataFrame, what: str) -> None:
    """Raise ``ConstraintViolation`` when ``found`` has any row."""
    first = found.limit(5).collect()
    if first:
        shown = ", ".join(f"{r['rule']}({r['column_name']})" for r in first)
        raise ConstraintViolation(f"{what}: load blocked by constraint violations: {shown}")
