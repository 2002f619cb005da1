"""Table changes as snapshots plus a change feed.

Parquet tables cannot be updated in place, so every change takes the current table as a
DataFrame and returns ``(new_table, changes)``.  ``changes`` has one row per affected row:
``action`` (``INSERT``, ``UPDATE`` or ``DELETE``), the row's ``key``, and ``before`` and
``after`` structs holding the whole row (NULL where the row did not exist).  Both outputs
are projections of one classified DataFrame, so they always agree, and replaying the
changes on the old table gives the new one.

Rows whose predicate is NULL are left alone, as in SQL: a predicate selects a row only
when it is true.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow.operators.ordering import global_row_number


class DuplicateSourceKeyError(ValueError):
    """A merge source holds two rows for one target key."""


def _row(df: DataFrame, prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in df.columns])


def _null_row(schema: StructType) -> Column:
    return F.lit(None).cast(schema)


def align(rows: DataFrame, schema: StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Give ``rows`` the target schema: columns in order and type, omitted ones from ``defaults`` or NULL."""
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def assign_new_keys(rows: DataFrame, existing: DataFrame, key: str, order: list, high_water: int | None = None,
                    name: str | None = None) -> DataFrame:
    """Give ``rows`` keys ``max(existing key, high_water) + 1, + 2, ...`` following ``order``.

    The base is one scalar aggregate; the numbering is range-bucketed (no single-task
    window), so batches of any size are keyed in parallel.
    """
    base = existing.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    if high_water is not None:
        base = F.greatest(base, F.lit(high_water))
    numbered = global_row_number(rows, order, name="_seq")
    return numbered.withColumn(name or key, (base + F.col("_seq")).cast("bigint")).drop("_seq")


def insert_rows(table: DataFrame, rows: DataFrame, key: str, defaults: dict[str, Column] | None = None):
    """Append ``rows`` (aligned to the table's schema); changes are ``INSERT`` rows."""
    new = align(rows, table.schema, defaults)
    changes = new.select(F.lit("INSERT").alias("action"), F.col(key).alias("key"),
                         _null_row(StructType(table.schema.fields)).alias("before"), _row(new).alias("after"))
    return table.unionByName(new), changes


def delete_rows(table: DataFrame, predicate: Column, key: str):
    """``DELETE ... WHERE predicate``; rows where the predicate is NULL stay."""
    flagged = table.withColumn("_hit", F.coalesce(predicate, F.lit(False)))
    new = flagged.where(~F.col("_hit")).drop("_hit")
    gone = flagged.where(F.col("_hit")).drop("_hit")
    changes = gone.select(F.lit("DELETE").alias("action"), F.col(key).alias("key"), _row(gone).alias("before"),
                          _null_row(StructType(table.schema.fields)).alias("after"))
    return new, changes


def update_rows(table: DataFrame, predicate: Column, assignments: dict[str, Column], key: str):
    """``UPDATE ... SET col = value WHERE predicate``; every value reads the old row."""
    flagged = table.withColumn("_hit", F.coalesce(predicate, F.lit(False)))
    after = {c: (F.when(F.col("_hit"), assignments[c].cast(table.schema[c].dataType)).otherwise(F.col(c))
                 if c in assignments else F.col(c)) for c in table.columns}
    both = flagged.select(*[F.col(c).alias(f"_old_{c}") for c in table.columns],
                          *[v.alias(c) for c, v in after.items()], "_hit")
    new = both.select(*table.columns)
    hit = both.where(F.col("_hit"))
    changes = hit.select(F.lit("UPDATE").alias("action"), F.col(key).alias("key"),
                         F.struct(*[F.col(f"_old_{c}").alias(c) for c in table.columns]).alias("before"),
                         F.struct(*[F.col(c) for c in table.columns]).alias("after"))
    return new, changes


def check_unique_source(source: DataFrame, key: str) -> None:
    """Raise if two source rows share a non-NULL key (a merge would update one row twice)."""
    dupes = source.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
    first = dupes.limit(1).collect()
    if first:
        raise DuplicateSourceKeyError(f"merge source holds {first[0]['count']} rows for {key} = {first[0][key]}")


def merge_upsert(table: DataFrame, source: DataFrame, key: str, assignments: dict[str, Column]):
    """``MERGE table USING source ON key``: update matches with ``assignments``, insert the rest.

    ``assignments`` are expressions over the target's columns (as ``t_<col>``) and the
    source's (as ``s_<col>``).  A NULL source key never matches.  Repeated source keys
    raise before anything is computed.

    The merge is planned as three joins against the source's keys rather than one full
    outer join: untouched target rows (anti join), matched rows (inner join) and new
    source rows (anti join against the matched keys).  A small source is broadcast and
    the target is then never shuffled; a large one falls back to ordinary shuffle joins.
    """
    check_unique_source(source, key)
    src = align(source, table.schema)
    source_keys = src.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    untouched = table.join(source_keys, F.col(key) == F.col("_k"), "left_anti")
    t = table.select(*[F.col(c).alias(f"t_{c}") for c in table.columns])
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in table.columns])
    matched = t.join(s, F.col(f"t_{key}") == F.col(f"s_{key}"))
    updated = matched.select(
        *[F.col(f"t_{c}") for c in table.columns],
        *[(assignments[c].cast(table.schema[c].dataType) if c in assignments else F.col(f"t_{c}")).alias(c)
          for c in table.columns])
    matched_keys = matched.select(F.col(f"s_{key}").alias("_m"))
    inserted = src.join(matched_keys, F.col(key) == F.col("_m"), "left_anti")
    old_row = F.struct(*[F.col(f"t_{c}").alias(c) for c in table.columns])
    new_row = F.struct(*[F.col(c) for c in table.columns])
    null_row = _null_row(StructType(table.schema.fields))
    new = untouched.unionByName(updated.select(*table.columns)).unionByName(inserted)
    changes = (updated.select(F.lit("UPDATE").alias("action"), F.col(key).alias("key"), old_row.alias("before"),
                              new_row.alias("after"))
               .unionByName(inserted.select(F.lit("INSERT").alias("action"), F.col(key).alias("key"),
                                            null_row.alias("before"), _row(inserted).alias("after"))))
    return new, changes


def replay(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a change feed to the old table (used to check that a feed is complete)."""
    touched = changes.select(F.col("key").alias(key)).where(F.col(key).isNotNull())
    untouched = table.join(touched, key, "left_anti")
    written = changes.where(F.col("action") != "DELETE").select("after.*")
    return untouched.unionByName(written)
