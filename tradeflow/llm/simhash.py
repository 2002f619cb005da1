"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint bit is set where more than half of the document's shingle hashes have it set.
Two documents are linked when their fingerprints differ in at most ``radius`` bits, and a
group of near-duplicates is a connected component of these links.

Finding the links is exact.  Every bit position gets a non-zero vector of ``radius + 1``
bits; each non-zero vector ``v`` makes one table whose mask keeps the positions with an odd
overlap with ``v``.  Any ``radius`` positions span less than the whole space, so some table
masks all of them out: two fingerprints within the radius agree on that table's key.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.texts import map_batches, utf8
from tradeflow.session import ensure_checkpoint_dir
from tradeflow.sources.tables import read_table

BITS = 64
HASH_SEED = 42
# Row v: the eight bits of byte value v, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 for null and for texts without a word.

    Letters A-Z count as lower case.  A text of fewer than ``shingle`` words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, n)
    seen = np.bincount((hashes.view(np.uint8).reshape(n, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (signed long) of every row, from its whole text."""
    def work(batch: pa.RecordBatch):
        yield {"doc_id": batch.column(0), "fingerprint": [fingerprint(t, shingle) for t in utf8(batch.column(1))]}

    return map_batches(docs, ["doc_id", "text"], work, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` positions are all clear in one of them."""
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _flipped(value: Column) -> Column:
    """The value and each value one bit away from it."""
    flips = [0] + [1 << i for i in range(BITS - 1)] + [-(1 << (BITS - 1))]
    return F.transform(F.array(*[F.lit(f).cast("long") for f in flips]), lambda flip: value.bitwiseXOR(flip))


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a, b`` that connect exactly the distinct fingerprints within ``radius`` bits.

    A table key shared by two fingerprints is settled by comparing them.  Where more share
    one, comparing all pairs would grow with the square of the group; instead each of them
    is sent to all values one bit away.  For a radius of 2 two fingerprints are within it
    exactly if they meet at such a value, and at most 65 can meet there.
    """
    if radius != 2:
        raise ValueError("crowded keys are resolved for a radius of 2 bits")
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.lit(m).cast("long").alias("mask"))
                       for i, m in enumerate(covering_masks(radius))])
    keyed = (prints.select("fingerprint", F.explode(tables).alias("x"))
             .select("fingerprint", F.col("x.t").alias("t"), F.col("fingerprint").bitwiseAND(F.col("x.mask")).alias("key")))
    shared = (keyed.groupBy("t", "key")
              .agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
              .where("n > 1").checkpoint())
    pairs = shared.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).select("a", "b")
    crowded = keyed.join(shared.where("n > 2").select("t", "key"), ["t", "key"], "left_semi").select("fingerprint").distinct()
    meeting = (crowded.select("fingerprint", F.explode(_flipped(F.col("fingerprint"))).alias("near"))
               .groupBy("near").agg(F.collect_set("fingerprint").alias("group")).where(F.size("group") > 1))
    stars = meeting.select(F.explode("group").alias("a"), F.array_min("group").alias("b")).where("a != b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own included.
    Null and wordless texts share the fingerprint 0 and are linked like others.  Repeated
    rows are repeated in the result; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = fingerprints(docs, shingle).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (printed.join(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` that are the smallest ``doc_id`` of their near-duplicate group.

    Of rows that repeat a ``doc_id`` one stays.  Rows without a ``doc_id`` all stay.
    """
    found = near_duplicates(docs, shingle, radius)
    first = found.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
