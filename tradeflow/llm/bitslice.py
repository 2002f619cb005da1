"""Exact top-k search by inner product over a bit-sliced index.

Vectors are turned into integers, and a block of candidates is stored by bit: slice ``j`` of
attribute ``d`` is a bitmap with one bit per row.  A query's scores are added up for all
rows at once with bitwise logic (full adders over bitmaps), which yields the sum's own
slices.  The best rows are then selected from the most significant slice downward.

The lowest ``COARSE_BITS`` bits of the attributes are left out of the slices, so a sum is
known within a fixed error.  Rows near the selection's boundary are resolved by their exact
integer scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.session import ensure_checkpoint_dir
from tradeflow.sources.tables import read_table

COARSE_BITS = 4


class SliceIndex:
    """Bitmaps over the rows of an integer matrix."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.low = rows.min(axis=0) >> COARSE_BITS
        coarse = (rows >> COARSE_BITS) - self.low
        self.words = -(-len(rows) // 64)
        padded = np.zeros((rows.shape[1], self.words * 64), dtype=np.int64)
        padded[:, :len(rows)] = coarse.T
        self.slices = [[_bitmap(values >> j & 1) for j in range(int(values.max()).bit_length())] for values in padded]
        # The attributes' complements stand for negative weights: -w*x = w*(top - x) - w*top.
        self.tops = [(1 << len(s)) - 1 for s in self.slices]
        self.inverse = [[~bits for bits in s] for s in self.slices]

    def coarse_sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, lowest first, of every row's weighted sum up to a constant of the query."""
        columns: list[list[np.ndarray]] = []
        for d, weight in enumerate(query.tolist()):
            bitmaps = self.slices[d] if weight > 0 else self.inverse[d]
            for i in range(abs(weight).bit_length()):
                if abs(weight) >> i & 1:
                    for j, bits in enumerate(bitmaps):
                        while len(columns) <= i + j:
                            columns.append([])
                        columns[i + j].append(bits)
        sums = []
        place = 0
        while place < len(columns):
            column = columns[place]
            if place + 1 == len(columns) and len(column) > 1:
                columns.append([])
            while len(column) > 1:
                a, b = column.pop(), column.pop()
                half = a ^ b
                if column:
                    c = column.pop()
                    columns[place + 1].append((a & b) | (half & c))
                    column.append(half ^ c)
                else:
                    columns[place + 1].append(a & b)
                    column.append(half)
            sums.append(column[0] if column else np.zeros(self.words, dtype=np.uint64))
            place += 1
        return sums

    def top(self, query: np.ndarray, k: int) -> np.ndarray:
        """Row numbers that hold the ``k`` highest exact scores, ties at the boundary included."""
        count = len(self.rows)
        if count <= k:
            return np.arange(count)
        sums = self.coarse_sums(query)
        chosen = _bitmap(np.arange(self.words * 64) < count)
        sure = np.zeros(self.words, dtype=np.uint64)
        needed, threshold = k, 0
        for place in range(len(sums) - 1, -1, -1):
            high = chosen & sums[place]
            found = int(np.bitwise_count(high).sum())
            if found >= needed:
                chosen, threshold = high, threshold | 1 << place
            else:
                sure, needed = sure | high, needed - found
                chosen = chosen & ~sums[place]
        # ``threshold`` is the k-th highest coarse sum.  A row's exact score lies above its coarse
        # one by at most ``slack``, or below it by the part of the negative weights.
        slack = int(np.abs(query).sum()) * ((1 << COARSE_BITS) - 1)
        near = _rows(_at_least(sums, -(-(threshold * (1 << COARSE_BITS) - slack) >> COARSE_BITS), self.words), count)
        exact = self.rows[near] @ query
        return near[exact >= np.partition(exact, -k)[-k]]


def _bitmap(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags.astype(bool), bitorder="little").view(np.uint64)


def _rows(bits: np.ndarray, count: int) -> np.ndarray:
    return np.nonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")[:count])[0]


def _at_least(sums: list[np.ndarray], bound: int, words: int) -> np.ndarray:
    """Rows whose sum is ``bound`` or more, compared from the highest slice downward."""
    equal = np.full(words, ~np.uint64(0))
    if bound <= 0:
        return equal
    above = np.zeros(words, dtype=np.uint64)
    for place in range(max(len(sums), bound.bit_length()) - 1, -1, -1):
        bits = sums[place] if place < len(sums) else np.zeros(words, dtype=np.uint64)
        if bound >> place & 1:
            equal = equal & bits
        else:
            above, equal = above | (equal & bits), equal & ~bits
    return above | equal


def integer_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, v`` with ``v`` = floor(scale * component), without unusable vectors.

    Vectors that are null, empty or hold a null or non-finite component are left out, and so
    are rows without a ``vec_id``; equal rows count once.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (table.where("vec_id is not null and size(embedding) > 0").where(usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")).distinct())


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros, which add nothing to a score."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _numbers(count: int) -> Column:
    """One row for each number from 0 to ``count - 1``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 16384,
                block_queries: int = 1024) -> DataFrame:
    """Each query's ``k`` highest inner products over all other vectors, ties to the smaller id.

    Both inputs have ``vec_id, v`` (arrays of long).  Returns ``query_id, rank, vec_id, score``;
    fewer rows than ``k`` where there are fewer vectors.  Blocks of queries meet blocks of
    candidates, each pair in a task of its own, and only a block's best rows leave it.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    n, m = vectors.count(), queries.count()
    blocks, groups = max(1, -(-n // block_rows)), max(1, -(-m // block_queries))
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    rows = vectors.select("vec_id", "v", block.alias("block"), _numbers(groups).alias("group"))
    asked = queries.select("vec_id", "v", _numbers(blocks).alias("block"), group.alias("group"))

    def search(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(wanted):
            width = max(candidates["v"].map(len).max(), wanted["v"].map(len).max())
            ids = candidates["vec_id"].to_numpy()
            index = SliceIndex(_matrix(candidates["v"], width))
            for query_id, query in zip(wanted["vec_id"].tolist(), _matrix(wanted["v"], width)):
                # One more than k: the query itself may be among them.
                best = index.top(query, k + 1)
                best = best[ids[best] != query_id]
                scores = index.rows[best] @ query
                order = np.lexsort((ids[best], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best][order], "score": scores[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = (rows.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"))
