"""Following parent pointers to their end (billing chains, reporting lines).

Input: one row per node with its ``parent``.  A chain stops at a node that is its own
parent, or whose parent is not a node (that node is the root), or where a node would
repeat (a cycle: no root).  ``hops`` is the number of steps taken, which is the number of
distinct nodes on the walk minus one in every case.

The walk is computed by pointer doubling: every round replaces each pointer by its
pointer's pointer and adds the distances, so a chain of length L resolves in about
log2(L) rounds of one equi-join each, and each round is checkpointed to keep the lineage
short.  Nodes that never reach a root lead into a cycle; for those the cycle is found
(the pointers after more than N steps lie on it), labelled by its smallest node and
measured, and the tail up to the cycle is measured the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import ensure_checkpoint_dir


def _jump(moving: DataFrame, state: DataFrame) -> DataFrame:
    """One doubling round for the ``moving`` part of ``node, ptr, dist, ptr_end``."""
    target = state.select(F.col("node").alias("_t"), F.col("ptr").alias("_tp"), F.col("dist").alias("_td"),
                          F.col("ptr_end").alias("_te"))
    return (moving.join(target, F.col("ptr") == F.col("_t"))
            .select("node", F.col("_tp").alias("ptr"), (F.col("dist") + F.col("_td")).alias("dist"),
                    F.col("_te").alias("ptr_end")))


def _double_until(state: DataFrame, limit: int, rounds: int) -> DataFrame:
    """Jump until every pointer rests on an end node or has walked more than ``limit`` steps.

    Nodes that are there are set aside: later rounds look them up but no longer move them.
    """
    is_settled = F.col("ptr_end") | (F.col("dist") > limit)
    settled, moving = state.where(is_settled), state.where(~is_settled)
    for _ in range(rounds):
        if moving.isEmpty():
            break
        moved = _jump(moving, settled.unionByName(moving)).checkpoint(eager=True)
        settled, moving = settled.unionByName(moved.where(is_settled)), moved.where(~is_settled)
    return settled.unionByName(moving)


def _start(step: DataFrame, ends: DataFrame) -> DataFrame:
    """Initial doubling state from ``node, ptr`` and the set of end nodes."""
    flagged = ends.select(F.col("node").alias("_e"), F.lit(True).alias("_is_end"))
    return (step.join(flagged, F.col("ptr") == F.col("_e"), "left")
            .select("node", "ptr", F.when(F.col("ptr") == F.col("node"), 0).otherwise(1).alias("dist"),
                    F.coalesce("_is_end", F.lit(False)).alias("ptr_end"))
            .checkpoint(eager=True))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """``node, parent`` -> ``node, root, hops`` (root NULL for walks that end in a cycle)."""
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = edges.select("node", "parent").dropDuplicates(["node"]).checkpoint(eager=True)
    total = nodes.count()
    rounds = int(math.ceil(math.log2(total + 1))) + 2
    present = nodes.select(F.col("node").alias("_p"))
    step = (nodes.join(present, F.col("parent") == F.col("_p"), "left")
            .select("node", F.when(F.col("_p").isNotNull() & (F.col("parent") != F.col("node")), F.col("parent"))
                    .otherwise(F.col("node")).alias("ptr"))).checkpoint(eager=True)
    ends = step.where(F.col("ptr") == F.col("node")).select("node")
    state = _double_until(_start(step, ends), total, rounds)
    resolved = state.where(F.col("ptr_end")).select("node", F.col("ptr").alias("root"), F.col("dist").alias("hops"))
    looping = state.where(~F.col("ptr_end")).select("node", "ptr").checkpoint(eager=True)
    if looping.limit(1).count() == 0:
        return resolved
    return resolved.unionByName(_cycle_walks(step, looping, rounds))


def _cycle_walks(step: DataFrame, looping: DataFrame, rounds: int) -> DataFrame:
    """``node, root=NULL, hops`` for nodes whose walk ends in a cycle."""
    members = looping.select("node")
    sub = step.join(members, "node", "left_semi").checkpoint(eager=True)
    size = sub.count()
    on_cycle = looping.select(F.col("ptr").alias("node")).distinct()
    # Label each cycle by its smallest node: carry the minimum seen along doubled pointers.
    label = sub.join(on_cycle, "node", "left_semi").select("node", "ptr", F.col("node").alias("low"))
    for _ in range(rounds):
        target = label.select(F.col("node").alias("_t"), F.col("ptr").alias("_tp"), F.col("low").alias("_tl"))
        label = (label.join(target, F.col("ptr") == F.col("_t"))
                 .select("node", F.col("_tp").alias("ptr"), F.least("low", "_tl").alias("low"))
                 .checkpoint(eager=True))
    length = label.groupBy("low").agg(F.count(F.lit(1)).alias("cycle_length"))
    entry = label.select(F.col("node").alias("_entry"), "low").join(length, "low")
    # Tail: distance from each node to the first cycle node on its walk.
    tail_step = sub.join(on_cycle.select(F.col("node").alias("_c")), F.col("node") == F.col("_c"), "left") \
        .select("node", F.when(F.col("_c").isNotNull(), F.col("node")).otherwise(F.col("ptr")).alias("ptr"))
    tails = _double_until(_start(tail_step, on_cycle), size, rounds)
    return (tails.join(entry, F.col("ptr") == F.col("_entry"))
            .select("node", F.lit(None).cast("long").alias("root"),
                    (F.col("dist") + F.col("cycle_length") - 1).alias("hops")))
