"""Connected components of a link table, by alternating large-star and small-star steps.

Each step is an aggregate (a node's smallest neighbour) joined back to the links, so a node
with very many links is pre-aggregated and its join can be split; no node's links are ever
gathered in one place.  The links are checkpointed after every round: a lost executor costs
at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has two columns of one ordered type, in any direction; self-links, repeats and
    nulls are ignored.  Returns ``node, root`` for every node that has a link, roots included.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("apart"))
             .where("apart").select("a", "b").distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = _small_star(_large_star(links)).checkpoint()
    members = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
