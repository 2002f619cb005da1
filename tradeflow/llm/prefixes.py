"""The trie of conversation prefixes: which openings conversations share, and what sharing saves.

Each distinct sequence of first turns is a node.  Figures over a node's whole subtree come from an
Euler tour of the trie: every node has an arc into it and an arc out of it, each knows its
successor, and pointer doubling ranks them all in as many joins as the tour's length has binary
digits.  With weights put on the arcs in that order, a subtree's total is the difference of two
prefix sums.

A long conversation, or an opening that most conversations share, is never gathered in one task:
orderings are cut into ranges, and only what a range adds to the next one is sent on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.ordering import global_row_number
from tradeflow.operators.running import in_ranges, running, running_sum, write_down
from tradeflow.session import ensure_checkpoint_dir

IDS_AT_ONCE = 10_000


def number_turns(turns: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, counting each conversation's turns from 1 by ``turn`` (nulls first) and then ``order``.

    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    ranged = in_ranges(turns.where("conv_id is not null").withColumn("_one", F.lit(1)), "conv_id", ["turn", *order])
    return running_sum(ranged, "conv_id", ["turn", *order], {"place": F.col("_one")}).drop("_one")


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, place, chars, a, b, parent_a, parent_b``: each prefix as a 128-bit key, with its parent's."""
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = said.select("conv_id", "turn", F.length("text").alias("chars"),
                       *[F.xxhash64(F.lit(seed), "role", "text").alias(name) for seed, name in enumerate(("said_a", "said_b"))])
    numbered = number_turns(said, ["said_a", "said_b"])
    # A key joins the hashes of (place, turn) by exclusive or: the set of these pairs is the sequence.
    keyed = numbered.withColumns({name: F.xxhash64("place", f"said_{name}") for name in ("a", "b")})
    either = lambda x, y: x.bitwiseXOR(y)
    found = running(keyed.withColumnsRenamed({"a": "own_a", "b": "own_b"}), "conv_id", ["place"],
                    {name: (F.bit_xor, F.col(f"own_{name}"), either) for name in ("a", "b")})
    return found.select("conv_id", "place", "chars", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"),
                        F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"))


def _digests(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: digest of the ascending conversation ids of each key, joined by commas.

    Ids are first joined in bounded lists, where they lie in ranges; one task then reads a key's lists as a stream.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "first", "ids"]
        key, held = None, []
        made: list[tuple] = []
        for batch in batches:
            for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) != key or len(held) == IDS_AT_ONCE:
                    if held:
                        made.append((*key, held[0], ",".join(map(str, held))))
                    key, held = (a, b), []
                held.append(conv_id)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in made], lists)
            made = []
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*key, held[0], ",".join(map(str, held)))))], lists)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            made = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    made.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), row)) for row in made], digests)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), (*key, state.hexdigest())))], digests)

    lists = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
    digests = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    ranges = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = (ends.select("a", "b", "conv_id").repartitionByRange(ranges, "a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
              .mapInArrow(join_ids, "a long, b long, first long, ids string"))
    return (joined.repartition(ranges, "a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def rank_list(links: DataFrame) -> DataFrame:
    """``item, rank``: how many items of its list follow each item, itself included.

    ``links`` has ``item, next``, null at a list's end.  Each round doubles how far a pointer
    reaches, so a list of ``n`` items takes ``log2(n)`` joins.  Items whose pointer has passed the end
    no longer move.
    """
    state = links.select("item", "next", F.lit(1).cast("long").alias("rank"))
    while not (moving := state.where("next is not null")).isEmpty():
        target = state.select(F.col("item").alias("next"), F.col("next").alias("after"), F.col("rank").alias("more"))
        moved = moving.join(target, "next").select("item", F.col("after").alias("next"), (F.col("rank") + F.col("more")).alias("rank"))
        state = write_down(state.where("next is null").unionByName(moved))
    return state.select("item", "rank")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Add ``n_children, n_leaves, saved_tokens`` to numbered nodes by an Euler tour.

    ``nodes`` has ``node`` (1 is the root, siblings follow each other by number), ``conv_id, depth,
    parent_conv_id, n_convs`` and ``chars``.
    """
    # One row a parent, found by its own conversation and depth.
    families = (nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count(F.lit(1)).alias("n_children"), F.min("node").alias("eldest"), F.max("node").alias("youngest")))
    known = write_down(nodes.join(families, ["conv_id", "depth"], "left"))
    # The arc into node v is 2v, the arc out of it 2v + 1.
    last = known.where("youngest is not null").select(F.col("youngest").alias("node"), (F.col("node") * 2 + 1).alias("up"))
    arcs = write_down(
        known.select("node", "eldest").join(last, "node", "left")
        .select(F.explode(F.array(
                F.struct((F.col("node") * 2).alias("item"), F.coalesce(F.col("eldest") * 2, F.col("node") * 2 + 1).alias("next")),
                F.struct((F.col("node") * 2 + 1).alias("item"),
                         F.when(F.col("node") > 1, F.coalesce("up", F.col("node") * 2 + 2)).alias("next")))).alias("arc"))
        .select("arc.*"))
    ranked = rank_list(arcs)
    weights = known.select((F.col("node") * 2).alias("item"), F.col("eldest").isNull().cast("long").alias("leaf"),
                           ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    tour = (ranked.join(weights, "item", "left")
            .select("item", (-F.col("rank")).alias("at"), F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("saved", F.lit(0)).alias("saved"),
                    F.lit(0).alias("whole")))
    summed = running_sum(in_ranges(tour, "whole", ["at"]), "whole", ["at"], {"leaves": F.col("leaf"), "savings": F.col("saved")})
    # Sums never fall along the tour: a node's greater one is at its way out.
    spans = summed.groupBy(F.floor(F.col("item") / 2).alias("node")).agg(
        (F.max("leaves") - F.min(F.col("leaves") - F.col("leaf"))).alias("n_leaves"),
        (F.max("savings") - F.min(F.col("savings") - F.col("saved"))).alias("saved_tokens"))
    return known.withColumn("n_children", F.coalesce("n_children", F.lit(0))).join(spans, "node")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (the root) included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` lists ``conv_id`` of all
    conversations if some have no turns.  Turns are ordered by ``turn``, nulls first; those with
    equal numbers, which includes repeated rows, all count, in an order fixed by what they say.  Null
    roles and texts count as empty.  Rows without a ``conv_id`` take no part, and without any
    conversation there is no row.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` and ``saved_tokens`` (characters of last turns that members need not
    repeat) over the subtree, and ``ends_sha256``, a digest of the members that end here.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    prefixes = write_down(_prefixes(turns))
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    ids = ids.where("conv_id is not null").distinct()
    nought = F.lit(0).cast("long")
    ends = (ids.withColumns({"place": nought, "a": nought, "b": nought})
            .unionByName(prefixes.select("conv_id", F.col("place").cast("long"), "a", "b"))
            .groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "place").alias("key")).select("conv_id", "key.*"))
    found = (prefixes.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.first("place").cast("long").alias("depth"),
                                            F.count(F.lit(1)).alias("n_convs"), F.first("chars").cast("long").alias("chars"),
                                            F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b")))
    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
            .withColumns({"a": nought, "b": nought, "depth": nought, "chars": nought, "parent_a": F.lit(None).cast("long"),
                          "parent_b": F.lit(None).cast("long")}))
    nodes = write_down(found.unionByName(root).join(_digests(ends), ["a", "b"], "left"))

    # Few parents can have over a thousandth of all nodes as children: these are sent to all tasks.
    parents = write_down(
        nodes.groupBy("parent_a", "parent_b").agg(F.count(F.lit(1)).alias("size"))
        .join(nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")),
              ["parent_a", "parent_b"]))
    many = nodes.count() / 1000
    crowded = nodes.join(F.broadcast(parents.where(F.col("size") > many).drop("size")), ["parent_a", "parent_b"], "left")
    placed = (crowded.where("parent_conv_id is not null")
              .unionByName(crowded.where("parent_conv_id is null").drop("parent_conv_id")
                           .join(parents.where(F.col("size") <= many).drop("size"), ["parent_a", "parent_b"], "left")))
    numbered = global_row_number(placed.select("conv_id", "depth", "parent_conv_id", "n_convs", "chars", "ends_sha256"),
                                 [F.col("depth") > 0, F.col("parent_conv_id"), F.col("depth"), F.col("conv_id")], "node")
    nobody = hashlib.sha256(b"").hexdigest()
    return _subtrees(numbered).select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("n_children").cast("long"), "n_leaves",
                                      "saved_tokens", F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))
