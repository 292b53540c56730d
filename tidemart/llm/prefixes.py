"""Prefix trie of conversations by the Euler-tour technique.

Every distinct sequence of first turns is a node. Each node gives two arcs, one
that enters its subtree and one that leaves it; linked in the order of a walk
around the tree, they form one list. Ranking the list gives each arc its place,
and sums over the places between a node's two arcs are the totals of its subtree,
however deep or wide the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tidemart.session import staged


# A list of up to so many elements is walked in one task; longer ones are shortened first.
WALKED = 30_000
# Places that one task sums up, and the span of ids that share a piece of a node's list of ends.
BLOCK_BITS = 16
ENDS_BITS = 12
ROOT = "0" * 32
NO_ENDS = hashlib.sha256().hexdigest()


def _node(halves: tuple[str, str]) -> Column:
    return F.unhex(F.concat(*[F.lpad(F.hex(h), 16, "0") for h in halves]))


def _arc(node: Column | str, leaves: bool) -> Column:
    return F.concat(node, F.unhex(F.lit("01" if leaves else "00")))


def places(links: DataFrame) -> DataFrame:
    """Rank a linked list: (id, next) -> (id, place), the number of elements before it.

    Ids are distinct and ``next`` is null at the end. In each round the elements
    with a hash above both neighbours' (a third of all, never two in a row) step
    out, and their predecessors link past them; once the rest fits one task it
    is walked, and the others then take their places from their successors. The
    rounds shrink by a third, so all of them together move about three lists.
    """
    previous = links.where("next is not null").select(F.col("next").alias("id"), F.col("id").alias("previous"))
    rest = staged(links.join(previous, "id", "left").withColumn("span", F.lit(1).cast("long")), "list")
    rounds = []
    while rest.count() > WALKED:
        height = lambda name, seed=len(rounds): F.xxhash64(name, F.lit(seed))
        top = F.coalesce((height("id") > height("previous")) & (height("id") > height("next")) & F.col("previous").isNotNull() & F.col("next").isNotNull(), F.lit(False))
        out = rest.where(top)
        rounds.append(out)
        rest = staged(
            rest.where(~top)
            .join(out.select(F.col("id").alias("next"), F.col("next").alias("_next"), F.col("span").alias("_span")), "next", "left")
            .join(out.select(F.col("id").alias("previous"), F.col("previous").alias("_previous")), "previous", "left")
            .select("id", F.coalesce("_next", "next").alias("next"), F.coalesce("_previous", "previous").alias("previous"),
                    (F.col("span") + F.coalesce("_span", F.lit(0))).alias("span")), "list")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        following, at = {}, None
        for batch in batches:
            for own, after, before, span in zip(batch["id"], batch["next"], batch["previous"], batch["span"]):
                following[bytes(own)] = after, span
                at = own if before is None else at
        order, place, total = [], [], 0
        while at is not None:
            order.append(bytes(at))
            place.append(total)
            at, span = following[bytes(at)]
            total += span
        yield pd.DataFrame({"id": order, "place": place})

    found = staged(rest.repartition(1).mapInPandas(walk, "id binary, place long"), "places")
    for out in reversed(rounds):
        behind = found.select(F.col("id").alias("next"), "place")
        found = staged(found.unionByName(out.join(behind, "next").select("id", (F.col("place") - F.col("span")).alias("place"))), "places")
    return found


def _siblings(nodes: DataFrame) -> DataFrame:
    """All nodes but the root in order of parent and ``conv_id``, with the ``sibling`` that follows
    and the ``part`` of the order that they are in. The children of one parent may fill many parts."""
    order = ["parent", "conv_id", "node"]
    dealt = staged(nodes.where("depth > 0").select(*order).repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "siblings")
    inside = Window.partitionBy("part").orderBy(*order)
    # One row per part: the first node of the part after it.
    first = dealt.groupBy("part").agg(F.min(F.struct(*order)).alias("first"))
    beyond = first.select("part", F.lead("first").over(Window.orderBy("part")).alias("beyond"))
    following = F.coalesce(F.lead(F.struct(*order)).over(inside), F.col("beyond"))
    return (dealt.join(beyond, "part").withColumn("following", following)
            .select("part", *order, F.when(F.col("following.parent") == F.col("parent"), F.col("following.node")).alias("sibling")))


def _ends(steps: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order and parted by commas.

    Ids are joined to pieces first; a node's pieces then stream through one hash.
    """
    pieces = steps.where("last").groupBy("node", F.shiftright("conv_id", ENDS_BITS).alias("piece")).agg(
        F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))).alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = state = None
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"], batch["ids"]):
                if own == node:
                    state.update(b",")
                else:
                    if state is not None:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInPandas(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie over the turns (conv_id, turn, role, text) of all conversations, one row per node.

    Turns follow each other by ``turn``, null first; turns with an equal number in
    the order of their contents' hashes, none dropped. A null role or text is empty.
    ``conversations`` (conv_id) adds conversations that may have no turns; rows
    without a conv_id take no part. Without any conversation there is no node.

    Columns: conv_id (the smallest of the node's conversations), depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes of the
    subtree), saved_tokens (over the subtree, the characters of a node's last text for each
    conversation but one) and ends_sha256 (of the sorted ids of conversations that end at the node).
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    contents = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    half = lambda start: F.conv(F.substring("contents", start, 15), 16, 10).cast("long")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "contents")
    known = turns.where("conv_id is not null")
    rows = (known.select("conv_id", "turn", contents.alias("contents"), F.length(text).cast("long").alias("n_chars"))
            .withColumn("depth", F.row_number().over(order)).withColumn("last", F.lead("depth").over(order).isNull())
            .withColumn("a", F.xxhash64(half(1), "depth")).withColumn("b", F.xxhash64(half(16), "depth")))
    # A node's name combines the hashes of its turns, each taken with its depth.
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("c", F.bit_xor("a").over(so_far)).withColumn("d", F.bit_xor("b").over(so_far))
    parent = F.when(F.col("depth") == 1, F.unhex(F.lit(ROOT))).otherwise(_node((F.col("c").bitwiseXOR(F.col("a")), F.col("d").bitwiseXOR(F.col("b")))))
    steps = staged(rows.select("conv_id", F.col("depth").cast("long").alias("depth"), _node(("c", "d")).alias("node"), parent.alias("parent"), "n_chars", "last"), "steps")
    ids = steps.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(True).alias("last")))
        ids = ids.groupBy("conv_id").agg(F.min("last").alias("last"))
    roots = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.unhex(F.lit(ROOT)).alias("node"), F.lit(None).cast("binary").alias("parent"),
                       F.lit(0).cast("long").alias("n_chars"), "last")
    steps = steps.unionByName(roots)
    nodes = staged(steps.groupBy("depth", "node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("parent").alias("parent"),
                                                      F.min("n_chars").alias("n_chars")), "nodes")
    siblings = staged(_siblings(nodes), "siblings")
    children = siblings.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.min_by("node", F.struct("conv_id", "node")).alias("child"))
    nodes = staged(nodes.join(children, "node", "left").join(siblings.select("node", "sibling", "part"), "node", "left")
                   .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    into = F.coalesce(_arc("child", False), _arc("node", True))
    out_of = F.coalesce(_arc("sibling", False), _arc("parent", True))
    arcs = nodes.select(F.explode(F.array(F.struct(_arc("node", False).alias("id"), into.alias("next")), F.struct(_arc("node", True).alias("id"), out_of.alias("next")))).alias("arc")).select("arc.*")
    ranked = places(arcs).select(F.substring("id", 1, 16).alias("node"), (F.substring("id", 17, 1) == F.unhex(F.lit("01"))).alias("leaving"), "place")
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"))
    sums = staged(ranked.join(own, "node").select(
        "node", "leaving", "place", F.shiftright("place", BLOCK_BITS).alias("block"),
        *[F.when(F.col("leaving"), 0).otherwise(F.col(c)).cast("long").alias(c) for c in ("leaf", "saved")]), "tour")
    before = Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    # One row per block of places.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sums.groupBy("block").agg(F.sum("leaf").alias("l"), F.sum("saved").alias("s")).select(
        "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in "ls"])
    upto = sums.join(blocks, "block").select("node", "leaving", "leaf", "saved", (F.sum("leaf").over(before) + F.col("l_earlier")).alias("l"),
                                             (F.sum("saved").over(before) + F.col("s_earlier")).alias("s"))
    # Up to the arc that leaves, less what came before the arc that enters.
    between = lambda total, one: F.sum(F.when(F.col("leaving"), F.col(total)).otherwise(F.col(one) - F.col(total)))
    subtrees = upto.groupBy("node").agg(between("l", "leaf").alias("n_leaves"), between("s", "saved").alias("saved_tokens"))
    # A parent's conv_id goes to each part of the order that holds children of it, so children of one parent need not meet.
    parents = (siblings.select("part", "parent").distinct().join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent"))
    return (nodes.join(parents, ["part", "parent"], "left").join(subtrees, "node").join(_ends(steps), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
