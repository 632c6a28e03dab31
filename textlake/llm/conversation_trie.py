"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

A node is a distinct run of first turns.  Conversations that start alike can be
packed or cached together; ``saved_tokens`` counts the characters that then need
no second pass.

Turns are dictionary-encoded.  Equal conversations become one sequence of turn
ids, and sequences are sorted over all partitions, so that each stretch of them,
a shard, holds neighbouring branches.  A shard builds a ternary search tree,
inserting medians first, which keeps it balanced, and a walk from its leaves to
the root adds up the figures.  Only nodes on a shard's first and last path can
go on in another shard.  Their figures are added up afterwards; what two
neighbouring shards both counted is taken off by comparing the last sequence of
one with the first of the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlake.llm.shared import stored

#: Turns of a shard, beyond which the next sequence starts another, and the range of conv_ids listed in one row.
SHARD, LISTED = 300_000, 1024

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, end_id long, path binary, parent_path binary"
#: A shard's place, its first and last sequence, and the sizes of the last one's turns.
EDGE = "partition long, shard long, first array<long>, last array<long>, sizes array<long>"


class SearchTree:
    """A ternary search tree over sequences of numbers; node 0 is the empty sequence."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.equal = [0], [0], [0], [0]

    def _new(self, turn: int) -> int:
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.equal, 0)):
            column.append(value)
        return len(self.turn) - 1

    def path(self, turns: list[int]) -> list[int]:
        """The nodes along a sequence, the empty one first; those that are missing are added."""
        at, nodes = 0, [0]
        for turn in turns:
            side = self.equal
            while node := side[at]:
                if turn == self.turn[node]:
                    break
                at, side = node, self.low if turn < self.turn[node] else self.high
            else:
                node = side[at] = self._new(turn)
            nodes.append(node)
            at = node
        return nodes

    def parents(self) -> Iterator[tuple[int, int]]:
        """All nodes but the empty one, each after the one it extends: (node, node that it extends)."""
        ahead = [(self.equal[0], 0)]
        while ahead:
            node, parent = ahead.pop()
            if node:
                yield node, parent
                ahead += [(self.low[node], parent), (self.high[node], parent), (self.equal[node], node)]


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every stretch before its halves."""
    ahead = [(0, n)]
    while ahead:
        low, high = ahead.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ahead += [(low, middle), (middle + 1, high)]


def _path_names(turns: list[int]) -> list[bytes]:
    """A 128-bit name for every opening of a sequence, the empty one first."""
    names = [b""]
    for turn in turns:
        names.append(xxhash.xxh3_128_digest(names[-1] + turn.to_bytes(8, "big")))
    return names


def _nodes(sequences: list[tuple]) -> Iterator[tuple]:
    """Rows of ``NODE`` for one shard: (turns, sizes, smallest conv_id, conversations), sorted and distinct by turns."""
    tree = SearchTree()
    ends = {}
    size = {0: 0}
    for k in _medians(len(sequences)):
        turns, sizes, first, n = sequences[k]
        path = tree.path(turns)
        ends[path[-1]] = (first, n)
        size.update(zip(path[1:], sizes, strict=True))
    outer = {node: name for k in (0, -1) for node, name in zip(tree.path(sequences[k][0]), _path_names(sequences[k][0]), strict=True)}
    count = len(tree.turn)
    first, members, children, leaves, saved, depth = [None] * count, [0] * count, [0] * count, [0] * count, [0] * count, [0] * count
    order = [(0, None), *tree.parents()]
    for node, parent in order[1:]:
        depth[node] = depth[parent] + 1
    for node, parent in reversed(order):
        if node in ends:
            own, n = ends[node]
            members[node] += n
            first[node] = own if first[node] is None else min(own, first[node])
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * size[node]
        if parent is not None:
            members[parent] += members[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            first[parent] = first[node] if first[parent] is None else min(first[parent], first[node])
    for node, parent in order:
        known = parent is not None and parent not in outer
        yield (first[node], depth[node], first[parent] if known else None, members[node], children[node], leaves[node], saved[node],
               ends[node][0] if node in ends else None, outer.get(node), None if known else outer.get(parent))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of all shards of a partition, each shard's edges first; sequences come sorted."""
    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(c.split()[1], pa.list_(pa.int64()))) for c in f"{NODE}, {EDGE}".split(", ")])
    partition = TaskContext.get().partitionId()
    rows = (row for batch in batches for k in range(0, len(batch), 1000) for row in zip(*(c.to_pylist() for c in batch.slice(k, 1000).columns), strict=True))
    seen = 0

    def shard_of(row: tuple) -> int:
        nonlocal seen
        seen += len(row[0]) + 1
        return seen // SHARD

    for shard, sequences in groupby(rows, shard_of):
        held = list(sequences)
        edge = (*[None] * 10, partition, shard, held[0][0], held[-1][0], held[-1][1])
        out = [edge]
        for node in _nodes(held):
            out.append((*node, *[None] * 5))
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the nodes that two neighbouring shards share, where both counted them."""
    for batch in batches:
        for last, sizes, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            shared = next((k for k, (a, b) in enumerate(zip(last, following, strict=False)) if a != b), min(len(last), len(following)))
            names = _path_names(last[:shared])
            again, saved = 0, [0] * (shared + 1)
            for k in range(shared, -1, -1):
                again += sizes[k - 1] if k else 0
                saved[k] = again
            yield pa.RecordBatch.from_arrays([
                pa.array(names, pa.binary()), pa.array([-1] * shared + [0], pa.int64()),
                pa.array([-int(shared == len(last))] * (shared + 1), pa.int64()), pa.array(saved, pa.int64())], ["path", "n_children", "n_leaves", "saved_tokens"])


def build(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the conversations that end at each.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Turns are ordered by ``turn``, null first, those with one number by role,
    then text; a null role or text is empty.  Turns without a conv_id belong to
    no conversation and are left out.  ``conversations`` (conv_id) adds those
    that have no turns: they end at the root.

    The first result has one row per node: conv_id (its smallest member), depth,
    parent_conv_id (the parent's conv_id; the root has none), n_convs, n_children,
    n_leaves (childless nodes below, or itself), saved_tokens (over it and all
    nodes below, the last turn's characters times its members but one) and end_id.
    The second lists the conversations that end at the node with an end_id, in
    rows of ascending ranges: end_id, range, conv_ids.  Without conversations
    there are no nodes.
    """
    said = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # Ids in the order of role and text, so that these decide between turns with one number.
    dictionary = stored(said.select("role", "text").distinct().orderBy("role", "text").select("role", "text", F.monotonically_increasing_id().alias("id"), F.length("text").cast("long").alias("size")), "turns")
    numbered = said.join(dictionary, ["role", "text"]).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "id", "size"))).alias("turns"))
    if conversations is not None:
        numbered = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(numbered, "conv_id", "full")
    nothing = F.array().cast("array<long>")
    sequences = numbered.select("conv_id", *(F.coalesce(F.col(f"turns.{c}"), nothing).alias(f"{c}s") for c in ("id", "size")))
    listed = stored(sequences.groupBy("ids", "sizes", F.floor(F.col("conv_id") / LISTED).alias("range")).agg(F.array_sort(F.collect_list("conv_id")).alias("conv_ids")), "sequences")
    distinct = listed.groupBy("ids", "sizes").agg(F.min(F.col("conv_ids")[0]).alias("end_id"), F.sum(F.size("conv_ids")).alias("n"))
    ends = listed.join(distinct.select("ids", "end_id"), "ids").select("end_id", "range", "conv_ids")

    built = stored(distinct.repartitionByRange("ids").sortWithinPartitions("ids").mapInArrow(_shards, f"{NODE}, {EDGE}"), "shards")
    nodes = built.where("partition is null").select(*(c.split()[0] for c in NODE.split(", ")))
    # One short row for each shard.
    following = F.lead("first").over(Window.orderBy("partition", "shard"))
    twice = built.where("partition is not null").select("last", "sizes", following.alias("following")).where("following is not null")
    twice = twice.mapInArrow(_counted_twice, "path binary, n_children long, n_leaves long, saved_tokens long")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    outer = stored(nodes.where("path is not null").unionByName(twice, allowMissingColumns=True).groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_path").alias("parent_path"), F.max("end_id").alias("end_id"), *sums), "outer_nodes")
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_id"]
    parents = outer.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("path is null and parent_path is not null").drop("parent_conv_id", "path").unionByName(outer.drop("path"))
    return nodes.where("path is null and parent_path is null").select(result).unionByName(below.join(parents, "parent_path", "left").select(result)), ends


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None
    for batch in batches:
        out = []
        for end_id, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if end_id != now:
                if digest:
                    out.append((now, digest.hexdigest()))
                now, digest = end_id, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], t) for k, t in ((0, pa.int64()), (1, pa.string()))], ["end_id", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], ["end_id", "ends_sha256"])


def with_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Replace end_id by ends_sha256, the digest of the ascending conv_ids that end at the node, joined by commas."""
    listed = ends.select("end_id", "range", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
    digests = listed.repartition("end_id").sortWithinPartitions("end_id", "range").select("end_id", "ids").mapInArrow(_digests, "end_id long, ends_sha256 string")
    return nodes.join(digests, "end_id", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("end_id")
