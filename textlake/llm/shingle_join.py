"""Join documents whose sets of word shingles have a Jaccard similarity of at least ``percent``.

Similar sets have similar sizes, so sets are dealt to tiles by size, each set
to the tile of its size band and to the one above.  In a tile, two similar
sets differ in at most ``D`` shingles; cut by hash into more than ``D`` parts,
they agree in a whole part.  Each part's hash is a join key, which finds every
similar pair.  With some parts to spare, two similar sets agree in several,
and the smallest parts, which unlike sets share most often, need no key.

Hashed bitmaps bound the overlap from above: each shingle flips one bit, so two
bitmaps differ in no more bits than the sets in shingles.  What passes is
settled by intersecting the sorted arrays.

Equal sets are one node.  Bitmaps of nodes that share a key are compared in
blocks of bounded size.  At first a large block gives only a tree of its closest
pairs, one for each node, which joins most groups of near copies.  Then all
pairs are compared that are still in different components, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlake.llm import words
from textlake.llm.shared import components, likely_in, planes, stored, unpacked

#: Bits of the bitmaps that are compared in blocks, and nodes of a block.
SKETCH, BLOCK = 1024, 512
#: Nodes of the largest block that gives all its pairs at first.
SMALL = 8
#: Bytes of a join key that are sent, bytes of text whose keys make up a bucket, and keys that are dealt to buckets at once.
KEY, BUCKET, AT_ONCE = 6, 16 << 20, 1 << 20


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; all words as one shingle if there are fewer than ``n``."""
    for w in words.of(texts):
        grams, bounds = words.ngrams(w, n)
        for k in range(len(w.bounds) - 1):
            own = grams[bounds[k]: bounds[k + 1]]
            if not len(own) and w.bounds[k] < w.bounds[k + 1]:
                few = w.hashes[w.bounds[k]: w.bounds[k + 1]]
                own = words.mix(np.array([np.sum(few * np.arange(3, 2 * len(few) + 3, 2, dtype=np.uint64)) + np.uint64(len(few))], np.uint64))
            yield np.unique(own)


def _node(shingles: np.ndarray) -> int:
    """One number for a set."""
    return int(words.mix(np.array([np.sum(words.mix(shingles))], np.uint64)).astype(np.int64)[0])


def _bits(shingles: np.ndarray) -> list[int]:
    """A bitmap of 2 to 4 bits a shingle, in which each shingle flips one."""
    size = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _sketch(shingles: np.ndarray) -> bytes:
    """A bitmap of ``SKETCH`` bits, in which each shingle flips one."""
    return np.packbits((np.bincount((shingles % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1).astype(np.uint8)).tobytes()


def tile_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a set: hashes of its largest parts in the two tiles of its size.

    Similar sets agree in more than ``spare`` parts.  All sets order parts alike
    (by size, then hash), so the first one they agree in is not among the last
    ``spare`` of either.
    """
    low, high, tile, out = 1, 1 + 100 // percent, 0, []
    while len(shingles) >= high:
        low, high, tile = high, high * 100 // percent + 1, tile + 1
    mixed = words.mix(shingles)
    for _ in range(2):
        differ = (100 - percent) * 2 * (high - 1) // (100 + percent)
        if differ:  # else only equal sets are similar
            spare = 2 + differ // 4
            parts = differ + 1 + spare
            part = (shingles % np.uint64(parts)).astype(np.int64)
            sizes = np.bincount(part, minlength=parts)
            place = np.flatnonzero(sizes)
            sizes = sizes[place]
            sums = np.add.reduceat(mixed[np.argsort(part, kind="stable")], np.cumsum(sizes) - sizes)
            if len(place) <= differ:
                empty = np.setdiff1d(np.arange(parts), place)
                place, sums, sizes = np.concatenate([place, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)]), np.concatenate([sizes, np.zeros(len(empty), np.int64)])
            keys = words.mix(sums + place.astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D) + np.uint64(tile << 40))
            out.append(keys[np.lexsort((keys, -sizes))[: differ + 1]])
        low, high, tile = high, high * 100 // percent + 1, tile + 1
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)


def _profile(docs: DataFrame, n: int) -> DataFrame:
    """Each document's id with its set's node, size and bitmaps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(0, len(b), 500):
                part = b.slice(k, 500)
                rows = [(_node(s), len(s), _bits(s), _sketch(s)) for s in shingle_sets(part.column(1), n)]
                types = pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))], ["doc_id", "node", "n", "bits", "sketch"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, node long, n long, bits array<long>, sketch binary")


def _shared_keys(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Join keys that several nodes have, with these nodes: key, node.

    Most keys belong to one node.  Keys are therefore sent in sorted packs, as
    the differences of their first ``KEY`` bytes, with their nodes' places in a list.
    Keys that agree in these bytes count as one, which adds pairs and loses none.
    """
    texts = docs.select("text")
    buckets = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET + 1)
    drop = np.uint64(64 - 8 * KEY)

    def deal(nodes: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        """Keys in order, one row for each bucket."""
        keys = np.concatenate(found).view(np.uint64) >> drop
        order = np.argsort(keys)
        keys, of = keys[order], np.repeat(np.arange(len(found), dtype=np.uint32), [len(k) for k in found])[order]
        bucket = ((keys >> np.uint64(8 * KEY - 32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cut, names, rows = np.flatnonzero(np.diff(bucket, prepend=-1)), np.array(nodes, np.int64), []
        for x, y in zip(cut, [*cut[1:], len(keys)], strict=True):
            here, at = np.unique(of[x:y], return_inverse=True)
            rows.append((int(bucket[x]), planes(np.diff(keys[x:y], prepend=np.uint64(0))), planes(at.astype(np.uint32)), names[here].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k else pa.int64()) for k, c in enumerate(zip(*rows, strict=True))], ["bucket", "keys", "places", "nodes"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, nodes, found, size = set(), [], [], 0  # copies in a task have their keys sent once
        for b in batches:
            for s in shingle_sets(b.column(0), n):
                node = _node(s)
                if not len(s) or node in seen:
                    continue
                seen.add(node)
                keys = tile_keys(s, percent)
                if len(keys):
                    nodes.append(node)
                    found.append(keys)
                    size += len(keys)
                if size > AT_ONCE:
                    yield deal(nodes, found)
                    nodes, found, size = [], [], 0
        if size:
            yield deal(nodes, found)

    def several(keys: np.ndarray) -> np.ndarray:
        """Which of the sorted keys occur more than once."""
        same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        return (same[1:] | same[:-1])[: len(keys)]

    def meet(group: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in group.column("keys")])
        nodes = np.concatenate([np.frombuffer(i.as_buffer(), np.int64)[unpacked(p, np.uint32)] for i, p in zip(group.column("nodes"), group.column("places"), strict=True)])
        order = np.argsort(keys)
        keys, nodes = keys[order], nodes[order]
        again = several(keys)
        keys, nodes = keys[again], nodes[again]
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])[: len(keys)]  # several tasks may send one set
        keys, nodes = keys[new], nodes[new]
        again = several(keys)
        return pa.table([keys[again].view(np.int64), nodes[again]], ["key", "node"])

    return texts.mapInArrow(send, "bucket long, keys binary, places binary, nodes binary").groupBy("bucket").applyInArrow(meet, "key long, node long")


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Of the pairs (a, b), those similar enough: first by size and bitmaps, then by their shingles."""
    def of(x: str) -> DataFrame:
        return nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}"), F.col("first_id").alias(f"id_{x}"))

    def enough(overlap: str | Column) -> Column:
        both = F.col("n_a") + F.col("n_b")
        return (100 + percent) * overlap >= percent * both

    def folded(x: str, y: str) -> str:
        half = f"size({x}) div 2"
        return f"if(size({x}) > size({y}), zip_with(slice({x}, 1, {half}), slice({x}, {half} + 1, {half}), (p, q) -> p ^ q), {x})"

    apart = F.expr(f"aggregate(zip_with({folded('bits_a', 'bits_b')}, {folded('bits_b', 'bits_a')}, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
    likely = stored(
        pairs.join(of("a"), "a").join(of("b"), "b").where(enough((F.col("n_a") + F.col("n_b") - apart) / 2) & enough(F.least("n_a", "n_b")))
        .select("a", "b", "n_a", "n_b", "id_a", "id_b"), "likely")
    # Each pair's shingles meet under its first node; a node with many partners meets them in several places.
    place = (F.pmod("b", F.lit(8))).cast("long").alias("place")
    wanted = likely.select(F.col("id_a").alias("doc_id"), "a", place, F.lit(0).cast("long").alias("b")).distinct().union(
        likely.select(F.col("id_b").alias("doc_id"), "a", place, "b"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), 500):
                part = whole.slice(k, 500)
                found = list(shingle_sets(part.column("text"), n))
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("place"), part.column("b"), pa.array([_node(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                    ["a", "place", "b", "node", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, one = None, np.zeros(0, np.uint64)
        for batch in batches:
            out = []
            for a, b, node, data in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "node")), batch.column("shingles"), strict=True):
                other = np.frombuffer(data.as_buffer(), np.uint64)
                if node == a:
                    mine, one = a, other.copy()
                elif a == mine and node == b:
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    if 100 * both >= percent * (len(one) + len(other) - both):
                        out.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in out], pa.int64()) for c in (0, 1)], ["a", "b"])

    met = likely_in(texts, wanted, "doc_id").join(wanted, "doc_id").mapInArrow(sets, "a long, place long, b long, node long, shingles binary")
    met = met.repartition("a", "place").sortWithinPartitions("a", "place", F.col("node") != F.col("a"))
    return stored(met.mapInArrow(compare, "a long, b long").distinct(), "similar")


def _tree(bits: np.ndarray, size: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Edges of a tree that joins all rows by the bitmaps that differ least, without those too long for similar sets."""
    best, source, left, at = np.full(len(bits), np.inf), np.zeros(len(bits), np.int64), np.ones(len(bits), bool), 0
    for _ in range(len(bits) - 1):
        left[at] = False
        far = np.bitwise_count(bits ^ bits[at]).sum(1, dtype=np.int64) / (size + size[at])
        nearer = left & (far < best)
        best[nearer], source[nearer] = far[nearer], at
        at = int(np.where(left, best, np.inf).argmin())
        if best[at] <= (100 - percent) / (100 + percent) + 1e-9:
            yield int(source[at]), at


def _close(apart: DataFrame, percent: int, trees: bool) -> DataFrame:
    """Pairs (a, b) of nodes with one key and different labels whose bitmaps let them be similar.

    ``apart`` has key, node, label, n, sketch and ``members``, the nodes of the
    key.  Those of a large key are dealt into blocks, and each two blocks meet
    in one place.  With ``trees``, places of more than ``SMALL`` nodes give a
    tree of their closest pairs only.
    """
    blocks = F.ceil(F.col("members") / BLOCK)
    met = apart.withColumns({"blocks": blocks, "own": F.pmod(F.xxhash64("node"), blocks)}).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.where("own <> other or blocks = 1").select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "node", "label", "n", "sketch")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            rows = held if batch is None else pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if rows is None or not len(rows):
                continue
            cell = rows.column("cell").to_numpy()
            stop = len(cell) if batch is None else int(np.flatnonzero(cell == cell[-1])[0])  # the last cell may go on
            held = rows.slice(stop)
            if not stop:
                continue
            cell, node, label, size = (rows.column(c).to_numpy()[:stop] for c in ("cell", "node", "label", "n"))
            bits = np.frombuffer(b"".join(rows.column("sketch").slice(0, stop).to_pylist()), np.uint64).reshape(stop, SKETCH // 64)
            here, step = np.arange(stop), 0
            if trees:
                begins = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
                counts = np.diff(begins, append=stop)
                here = here[np.repeat(counts <= SMALL, counts)]
                for x, m in zip(begins[counts > SMALL], counts[counts > SMALL], strict=True):
                    edges = np.array(list(_tree(bits[x: x + m], size[x: x + m], percent)), np.int64).reshape(-1, 2) + x
                    yield pa.RecordBatch.from_arrays([pa.array(node[edges].min(1)), pa.array(node[edges].max(1))], ["a", "b"])
            while len(here):
                step += 1
                here = here[here + step < stop]
                here = here[cell[here] == cell[here + step]]
                x = here[label[here] != label[here + step]]
                both = size[x] + size[x + step]
                x = x[(100 + percent) * np.minimum(size[x], size[x + step]) >= percent * both]
                for k in range(0, len(x), 1 << 16):
                    i = x[k: k + (1 << 16)]
                    differ = np.bitwise_count(bits[i] ^ bits[i + step]).sum(1, dtype=np.int64)
                    both = size[i] + size[i + step]
                    i = i[(100 + percent) * (both - differ) >= 2 * percent * both]
                    if len(i):
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(node[i], node[i + step])), pa.array(np.maximum(node[i], node[i + step]))], ["a", "b"])

    return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long").distinct()


def link(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Set sizes and components of all documents: doc_id, n_shingles, component_id (the smallest linked doc_id).

    Documents link when ``100 * intersection >= percent * union`` of their
    shingle sets; component_id follows links over any number of steps.  A
    document without words has no shingles and only itself.  Rows with a null
    doc_id take part, but name no component unless another row of it has an id.
    Repeated rows are repeated in the result.
    """
    profile = stored(_profile(docs, n), "profile")
    nodes = profile.where("n > 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("n").alias("n"), F.min("bits").alias("bits"), F.min("sketch").alias("sketch"))
    by_key = Window.partitionBy("key")
    members = F.count("*").over(by_key)
    groups = stored(_shared_keys(docs.where("doc_id is not null"), n, percent).withColumn("members", members).where("members > 1"), "groups")
    sketches = nodes.select("node", "n", "sketch")
    links = _similar(_close(groups.withColumn("label", F.col("node")).join(sketches, "node"), percent, trees=True), nodes, docs, n, percent)
    labels = components(links)
    # What one key still holds in different components.
    apart = groups.select("key", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = apart.withColumns({"low": F.min("label").over(by_key), "high": F.max("label").over(by_key), "members": members}).where("low < high")
    more = _similar(_close(apart.join(sketches, "node"), percent, trees=False), nodes, docs, n, percent)
    if not more.isEmpty():
        labels = components(links.union(more))
    named = nodes.select("node", "first_id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = named.join(first, "label").select("node", "component_id")
    return profile.where("n > 0").join(named, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(
        profile.where("n = 0").select("doc_id", "n", "doc_id"))


def keep_one(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component (that of the smallest doc_id, once), with all columns.

    Rows without doc_id stay.  Different texts that share a doc_id stay or go
    together, so that none is lost to its id.
    """
    first = link(docs, n, percent).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).unionAll(docs.where("doc_id is null"))
