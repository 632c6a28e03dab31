"""Collocations: phrases of a few words that occur together far more often than apart.

A phrase is frequent only if all its parts are.  Two passes over the texts use
this to count frequent phrases without moving all others:

1. Every word and run of words is hashed to one of many counters.  A phrase
   cannot be more frequent than its counter.  What the counters say fits into a
   filter of fixed size.
2. The filter leaves few candidates: runs that it lets pass with all their parts.
   Those of a few megabytes of text become a double-array trie.  All places of
   the text are looked up at once, word by word, and each place adds to the
   phrases that start there.  The counts of all tries are added up.

The first pass never loses a frequent phrase, and the second one is exact.  Both
read each text once, however many candidates there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlake.llm import words
from textlake.llm.shared import stored

#: Phrases of the largest trie, bytes of text whose phrases share one.
TRIE, TEXT = 1_000_000, 8 << 20
#: Bits of the largest filter and bits of a counter's place in its range (both as powers of two), hashes held at once.
FILTER, PLACE, HELD = 30, 24, 2_000_000

_KIND = np.zeros(256, np.uint8)
_KIND[[32, 9]] = 1
_KIND[[*b".,;:!?\n\v\f\r"]] = 2
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """Words of some texts: where they begin and end in ``data``, their hashes, and the numbers of their language and piece."""

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    lang: np.ndarray
    piece: np.ndarray


def _texts(docs: DataFrame) -> DataFrame:
    """Language and text of all rows; a line feed ends each text's last piece."""
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"))


def _names(langs: pa.Array) -> np.ndarray:
    """A hash of each language."""
    return np.array([xxhash.xxh64_intdigest(lang, 1) for lang in langs.to_pylist()], np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch], size: int = words.BLOCK) -> Iterator[Block]:
    """The words of all texts, about ``size`` bytes or one text at a time."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        names = _names(langs.dictionary)[langs.indices.to_numpy()]
        data, offsets = words.raw(batch.column(1))
        row = 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            part = data[offsets[row]: offsets[stop]]
            kind = _KIND[part]
            inside = np.zeros(len(part) + 1, bool)
            inside[1:] = kind == 0
            begins = np.flatnonzero(inside[1:] & ~inside[:-1])
            ends = np.flatnonzero(inside[:-1] & ~inside[1:])
            text = np.searchsorted(offsets[row: stop + 1] - offsets[row], begins, "right") - 1
            yield Block(part, begins, ends, words.hash_spans(part, begins, ends), names[row:stop][text], np.cumsum(kind == 2, dtype=np.int32)[begins])
            row = stop


def _runs(block: Block, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2 ... ``longest`` words: a hash of the run at each place, and whether it lies in one piece."""
    run = words.mix(block.hashes + block.lang)
    yield run, np.ones(len(run), bool)
    for n in range(2, min(longest, len(run)) + 1):
        run = words.mix(run[:-1] * _STEP + block.hashes[n - 1:])
        yield run, block.piece[: len(run)] == block.piece[n - 1:]


def _filter(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bitmap, set where a run that occurs ``least`` times may be.  Its 2 ** 27 to ``2 ** FILTER`` bits follow the number of shuffle partitions.

    Counters are dealt to ranges by their first bits.  Tasks send the counters
    that they used, and one task adds up those of a range.
    """
    ranges = max(8, (int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    size, most = min(FILTER, ranges + 19), min(least, 255)

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def packed() -> pa.RecordBatch:
            counters, counts = np.unique(np.concatenate(held) >> np.uint64(64 - ranges - PLACE), return_counts=True)
            place = (counters & np.uint64((1 << PLACE) - 1)).astype(np.uint32)
            bounds = np.searchsorted(counters, np.arange(1, 1 << ranges, dtype=np.uint64) << np.uint64(PLACE))
            counts = np.minimum(counts, most).astype(np.uint8)
            # Bytes of equal rank stand together, as the first ones hardly vary.
            columns = [[x.tobytes() for x in np.split(part, bounds)] for part in ((place >> 16).astype(np.uint8), place.astype(np.uint16), counts)]
            return pa.RecordBatch.from_arrays([pa.array(range(1 << ranges), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["range", "high", "low", "counts"])

        for block in _blocks(batches):
            for run, whole in _runs(block, longest):
                held.append(run[whole])
                n += len(held[-1])
            if n > 2 * HELD:
                yield packed()
                held, n = [], 0
        if n:
            yield packed()

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, np.zeros(0, np.uint16)

        def bits() -> pa.RecordBatch:
            full = (total >= most).reshape(1 << (size - ranges), -1).any(1)
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(full).tobytes()], pa.binary())], ["range", "bits"])

        for batch in batches:
            for key, high, low, counts in zip(*batch.columns, strict=True):
                if key.as_py() != now:
                    if now is not None:
                        yield bits()
                    now, total = key.as_py(), np.zeros(1 << PLACE, np.uint16)
                place = np.frombuffer(high.as_buffer(), np.uint8).astype(np.int64) << 16 | np.frombuffer(low.as_buffer(), np.uint16)
                total[place] = np.minimum(total[place] + np.frombuffer(counts.as_buffer(), np.uint8), most)
        if now is not None:
            yield bits()

    sent = texts.mapInArrow(used, "range int, high binary, low binary, counts binary").repartition("range").sortWithinPartitions("range")
    found = np.zeros((1 << ranges, (1 << size - ranges) // 8), np.uint8)
    for row in sent.mapInArrow(added, "range int, bits binary").toLocalIterator():  # all rows together have 2 ** size bits
        found[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


class Trie(NamedTuple):
    """A double-array trie over word codes.

    Node x's child for code c belongs to family ``f = first[x] + (c & spread[x])``:
    large nodes have many families, so that few children must find free slots
    together.  The child is in slot ``base[f] + c``, modulo the table's size, if
    ``check`` there is f; ``target`` names it.  Leaves have family 0, which is
    empty.  ``alphabet`` holds the sorted hashes that codes stand for.  Node 0 is
    the root, whose children are languages.
    """

    alphabet: np.ndarray
    first: np.ndarray
    spread: np.ndarray
    base: np.ndarray
    check: np.ndarray
    target: np.ndarray

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each node for its code; -1 where there is none, for node -1 and for code -1."""
        family = self.first[nodes] + (codes & self.spread[nodes])
        slot = (self.base[family] + codes) & (len(self.check) - 1)
        return np.where((self.check[slot] == family) & (codes >= 0) & (nodes >= 0), self.target[slot], -1)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.alphabet, hashes), len(self.alphabet) - 1)
        return np.where(self.alphabet[place] == hashes, place, -1)


def make_trie(symbols: np.ndarray, lengths: np.ndarray) -> tuple[Trie, np.ndarray]:
    """A trie of sequences, and the node of each; row k of ``symbols`` holds the first ``lengths[k]`` hashes of one.

    The largest families are placed first, at bases drawn until all their slots are free.
    """
    alphabet = np.unique(np.concatenate([np.unique(symbols[lengths > level, level]) for level in range(symbols.shape[1])]))
    node, parents, code, count = np.zeros(len(symbols), np.int64), [], [], 1
    for level in range(symbols.shape[1]):
        longer = lengths > level
        edges, place = np.unique(node[longer] << 32 | np.searchsorted(alphabet, symbols[longer, level]), return_inverse=True)
        parents.append(edges >> 32)
        code.append(edges & 0xFFFFFFFF)
        node[longer] = count + place
        count += len(edges)
    parent, code = np.concatenate(parents), np.concatenate(code)  # of nodes 1, 2 ...
    children = np.bincount(parent, minlength=count)
    bases = np.where(children > 0, 1 << np.ceil(np.log2(np.maximum(children, 2) / 2)).astype(np.int64), 0)
    first, spread = np.where(children > 0, 1 + np.cumsum(bases) - bases, 0), np.maximum(bases - 1, 0)

    size = 1 << (2 * max(count, 4)).bit_length()
    base, check, target = np.zeros(1 + bases.sum(), np.int32), np.full(size, -1, np.int32), np.zeros(size, np.int32)
    family = first[parent] + (code & spread[parent])
    by_family = np.argsort(family, kind="stable")
    family, begin, members = np.unique(family[by_family], return_index=True, return_counts=True)
    draw = np.random.default_rng(count)
    left = np.argsort(-members, kind="stable")
    while len(left):
        most = int(members[left[0]])
        now = left[: int(np.searchsorted(-members[left], -most, "right"))][: max(1, size // 16 // most)]
        at, each = draw.integers(0, size, len(now)), members[now]
        row = np.repeat(np.arange(len(now)), each)
        child = by_family[np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(begin[now], each)]
        slot = (at[row] + code[child]) & (size - 1)
        taken = check[slot] >= 0
        order = np.argsort(slot, kind="stable")  # of families that want one slot, the first gets it
        taken[order[1:]] |= slot[order[1:]] == slot[order[:-1]]
        fits = np.bincount(row[taken], minlength=len(now)) == 0
        keep = fits[row]
        base[family[now[fits]]] = at[fits]
        check[slot[keep]], target[slot[keep]] = family[now][row[keep]], child[keep] + 1
        left = np.concatenate([now[~fits], left[len(now):]])
    return Trie(alphabet, first.astype(np.int32), spread.astype(np.int32), base, check, target), node


def _phrases(block: Block, at: np.ndarray, last: np.ndarray) -> Iterator[pa.Array]:
    """The runs of words from places ``at`` to ``last``, in lower case with single spaces, some at a time."""
    inside = _KIND[block.data] == 0
    kept = inside.copy()
    kept[1:] |= inside[:-1]  # a word and what follows it
    text = np.where(inside, words.LOWER[block.data], np.uint8(32))[kept]
    place = np.cumsum(kept, dtype=np.int32)
    begins, ends = place[block.begins[at]] - 1, place[block.ends[last] - 1]
    for k in range(0, len(at), 100_000):
        sizes = ends[k: k + 100_000] - begins[k: k + 100_000]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        letters = text[np.arange(offsets[-1]) + np.repeat(begins[k: k + 100_000] - offsets[:-1], sizes)]
        yield pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(letters))


def _passed(trie: Trie, block: Block, longest: int) -> np.ndarray:
    """How often the block's words pass each node."""
    langs, of = np.unique(block.lang, return_inverse=True)
    nodes, codes = trie.step(np.zeros(len(langs), np.int64), trie.codes(langs))[of], trie.codes(block.hashes)
    total = np.bincount(nodes[nodes >= 0], minlength=len(trie.first))
    for level in range(min(longest, len(codes))):
        # The run so far, if it lies in one piece, goes on with the next word of every place.
        nodes = trie.step(nodes[: len(codes) - level], codes[level:])
        nodes[block.piece[: len(nodes)] != block.piece[level:]] = -1
        total += np.bincount(nodes[nodes >= 0], minlength=len(total))
    return total


def _occurrences(texts: DataFrame, longest: int, passed: np.ndarray) -> DataFrame:
    """lang, phrase, n of all runs that pass the filter with all their parts, in several rows that add up.

    The empty phrase counts a language's words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(passed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        shift = np.uint64(65 - (8 * len(bits)).bit_length())
        for batch in batches:
            known = batch.column(0).unique()
            hashes = _names(known)
            by_hash = np.argsort(hashes)
            for block in _blocks([batch], TEXT):
                if not len(block.begins):
                    continue
                good, places, sizes = None, [], []
                for n, (run, whole) in enumerate(_runs(block, longest), 1):
                    slot = (run >> shift).astype(np.int64)
                    parts = whole if good is None else whole & good[:-1] & good[1:]
                    good = parts & ((bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1).astype(bool)
                    here = np.flatnonzero(good)
                    places.append(here[np.unique(run[here], return_index=True)[1]])
                    sizes.append(np.full(len(places[-1]), n))
                langs, first = np.unique(block.lang, return_index=True)
                places, sizes = np.concatenate(places), np.concatenate(sizes)
                for k in range(0, max(1, len(places)), TRIE):
                    at, size = np.concatenate([first, places[k: k + TRIE]]), np.concatenate([np.zeros(len(langs), np.int64), sizes[k: k + TRIE]])
                    symbols = np.zeros((len(at), longest + 1), np.uint64)
                    symbols[:, 0] = block.lang[at]
                    for level in range(longest):
                        longer = size > level
                        symbols[longer, level + 1] = block.hashes[at[longer] + level]
                    trie, nodes = make_trie(symbols, size + 1)
                    counts = _passed(trie, block, longest)[nodes]
                    name = by_hash[np.searchsorted(hashes[by_hash], symbols[:, 0])]
                    if not k:
                        yield pa.RecordBatch.from_arrays([known.take(pa.array(name[: len(langs)])), pa.array([""] * len(langs)), pa.array(counts[: len(langs)])], ["lang", "phrase", "n"])
                    row = len(langs)
                    for part in _phrases(block, at[row:], at[row:] + size[row:] - 1):
                        yield pa.RecordBatch.from_arrays([known.take(pa.array(name[row: row + len(part)])), part, pa.array(counts[row: row + len(part)])], ["lang", "phrase", "n"])
                        row += len(part)

    return texts.mapInArrow(count, "lang string, phrase string, n long")


def _candidates(texts: DataFrame, longest: int, passed: np.ndarray) -> DataFrame:
    """lang and phrase of all runs that pass the filter with all their parts."""
    return _occurrences(texts, longest, passed).where("phrase <> ''").select("lang", "phrase").distinct()


def frequent(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language: lang, phrase, n.

    The empty phrase counts a language's words.  See ``collocations`` for what
    words are and how nulls count.
    """
    texts = _texts(docs)
    counted = _occurrences(texts, longest, _filter(texts, longest, least)).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases by score: lang, rank, phrase, a, l, r, n, score.

    Texts are cut at ``.,;:!?``, line feeds and the like; words are what spaces and
    tabs part, with A-Z in lower case.  A phrase of 2 to ``longest`` words that
    occurs a >= ``least`` times is cut where ``1000000 * a * a / (l * r)``,
    rounded down, is smallest; l and r count its two parts.  At equal scores, the
    first cut counts.  A phrase is left out if a longer one that holds it occurs
    at least ``covered`` percent as often.  n counts the language's words.

    A null language is ``und``, a null text is empty.  Ties are decided by a,
    then by the phrase's bytes.  Repeated rows count again.  Other columns than
    lang and text are not read.
    """
    counts = stored(frequent(docs, longest, least), "frequent_phrases")
    part = F.split("phrase", " ")
    phrases = counts.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("n").alias("a"), part.alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    inside = phrases.where("size(words) > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
