"""Score texts with a bigram language model by deleted interpolation.

The probability of a token mixes two maximum-likelihood estimates, from pairs
and from single tokens, with a weight for each class of context frequency.
Expectation maximisation learns the weights on held-out counts: each training
token is judged by the counts of all others.

Counts never gather in one place.  Documents are dealt to blocks; each block
sends its distinct n-grams, with their training counts, to the n-grams' home
buckets, and gets back the totals for just these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.llm import words
from textlake.llm.shared import stored

#: Bytes of text in a block, and tokens whose probabilities are worked out at once.
BLOCK, AT_ONCE = 8 << 20, 1 << 17
_END = np.uint64(0x5851F42D4C957F2D)
_CLASSES, _FLOOR = 24, 0.1


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by an end token, and the texts' bounds."""
    parts, counts = [], []
    for w in words.of(texts):
        parts.append(np.insert(w.hashes, w.bounds[1:], _END))
        counts.append(np.diff(w.bounds) + 1)
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.concatenate([[0], *counts]).cumsum().astype(np.int64)


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, pairs with the token before (the end token at a text's start), and bounds; lowest bit: 0 tokens, 1 pairs."""
    tokens, bounds = _tokens(texts)
    before = np.roll(tokens, 1)
    before[bounds[:-1]] = _END
    return tokens & ~np.uint64(1), words.mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) | np.uint64(1), bounds


def _distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct keys; a plain sort takes less time and memory than ``np.unique``."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])]


def _places(keys: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Where each of ``x`` stands among sorted ``keys``; looked up in order, which is faster."""
    order, at = np.argsort(x), np.empty(len(x), np.int64)
    at[order] = np.searchsorted(keys, x[order])
    return at


def _home(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys begin among sorted ones: buckets are ranges of the key space."""
    return np.searchsorted(keys, (np.arange(buckets + 1, dtype=np.float64) * (2.0**64 / buckets)).clip(0, 2.0**64 - 2048).astype(np.uint64))


def score(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Training texts are those whose crc32 of doc_id as text isn't a multiple of
    10 (a null doc_id counts as the empty text).  ``base_score`` is that of
    single tokens with 0.1 added to each count; ``score`` is the mixture's.  A
    training text is scored with its own counts included.  Null and empty
    texts have one token, the end.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK + 1)
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    dealt = texts.withColumns({"held_out": held, "block": F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("long")})

    def ask(group: pa.Table) -> pa.Table:
        """A block's distinct n-grams by bucket, with training counts; keys as differences, byte by byte, which packs well."""
        group = group.combine_chunks()
        tokens, pairs, bounds = _ngrams(group.column("text").combine_chunks())
        train = np.repeat(~group.column("held_out").to_numpy(zero_copy_only=False).astype(bool), np.diff(bounds))
        keys, seen = _distinct(np.concatenate([tokens, pairs])), np.sort(np.concatenate([tokens[train], pairs[train]]))
        del tokens, pairs, train
        counts = (np.searchsorted(seen, keys, "right") - np.searchsorted(seen, keys)).astype(np.uint32)
        del seen
        cut = _home(keys, blocks)
        rows = [k for k in range(blocks) if cut[k] < cut[k + 1]]
        packed = [np.diff(keys[cut[k]: cut[k + 1]], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes() for k in rows]
        return pa.table({"bucket": pa.array(rows, pa.int64()), "block": pa.array([group.column("block")[0].as_py()] * len(rows), pa.int64()),
                         "keys": pa.array(packed, pa.binary()), "counts": pa.array([counts[cut[k]: cut[k + 1]].tobytes() for k in rows], pa.binary())})

    def answer(group: pa.Table) -> pa.Table:
        """Totals over all blocks for each block's n-grams, in its order, with how many distinct tokens training has here."""
        keys = [np.cumsum(np.frombuffer(k.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64) for k in group.column("keys")]
        distinct = _distinct(np.concatenate(keys))
        totals = np.zeros(len(distinct), np.int64)
        for k, c in zip(keys, group.column("counts"), strict=True):
            totals[np.searchsorted(distinct, k)] += np.frombuffer(c.as_buffer(), np.uint32)
        single = (distinct & np.uint64(1)) == 0
        mine = [totals[np.searchsorted(distinct, k)].tobytes() for k in keys]
        sums = [int(totals[single].sum()), int((totals[single] > 0).sum())]
        first = [k == 0 for k in range(len(keys))]
        return pa.table({"bucket": group.column("bucket"), "block": group.column("block"), "totals": pa.array(mine, pa.binary()),
                         "tokens": pa.array([sums[0] * f for f in first], pa.int64()), "kinds": pa.array([sums[1] * f for f in first], pa.int64())})

    asked = dealt.groupBy("block").applyInArrow(ask, "bucket long, block long, keys binary, counts binary")
    answers = stored(asked.groupBy("bucket").applyInArrow(answer, "bucket long, block long, totals binary, tokens long, kinds long"), "totals")
    n, kinds = (int(x or 0) for x in answers.agg(F.sum("tokens"), F.sum("kinds")).first())

    def judge(group: pa.Table, replies: pa.Table) -> pa.Table:
        """Per text: what doesn't depend on the weights, and of each token its context class and ratio of pair to single estimate."""
        texts = group.column("text").combine_chunks()
        tokens, pairs, bounds = _ngrams(texts)
        keys = _distinct(np.concatenate([tokens, pairs]))
        replies = replies.sort_by("bucket")
        totals = np.concatenate([np.frombuffer(t.as_buffer(), np.int64) for t in replies.column("totals")])
        trained = ~group.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        seen, known, bases, classes, ratios = np.zeros(_CLASSES * 400, np.int64), [], [], [], []
        row = 0
        while row < len(trained):  # some texts at a time, to hold few numbers for each token
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + AT_ONCE, "right")) - 1)
            here, ends = slice(bounds[row], bounds[stop]), bounds[row: stop + 1] - bounds[row]
            single, pair = (totals[_places(keys, x[here])].astype(np.float64) for x in (tokens, pairs))
            context = np.roll(single, 1)
            context[ends[:-1]] = single[ends[1:] - 1]
            train = np.repeat(trained[row:stop], np.diff(ends))
            base = (single + _FLOOR) / (n + _FLOOR * (kinds + 1))
            ratio = (pair / np.maximum(context, 1) / base).astype(np.float32)
            less = np.where(train, (pair - 1) / np.maximum(context - 1, 1) / ((single - 1 + _FLOOR) / (n - 1 + _FLOOR * (kinds + 1))), 0)
            group_of = np.minimum(np.log2(context + 1).astype(np.int64), _CLASSES - 1).astype(np.uint8)
            logs = np.log10(base)
            steps = np.clip(np.round(np.log2(np.maximum(less, 2.0**-40)) * 4) + 160, 0, 399).astype(np.int64)
            seen += np.bincount((group_of.astype(np.int64) * 400 + steps)[train], minlength=_CLASSES * 400)
            for own in map(slice, ends[:-1], ends[1:]):
                known.append(int((single[own] > 0).sum()))
                bases.append(float(logs[own].sum()))
                classes.append(group_of[own].tobytes())
                ratios.append(ratio[own].tobytes())
            row = stop
        return pa.table({
            "doc_id": group.column("doc_id"), "held_out": group.column("held_out"), "n_tokens": pa.array(np.diff(bounds)),
            "n_known": pa.array(known, pa.int64()), "base_score": pa.array(bases, pa.float64()),
            "classes": pa.array(classes, pa.binary()), "ratios": pa.array(ratios, pa.binary()),
            "seen": pa.array([seen.tobytes(), *[None] * (len(trained) - 1)], pa.binary())})

    judged = stored(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        judge, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, classes binary, ratios binary, seen binary"), "judged")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(s.as_buffer(), np.int64) for b in batches for s in b.column(0)), np.zeros(_CLASSES * 400, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["seen"])

    parts = judged.select("seen").where("seen is not null").mapInArrow(add, "seen binary").select(F.posexplode(F.expr("transform(sequence(0, 9599), i -> conv(hex(reverse(substr(seen, 8 * i + 1, 8))), 16, 10))")).alias("at", "n"))
    held_counts = np.zeros(_CLASSES * 400)
    for r in parts.groupBy("at").agg(F.sum(F.col("n").cast("long")).alias("n")).where("n > 0").collect():
        held_counts[r["at"]] = r.n
    weights = learn_weights(held_counts.reshape(_CLASSES, 400))

    @F.arrow_udf("double")
    def mixed(classes: pa.Array, ratios: pa.Array) -> pa.Array:
        out = []
        for c, r in zip(classes, ratios, strict=True):
            w = weights[np.frombuffer(c.as_buffer(), np.uint8)]
            out.append(float(np.log10(w * np.frombuffer(r.as_buffer(), np.float32) + 1 - w).sum()))
        return pa.array(out, pa.float64())

    return judged.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score",
                         (F.col("base_score") + mixed("classes", "ratios")).alias("score"))


def learn_weights(counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weight of the pair estimate for each context class, from counts by class and ratio of the held-out estimates.

    Ratios are in quarter steps of their binary logarithm from -40 on; the
    first step stands for 0.  A class without counts keeps a weight of 0.01.
    """
    ratio = 2.0 ** (np.arange(counts.shape[1]) / 4 - 40)
    ratio[0] = 0
    w = np.full(len(counts), 0.5)
    for _ in range(rounds):
        share = w[:, None] * ratio / (w[:, None] * ratio + 1 - w[:, None])
        w = ((counts * share).sum(1) + 0.01) / (counts.sum(1) + 1)
    return w
