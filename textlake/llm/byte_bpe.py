"""Byte-level BPE encoding and decoding by prefix dynamic programming.

Every prefix of a byte string has exactly one BPE encoding, and that encoding's
last token is all one needs to store: the rest is the encoding of the shorter
prefix in front of it.  ``PrefixTable`` keeps this last token per prefix.  A
token ``t`` may end prefix ``i`` only if it fits behind the last token of the
prefix it leaves, that is, if the merges of the two tokens' bytes give these
two tokens again.  From the table follow exact appends (only new prefixes are
filled in) and re-encoding near edits (the table is refilled from the edit on,
until it agrees with the old one for as many bytes as the longest token has).
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The published split pattern of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same pattern for texts below U+0250, in explicit classes that the faster standard module knows.
_L = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_N = "0-9²³¹¼-¾"
_S = "\t-\r \u0085 "
_LATIN = f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"

_FIRST, _SECOND = itemgetter(0), itemgetter(1)
#: Distinct pieces whose ids a worker remembers; rarer ones are encoded each time.
MEMORY = 100_000
#: Bytes up to which a piece's prefixes are kept for other pieces; longer ones get a table of their own.
SHORT = 64
NEVER = 1 << 40


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, read once where the job is started."""
    with open(path, "rb") as f:
        return f.read()


class PrefixTable:
    """One byte string with the last token of every prefix's encoding."""

    def __init__(self, coder: ByteBpe, data: bytes = b""):
        self.coder, self.data, self.last = coder, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored of the old prefixes stays."""
        start, self.data = len(self.data), self.data + more
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self.coder.last_token(self.data, end, self.last))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` for bytes ``start:end``; return how many prefixes had to be worked out again."""
        old, tail = self.last, len(self.data) - end
        self.data = self.data[:start] + new + self.data[end:]
        self.last, alike, done = old[: start + 1], 0, 0
        for at in range(start + 1, len(self.data) + 1):
            self.last.append(self.coder.last_token(self.data, at, self.last))
            done += 1
            before = at - len(self.data) + end + tail
            alike = alike + 1 if before > end and old[before] == self.last[at] else 0
            if alike >= self.coder.longest:
                self.last += old[before + 1:]
                break
        return done

    def ids(self) -> list[int]:
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at])
            at -= len(self.coder.tokens[self.last[at]])
        return out[::-1]


class _Pieces(dict):
    """Ids by piece; what is missing is encoded, and remembered while there is room."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.bpe.encode_piece(piece)
        if len(self) < MEMORY and len(piece) <= SHORT:
            self[piece] = ids
        return ids


class _Digested(_Pieces):
    """By piece: its ids in decimal, joined by commas, and the bytes that these ids decode to."""

    def __missing__(self, piece: str) -> tuple[bytes, bytes]:
        ids = self.bpe.encode_piece(piece)
        out = ",".join(map(str, ids)).encode(), self.bpe.decode(ids)
        if len(self) < MEMORY and len(piece) <= SHORT:
            self[piece] = out
        return out


class ByteBpe:
    """Encoder and decoder for a file of base64 tokens and ranks."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.tokens = {i: t for t, i in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.edges: dict[tuple[int, int], list[int]] = {}
        self.prefixes: dict[bytes, int] = {}
        self.fits: dict[int, bool] = {}
        self.known = _Pieces(self)
        self.split, self.latin, self.beyond = regex.compile(SPLIT), re.compile(_LATIN), re.compile("[^\0-ɏ]")

    def halves(self, data: bytes) -> tuple[int, int] | None:
        """The two tokens that the last merge of a token joins; None for a single byte."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 40), i) for i in range(len(parts) - 1))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def edge(self, token: int, side: int) -> list[int]:
        """How a token grows at its left (0) or right (1) end while its bytes merge: from the outer byte to itself."""
        if (out := self.edges.get((token, side))) is None:
            parts = self.halves(self.tokens[token])
            out = self.edges[token, side] = [*(self.edge(parts[side], side) if parts else []), token]
        return out

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can stand behind ``left`` in an encoding.

        Merges happen in order of rank, the leftmost first.  The pair stands
        unless, at some moment, merging across the border comes before both
        neighbours' own next merges.
        """
        a, b, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            grow_a = a[i + 1] if i + 1 < len(a) else NEVER
            grow_b = b[j + 1] if j + 1 < len(b) else NEVER
            across = self.ranks.get(self.tokens[a[i]] + self.tokens[b[j]], NEVER)
            if across < grow_a and across <= grow_b and across < NEVER:
                return False
            if grow_a == grow_b == NEVER:
                return True
            if grow_a <= grow_b:
                i += 1
            else:
                j += 1

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The last token of the encoding of ``data[:end]``, given those of all shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = self.ranks.get(data[start:end])
            if token is not None and (not start or self.follows(last[start], token)):
                return token
        raise ValueError("the ranks lack a single byte")

    def last_of(self, prefix: bytes) -> int:
        """The same for short strings, whose prefixes are shared by many pieces and looked up as needed."""
        token = self.prefixes.get(prefix)
        if token is None:
            for start in range(max(0, len(prefix) - self.longest), len(prefix)):
                token = self.ranks.get(prefix[start:])
                if token is not None:
                    if not start:
                        break
                    pair = self.last_of(prefix[:start]) << 32 | token
                    if (ok := self.fits.get(pair)) is None:
                        if len(self.fits) > 2 * MEMORY:
                            self.fits.clear()
                        ok = self.fits[pair] = self.follows(pair >> 32, token)
                    if ok:
                        break
            self.prefixes[prefix] = token
        return token

    def pieces(self, text: str) -> list[str]:
        return (self.split if self.beyond.search(text) else self.latin).findall(text)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if len(data) > SHORT:
            return tuple(PrefixTable(self, data).ids())
        if len(self.prefixes) > 2 * MEMORY:
            self.prefixes.clear()
        out = []
        while data:
            out.append(self.last_of(data))
            data = data[: -len(self.tokens[out[-1]])]
        return tuple(out[::-1])

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.known.__getitem__, self.pieces(text))))

    def append(self, text: str, ids: list[int], more: str) -> list[int]:
        """Ids of ``text + more`` from those of ``text``: only its last pieces, which may join with new text, are split again."""
        tail = self.pieces(text[-256:])[-3:] if len(text) > 256 else None
        if tail is None or len("".join(tail)) > 128:
            return self.encode(text + more)
        old = [i for p in tail for i in self.known[p]]
        return ids[: len(ids) - len(old)] + self.encode("".join(tail) + more)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def coder(ranks: bytes) -> ByteBpe:
    """One coder per worker process and rank file, with what it remembers of earlier tasks."""
    return ByteBpe(ranks)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every document's whole text.

    Returns doc_id and ids (array<int>) for each row, repeated rows included.
    A null text counts as empty and has no ids.  Other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = coder(ranks.value)
        for b in batches:
            ids = pa.array((c.encode(t) for t in b.column(1).to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([b.column(0), ids], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Text of each row's ids: doc_id, text.  Null ids give an empty text; bytes that aren't UTF-8 become U+FFFD."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = coder(ranks.value)
        for b in batches:
            texts = pa.array((c.decode(i or []).decode(errors="replace") for i in b.column(1).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([b.column(0), texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text and return digests of both, so that neither leaves the task.

    Columns: doc_id, n_tokens, ids_sha256 (ids in decimal, joined by commas),
    decoded_sha256 (the decoded bytes).  A null text counts as empty.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _Digested(coder(ranks.value))
        for b in batches:
            rows: list[list] = [[], [], []]
            for text in b.column(1):
                parts = list(map(both.__getitem__, both.bpe.pieces(text.as_py())))
                ids = b",".join(map(_FIRST, parts))
                rows[0].append(ids.count(b",") + 1 if ids else 0)
                rows[1].append(hashlib.sha256(ids).hexdigest())
                rows[2].append(hashlib.sha256(b"".join(map(_SECOND, parts))).hexdigest())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.string()), pa.array(rows[2], pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
