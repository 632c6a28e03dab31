"""Token ids and counts of documents of any length with a SentencePiece BPE model.

A huge document is encoded in overlapping chunks, each token with its offset,
and the chunks are joined where their encodings meet again.  A place to join is
a token that both chunks have at the same offset.  This is safe because a
sequence of BPE tokens is the encoding of its text exactly if every two
neighbours are: to the left of the shared token all neighbours come from one
encoding, to its right all come from the other, and the shared token is in
both.  If the overlap holds no shared token, it is doubled and encoded again,
back to the start of the text if need be.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters encoded at once, and how many of them two neighbouring chunks share at first.
CHUNK, OVERLAP = 16_384, 64


class ChunkEncoder:
    """Whole-text ids from chunks; ``model`` is the content of a model file whose normaliser leaves characters as they are."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        sp = self.library
        # Characters that a token stands for: of a character split into bytes, the first byte counts.
        self.lengths = np.array([
            (0 if 0x80 <= int(sp.id_to_piece(i)[3:-1], 16) < 0xC0 else 1) if sp.is_byte(i) else len(sp.id_to_piece(i))
            for i in range(sp.get_piece_size())
        ], dtype=np.int64)

    def _chunk(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk and where each ends in the text.  The library puts a space in front, which takes no room."""
        ids = np.array(self.library.encode(text[start:end]), dtype=np.int64)
        return ids, np.cumsum(self.lengths[ids]) + start - 1

    def encode(self, text: str) -> np.ndarray:
        """The ids that the library gives for the whole text."""
        if len(text) <= self.chunk:
            return np.array(self.library.encode(text), dtype=np.int64)
        end = self.chunk
        parts = [self._chunk(text, 0, end)]
        while end < len(text):
            start, stop = end - self.overlap, min(len(text), end + self.chunk)
            while True:
                if start <= 0:  # no shared token at all: both sides as one
                    parts = [self._chunk(text, 0, stop)]
                    break
                while len(parts) > 1 and parts[-1][1][0] >= start:
                    (ids, ends), (more, more_ends) = parts[-2:]
                    parts[-2:] = [(np.concatenate([ids, more]), np.concatenate([ends, more_ends]))]
                ids, ends = parts[-1]
                more, more_ends = self._chunk(text, start, stop)
                if meet := self._meet(ids, ends, more, more_ends, start):
                    left, right = meet
                    parts[-1] = ids[:left], ends[:left]
                    if right < len(more):
                        parts.append((more[right:], more_ends[right:]))
                    break
                start = end - 2 * (end - start)
            end = stop
        return np.concatenate([ids for ids, _ in parts])

    def _meet(self, ids: np.ndarray, ends: np.ndarray, more: np.ndarray, more_ends: np.ndarray, start: int) -> tuple[int, int] | None:
        """Tokens before and including the last one that both chunks have at the same place: how many in each."""
        first = int(np.searchsorted(ends, start))
        last = int(np.searchsorted(more_ends, ends[-1], "right")) if len(ends) else 0
        there = {(e, i) for e, i in zip(more_ends[1:last].tolist(), more[1:last].tolist(), strict=True) if self.lengths[i]}
        for k in range(len(ids) - 1, first - 1, -1):
            key = (int(ends[k]), int(ids[k]))
            if key in there:
                at = int(np.searchsorted(more_ends, key[0]))
                while more[at] != key[1]:
                    at += 1
                return k + 1, at + 1
        return None


@lru_cache(maxsize=2)
def encoder(model: bytes) -> ChunkEncoder:
    """One encoder per worker process and model."""
    return ChunkEncoder(model)


def _run(docs: DataFrame, model_path: str, schema: str, row) -> DataFrame:
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(model.value)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), *row(e, b.column(1))], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, schema)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ids (array<int>) of every document's whole text; one row for each input row, none for a null text's tokens."""
    return _run(docs, model_path, "doc_id long, ids array<int>", lambda e, texts: [
        pa.array((e.encode(t.as_py()).astype(np.int32) for t in texts), pa.list_(pa.int32()))])


def count(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document's whole text, and whether it has more than ``limit`` tokens.

    Columns: doc_id, n_bytes, n_tokens, over_limit; one row for each input
    row.  A null text counts as empty, with no bytes and no tokens.
    """
    def row(e: ChunkEncoder, texts: pa.Array) -> list[pa.Array]:
        counts = np.array([len(e.encode(t.as_py())) for t in texts], dtype=np.int64)
        return [pa.array(counts), pa.array(counts > limit)]

    sized = _run(docs, model_path, "doc_id long, n_bytes long, n_tokens long, over_limit boolean", lambda e, texts: [
        pa.array([len(t.as_buffer()) for t in texts], pa.int64()), *row(e, texts)])
    return sized
