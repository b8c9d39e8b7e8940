"""Training batches: token ids packed into sequences, with segment lengths and positions.

Documents are packed by best-fit decreasing: pieces in order of length, each
into the fullest sequence that still has room, which a segment tree over the
room left finds in a few steps. Packing works on blocks of a bounded number of
tokens, so a task holds one block at a time however large its partition is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from manaflow.llm.staging import chunks
from manaflow.llm.token_ids import default_tokenizer, token_ids
from manaflow.sources.tables import scan_table

SEQUENCE_TOKENS = 2048
BLOCK_TOKENS = 8 << 20


class RoomTree:
    """A segment tree over room left: which open sequences have how much, and the tightest that fits."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.held = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, by: int) -> None:
        at = room + self.size
        while at:
            self.held[at] += by
            at >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._count(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """(room, sequence) of least room that is at least ``least``; it is open no more."""
        at = least + self.size
        if not self.held[at]:
            while at & 1 or not self.held[at + 1]:
                at >>= 1
                if at <= 1:
                    return None
            at += 1
            while at < self.size:
                at = 2 * at if self.held[2 * at] else 2 * at + 1
        room = at - self.size
        self._count(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The pieces of each sequence, as indexes into ``lengths`` (1 to ``capacity`` each)."""
    tree, out = RoomTree(capacity), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, sequence = tree.take(length) or (capacity, len(out))
        if sequence == len(out):
            out.append([])
        out[sequence].append(i)
        if room > length:
            tree.put(room - length, sequence)
    return out


def narrow_ids(ids: np.ndarray) -> np.ndarray:
    """``ids`` in 16 bits, or an error if one of them needs more."""
    if len(ids) and ids.max() >= 1 << 16:
        raise ValueError(f"token id {ids.max()} does not fit into 16 bits; use a smaller vocabulary")
    return ids.astype("<u2")


def pack_matrices(documents: DataFrame, capacity: int = SEQUENCE_TOKENS,
                  tokenizer: str | None = None) -> DataFrame:
    """One row for each sequence, ready to be written as training data.

    - ``sequence_id``: unique; ``n_tokens``: tokens before the padding.
    - ``input_ids``: ``capacity`` little-endian unsigned 16-bit ids, padded with 0;
      rows laid under one another make up the id matrix.
    - ``cu_seqlens``: where segments start and end, from 0 to ``n_tokens``.
    - ``position_ids``: 16-bit positions, from 0 anew in each segment and in the padding.
    - ``doc_ids``, ``doc_starts``: each segment's document and place in that document.

    Each document's ids end with one 0. Longer ones are cut every ``capacity`` tokens,
    so nothing is lost. A null or empty text is the closing token alone; repeated rows
    are packed each. Token ids of more than 16 bits raise an error.
    """
    path = tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_id = token_ids(path), TaskContext.get().partitionId() << 40
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            rows = []
            for members in best_fit_decreasing(np.array([len(p[2]) for p in pieces]), capacity):
                ids, positions = np.zeros(capacity, "<u2"), np.zeros(capacity, "<u2")
                bounds = [0]
                for i in members:
                    part = pieces[i][2]
                    to = bounds[-1] + len(part)
                    ids[bounds[-1]:to], positions[bounds[-1]:to] = part, np.arange(len(part))
                    bounds.append(to)
                positions[bounds[-1]:] = np.arange(capacity - bounds[-1])
                rows.append((next_id, bounds[-1], ids.tobytes(), bounds, positions.tobytes(),
                             [pieces[i][0] for i in members], [pieces[i][1] for i in members]))
                next_id += 1
            kinds = (pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary(),
                     pa.list_(pa.int64()), pa.list_(pa.int64()))
            names = ["sequence_id", "n_tokens", "input_ids", "cu_seqlens", "position_ids", "doc_ids", "doc_starts"]
            for at in range(0, len(rows), 1024):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[at:at + 1024]), kinds)], names)

        for batch in chunks(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = narrow_ids(np.frombuffer(encode(text or "") + b"\0\0\0\0", "<u4"))
                pieces += [(doc_id, at, ids[at:at + capacity]) for at in range(0, len(ids), capacity)]
                held += len(ids)
            if held >= BLOCK_TOKENS:
                yield from packed()
                pieces, held = [], 0
        if pieces:
            yield from packed()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "sequence_id long, n_tokens int, input_ids binary, cu_seqlens array<int>, position_ids binary, "
              "doc_ids array<long>, doc_starts array<long>")


def document_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed training sequences of 2048 tokens."""
    return pack_matrices(scan_table(spark, folder, "documents"))
