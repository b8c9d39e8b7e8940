"""Packing pieces of documents into as few sequences as possible, by lengths alone.

How many pieces there are of each length says everything about a packing, and
that table has one row per length however large the corpus is. A linear program
over configurations (lengths that fit one sequence together) is solved on it by
multiplicative weights: lengths not covered yet weigh more, and a knapsack
dynamic program prices the best configuration for these weights. The solution
is rounded down, and what is left is filled greedily, largest first. Spark then
numbers the pieces of each length and looks their places up in that plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manaflow.llm.staging import chunks, stage
from manaflow.llm.token_ids import default_tokenizer, token_ids
from manaflow.sources.tables import scan_table

SEQUENCE_TOKENS = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def _best_configuration(worth: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths (index + 1), with repeats, that fit ``capacity`` and are worth most together."""
    best, pick = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        got = best[:room] + worth[room - 1::-1]  # from the longest on, which ties prefer
        at = room - 1 - int(got.argmax())
        best[room], pick[room] = got[room - 1 - at], at + 1
    out: dict[int, int] = {}
    room = capacity
    while room > 0 and worth[pick[room] - 1] > 0:
        out[int(pick[room])] = out.get(int(pick[room]), 0) + 1
        room -= int(pick[room])
    return out


def _fill(left: np.ndarray, capacity: int) -> dict[int, int]:
    """The largest length left and what fills the rest best; if there isn't enough of that, largest first."""
    largest = int(np.flatnonzero(left)[-1])
    out = {largest: 1}
    if room := capacity - largest:
        sizes = np.arange(1, room + 1)
        for length, copies in _best_configuration(np.where(left[1:room + 1] > 0, sizes, 0), room).items():
            out[length] = out.get(length, 0) + copies
    if all(left[length] >= copies for length, copies in out.items()):
        return out
    out, room = {}, capacity
    present = np.flatnonzero(left)
    while room and (at := int(np.searchsorted(present, room, side="right")) - 1) >= 0:
        length = int(present[at])
        out[length] = min(int(left[length]), room // length)
        room -= out[length] * length
        present = present[:at]
    return out


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS,
                   rounds: int = 300, rate: float = 8.0) -> list[tuple[int, dict[int, int]]]:
    """(times, {length: copies}) configurations that hold each length exactly as often as counted."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    out = []

    def use(configuration: dict[int, int], most: float) -> None:
        times = int(min([most, *(left[n] // k for n, k in configuration.items())]))
        if times > 0:
            out.append((times, configuration))
            for n, k in configuration.items():
                left[n] -= times * k

    if left.any():
        wanted, sizes = left[1:].astype(float), np.arange(1, capacity + 1)
        covered, share = np.zeros(capacity), wanted @ sizes / capacity / rounds
        found: dict[tuple, float] = {}
        for _ in range(rounds):
            weight = np.where(wanted > 0, sizes * np.exp(-rate * covered / np.maximum(wanted, 1)), 0)
            configuration = _best_configuration(weight, capacity)
            key = tuple(sorted(configuration.items()))
            found[key] = found.get(key, 0) + share
            for n, k in configuration.items():
                covered[n - 1] += k * share
        for key, times in sorted(found.items(), key=lambda x: -x[1]):
            use(dict(key), times)
    while left.any():
        use(_fill(left, capacity), np.inf)
    return out


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """For each length, from which of its pieces on: first sequence, copies in a sequence, first offset."""
    rows, used, sequence = [], {}, 0
    for times, configuration in plan:
        offset = 0
        for length, copies in configuration.items():
            rows.append((length, used.get(length, 0), sequence, copies, offset))
            used[length] = used.get(length, 0) + times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def document_pieces(documents: DataFrame, capacity: int, tokenizer: str) -> DataFrame:
    """Each document's ids and a closing 0, cut into pieces of ``capacity`` if there are more.

    ``nth`` numbers the pieces of one length within a task, ``part``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = token_ids(tokenizer), [0] * (capacity + 1)
        part = TaskContext.get().partitionId()
        for batch in chunks(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "") + b"\0\0\0\0"
                n = len(ids) // 4
                ends = range((n - 1) % capacity + 1, n + 1, capacity)
                for k, end in enumerate(ends):
                    start = max(0, end - capacity) if k else 0
                    length = end - start
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[4 * start:4 * end]), part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(spark: SparkSession, documents: DataFrame, capacity: int = SEQUENCE_TOKENS,
                   tokenizer: str | None = None) -> DataFrame:
    """One row for each piece with its ``sequence_id`` and ``offset`` there.

    Only documents of more than ``capacity`` tokens are cut, all pieces but the
    first being full. A null or empty text is the closing token alone. Rows that
    repeat are packed each; columns other than ``doc_id`` and ``text`` are ignored.
    """
    pieces = stage(spark, document_pieces(documents, capacity, tokenizer or default_tokenizer()), "pieces")
    by_task = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select(F.col("part").alias("of"), F.col("length").alias("size"),
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            _, first, sequence, copies, offset = places[
                np.searchsorted(starts, (length << 48) + nth, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + (nth - first) // copies),
                 pa.array(offset + (nth - first) % copies * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = pieces.join(before, (F.col("part") == F.col("of")) & (F.col("length") == F.col("size")))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32",
                           (F.col("nth") + F.col("before")).alias("nth")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in training sequences of 2048 tokens."""
    return pack_documents(spark, scan_table(spark, folder, "documents"))
