"""Order-independent fingerprints of documents, built up from their paragraphs.

Each paragraph (line) is hashed to a wide vector and a document's fingerprint is
the sum of its paragraphs' vectors, lane by lane, modulo a power of two. So the
order of paragraphs doesn't matter, and a paragraph is added or taken away by
adding or subtracting its vector, without reading the rest.

A vector has two parts. The first lanes are random 64-bit numbers and tell
whether two documents hold the same paragraphs. The other lanes are 32-bit
counts, where each three-word sequence of the paragraph adds or subtracts 1 in a
lane of its own: distances between them estimate how much two documents share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manaflow.llm.grams import TEXT_BYTES, RangeHash, mix, word_sequences
from manaflow.llm.staging import chunks, flat, shuffle_partitions, stage
from manaflow.sources.tables import scan_table

WIDE_LANES, COUNT_LANES, SEQUENCE_WORDS = 8, 256, 3
#: Texts worked on at a time, as each has lanes of its own.
SLICE_ROWS = 1000


def vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The wide lanes (modulo 2**64) and count lanes (modulo 2**32) of each text."""
    data, offsets = flat(pa.array(texts, pa.large_string()))
    n = len(texts)
    wide, counts = np.zeros((n, WIDE_LANES), np.uint64), np.zeros((n, COUNT_LANES), np.int32)
    if not len(data):
        return wide, counts
    # A paragraph starts with each text and after each line feed; empty ones count as nothing.
    newline = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([offsets[:-1], newline + 1]))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = end - (data[end - 1] == 10)
    text = np.searchsorted(offsets, start, side="right") - 1
    start, end, text = (x[start < end] for x in (start, end, text))
    seed = RangeHash(data)(start, end)
    for lane in range(WIDE_LANES):
        np.add.at(wide[:, lane], text, mix(seed + np.uint64(lane * 0x9E3779B97F4A7C15 % (1 << 64))))
    bounds = np.append(start, len(data))
    sequence, paragraph = word_sequences(data, bounds, SEQUENCE_WORDS, lower=False)
    lane = (sequence % np.uint64(COUNT_LANES)).astype(np.int64) + text[paragraph] * COUNT_LANES
    sign = np.where(sequence >> np.uint64(63), 1.0, -1.0)
    counts += np.bincount(lane, sign, n * COUNT_LANES).astype(np.int64).astype(np.int32).reshape(n, -1)
    return wide, counts


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated share of word sequences in common, 0 to 1, of count lanes row by row."""
    a, b = a.astype(float), b.astype(float)
    size = (a * a).sum(1) + (b * b).sum(1)
    return np.where(size > 0, np.clip(1 - ((a - b) ** 2).sum(1) / np.maximum(size, 1), 0, 1), 1.0)


def _encoded(wide: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [w.tobytes() + c.tobytes() for w, c in zip(wide.astype("<u8"), counts.astype("<i4"))]


def fingerprints(texts: list[str]) -> list[str]:
    """Each text's fingerprint as base64."""
    return [base64.b64encode(x).decode() for x in _encoded(*vectors(texts))]


def combine(a: str, b: str, sign: int = 1) -> str:
    """The fingerprint of both texts' paragraphs together, or with ``sign`` -1 of a's without b's."""
    def lanes(x: str) -> tuple[np.ndarray, np.ndarray]:
        raw = base64.b64decode(x)
        return np.frombuffer(raw[:8 * WIDE_LANES], "<u8"), np.frombuffer(raw[8 * WIDE_LANES:], "<i4")
    (wide, counts), (more_wide, more_counts) = lanes(a), lanes(b)
    add = np.add if sign > 0 else np.subtract
    return base64.b64encode(add(wide, more_wide).tobytes() + add(counts, more_counts).tobytes()).decode()


ROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                 ("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary()),
                 ("near_edited", pa.float64()), ("near_next", pa.float64())])
ROW_DDL = ("doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
           "near_edited double, near_next double")


def _compared(ids: list, texts: list[str]) -> pa.RecordBatch:
    """A row for each text but the last, compared with its edited text and with the one after it."""
    edited = [t[:len(t) - len(t) // 3] + following[:len(t) // 3] for t, following in zip(texts, texts[1:])]
    (wide, counts), (edited_wide, edited_counts) = vectors(texts), vectors(edited)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((
        ids[:-1], [len(t) for t in texts[:-1]], [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        _encoded(wide[:-1], counts[:-1]), _encoded(edited_wide, edited_counts),
        likeness(counts[:-1], edited_counts), likeness(counts[:-1], counts[1:])), ROW)], schema=ROW)


def compare_with_edits(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Each document's fingerprint, and that of its text with the last third exchanged.

    Documents are taken in descending ``doc_id``, null ids last and equal ids by
    a hash of the text; the last third of a text gives way to as many characters from the start
    of the next text, the first following the last. A null text is empty, and two
    empty texts are alike (1). A single document follows itself. Other columns are
    ignored.

    Texts are sorted into ranges once. Within a range each row meets the next one
    as it streams by; only the first and last text of each range are set aside
    and matched afterwards.
    """
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None

        def edge(kind: str, doc_id: int | None, text: str) -> pa.RecordBatch:
            none = [pa.nulls(1, f.type) for f in list(ROW)[1:]]
            return pa.RecordBatch.from_arrays(
                [pa.array([doc_id], pa.int64()), *none, pa.array([part], pa.int32()), pa.array([kind]), pa.array([text])],
                [*ROW.names, "part", "edge", "text"])

        for batch in chunks(batches, "text", TEXT_BYTES, SLICE_ROWS):
            ids = batch.column("doc_id").to_pylist()
            texts = [t or "" for t in batch.column("text").to_pylist()]
            if last is None:
                yield edge("first", ids[0], texts[0])
            else:
                ids, texts = [last[0], *ids], [last[1], *texts]
            last = ids[-1], texts[-1]
            if len(ids) > 1:
                rows = _compared(ids, texts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.nulls(len(rows), t) for t in (pa.int32(), pa.string(), pa.string()))],
                    [*ROW.names, "part", "edge", "text"])
        if last is not None:
            yield edge("last", *last)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", 1):
            yield _compared([batch.column("doc_id")[0].as_py()] * 2,
                            [batch.column("text")[0].as_py(), batch.column("next_text")[0].as_py()])

    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    rows = stage(spark, documents.select(F.col("doc_id").cast("long"), "text")
                 .repartitionByRange(shuffle_partitions(spark), *order)
                 .sortWithinPartitions(*order)
                 .mapInArrow(neighbours, ROW_DDL + ", part int, edge string, text string"), "neighbours", "zstd")
    first = rows.filter("edge = 'first'").select("part", F.col("text").alias("next_text"))
    ranges = first.select("part")  # a row for each range that isn't empty
    following = ranges.select("part", F.coalesce(
        F.lead("part").over(Window.orderBy("part")),
        F.first("part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0))).alias("next"))
    last = rows.filter("edge = 'last'").select("doc_id", "text", "part").join(following, "part").join(
        first.withColumnRenamed("part", "next"), "next").select("doc_id", "text", "next_text")
    return rows.filter("edge IS NULL").select(*ROW.names).unionByName(last.mapInArrow(pairs, ROW_DDL)).select(
        *[F.base64(c).alias(c) if c.endswith("fingerprint") else c for c in ROW.names])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(spark, scan_table(spark, folder, "documents"))
