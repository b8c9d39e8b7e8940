"""Removing passages that occurred before, byte for byte, keeping the first occurrence.

A byte goes if some string of 100 bytes around it also starts earlier in the corpus.
Sorting all suffixes of a corpus in one piece doesn't scale, so strings are first
dealt into groups that can't match one another: each string belongs to the smallest
hash among the short byte runs it contains. Neighbouring strings mostly agree on that run,
so they travel as one segment, described by its hash.

- Of segments that are the same throughout, all but the first are repeats. Equal 64-bit
  hashes and lengths settle that; their bytes are not compared.
- Where segments differ but share the run and the 38 bytes on one side of it, as strings that
  match across them must, their bytes are fetched and their suffixes sorted by their first 100 bytes. The nearest smaller positions before and after a suffix in that
  order give its longest previous factor, cut at 100 bytes; where that is reached, the string is a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.llm.grams import RangeHash
from manaflow.llm.staging import chunks, flat, shuffle_partitions, stage
from manaflow.operators.keys import key_bitmap, possible_matches
from manaflow.sources.tables import scan_table

LEAST_BYTES, RUN_BYTES = 100, 24
#: A string has at least so many bytes before its run or after it.
SIDE_BYTES = (LEAST_BYTES - RUN_BYTES + 1) // 2
LOWEST_ID = -(1 << 63)
#: A segment: its run, the hash of its bytes, those of the run with ``SIDE_BYTES`` before and after it (0 if the
#: segment has fewer there), document, tie-break, first string's start, number of strings, and whether the run may
#: stand in it more than once, so that its own strings can be equal.
SEGMENT = np.dtype([("run", "<u4"), ("content", "<u8"), ("before", "<u4"), ("after", "<u4"), ("doc_id", "<i8"),
                    ("tie", "<i4"), ("start", "<i4"), ("strings", "<i4"), ("looped", "?")])
PLACE = ["doc_id", "tie", "start"]
#: Text worked on at a time; its bytes need about a hundred times their size.
TEXT_BYTES = (1 << 18) - 1
SPANS = "doc_id long, tie int, start int, strings int, run long, open boolean"


def _sliding(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of each ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = choose(values[:-width], values[width:])
        width *= 2
    return choose(values[:len(values) - (size - width)], values[size - width:])


def segments(data: np.ndarray, offsets: np.ndarray, doc_id: np.ndarray, tie: np.ndarray) -> np.ndarray:
    """All strings of ``LEAST_BYTES`` bytes within each text, as segments of one smallest run each."""
    if len(data) < LEAST_BYTES:
        return np.zeros(0, SEGMENT)
    hashes, wanted = RangeHash(data), LEAST_BYTES - RUN_BYTES + 1
    runs = hashes.every(RUN_BYTES)
    least = _sliding(np.minimum, runs, wanted)
    # Runs that are the smallest somewhere; where two neighbours of these are equal, text may repeat itself.
    beside = np.zeros(wanted - 1, np.uint64)
    smallest = np.flatnonzero(runs == _sliding(np.maximum, np.concatenate([beside, least, beside]), wanted))
    again = (runs[smallest[1:]] == runs[smallest[:-1]]) & (np.diff(smallest) <= wanted)
    loops = np.zeros(len(runs) + 1, np.int64)
    loops[smallest[:-1][again] + 1] = 1
    loops = np.cumsum(loops)
    edge = np.zeros(len(data) + 1, np.int32)  # strings that would reach into the next text don't count
    np.add.at(edge, np.maximum(offsets[:-1], offsets[1:] - LEAST_BYTES + 1), 1)
    np.add.at(edge, offsets[1:], -1)
    valid = np.cumsum(edge)[:len(least)] == 0
    begins = valid.copy()
    begins[1:] &= ~valid[:-1] | (least[1:] != least[:-1])
    first = np.flatnonzero(begins)
    ends = valid.copy()
    ends[:-1] &= ~valid[1:] | (least[1:] != least[:-1])
    last = np.flatnonzero(ends)
    text = np.searchsorted(offsets, first, side="right") - 1
    at = np.searchsorted(smallest, last)
    while (other := runs[smallest[at]] != least[first]).any():
        at += other
    at = smallest[at]
    out = np.zeros(len(first), SEGMENT)
    out["run"], out["content"] = least[first].astype(np.uint32), hashes(first, last + LEAST_BYTES)
    for side, begin, end in (("before", at - SIDE_BYTES, at + RUN_BYTES), ("after", at, at + RUN_BYTES + SIDE_BYTES)):
        held = (begin >= first) & (end <= last + LEAST_BYTES)
        out[side][held] = hashes(begin[held], end[held]).astype(np.uint32) | np.uint32(1)
    out["doc_id"], out["tie"], out["start"] = doc_id[text], tie[text], first - offsets[text]
    out["strings"], out["looped"] = last - first + 1, loops[last + wanted] > loops[first]
    return out


def split_repeats(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each group of equal segments, in order of content, and all others."""
    order = np.lexsort([found[c] for c in ("start", "tie", "doc_id", "strings", "content", "run")])
    found = found[order]
    new = np.ones(len(found), bool)
    new[1:] = np.any([found[c][1:] != found[c][:-1] for c in ("run", "content", "strings")], axis=0)
    leader = found[new][np.cumsum(new) - 1] if len(found) else found
    same_place = np.all([found[c] == leader[c] for c in PLACE], axis=0)  # a repeated row, not another text
    return found[new], found[~same_place]


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's rank (equal values share one), and whether other values equal it."""
    order = np.argsort(values)
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = values[order][1:] != values[order][:-1]
    rank, shared = np.empty(len(values), np.int64), np.empty(len(values), bool)
    rank[order] = np.cumsum(new[:-1]) - 1
    shared[order] = ~(new[:-1] & new[1:])
    return rank, shared


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the index of the nearest smaller one before it, or -1.

    Smallest values of blocks of doubled size are searched, first upwards, then down.
    """
    levels = [values]
    while len(levels[-1]) > 1:
        below = levels[-1]
        pairs = np.minimum(below[:-1:2], below[1::2])
        levels.append(np.append(pairs, below[-1:]) if len(below) % 2 else pairs)
    out = np.full(len(values), -1)
    open_, block = np.arange(len(values)), np.arange(len(values))
    for height, least in enumerate(levels):
        found = (block % 2 == 1) & (least[block - 1] < values[open_])
        own, at = open_[found], block[found] - 1
        for below in reversed(levels[:height]):
            right = np.minimum(2 * at + 1, len(below) - 1)
            at = np.where(below[right] < values[own], right, 2 * at)
        out[own] = at
        open_, block = open_[~found], block[~found] // 2
    return out


def longest_previous(data: np.ndarray, starts: np.ndarray, depth: int = LEAST_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Positions marked in ``starts`` and how long a match, up to ``depth`` bytes, starts before each.

    Matches of fewer than ``depth`` bytes (7 at least) count as 0, and positions that share their next
    bytes with no other one are left out. So suffixes are sorted by ranks of doubled length, of which only
    shared ones are sorted further. In that order, the longest earlier match of a suffix is with the nearest suffix
    of a smaller position on either side. Every marked position has ``depth`` bytes after it.
    """
    length = 7
    if len(data) < depth:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    packed = np.zeros(len(data) - length + 1, np.int64)
    for k in range(length):
        packed = packed << 8 | data[k:k + len(packed)]
    at = np.arange(len(packed))
    rank, shared = _ranked(packed)
    while True:
        at, rank = at[shared], rank[shared]
        if length == depth:
            break
        step = min(length, depth - length)
        of = np.full(len(data) + step, -1)
        of[at] = rank
        both = of[at + step] >= 0
        at, rank = at[both], rank[both] * len(data) + of[at[both] + step]
        rank, shared = _ranked(rank)
        length += step
    at, rank = at[starts[at]], rank[starts[at]]
    order = np.argsort(rank)
    at, rank = at[order], rank[order]
    before, after = previous_smaller(at), len(at) - 1 - previous_smaller(at[::-1])[::-1]
    matched = (before >= 0) & (rank[before] == rank)
    matched |= (after < len(at)) & (rank[np.minimum(after, len(at) - 1)] == rank)
    return at, np.where(matched, depth, 0)


def may_match(found: np.ndarray) -> np.ndarray:
    """Which of these different segments can hold a string that also stands elsewhere in them."""
    run = found["run"].astype(np.uint64) << np.uint64(32)
    out = np.isin(found["run"], found["run"][found["looped"]])
    for side in ("before", "after"):
        out |= _ranked(run | found[side])[1] & (found[side] > 0)
    return out


def pack_columns(found: np.ndarray) -> bytes:
    """Segments column by column, and of each column all first bytes, all second ones and so on, to compress better."""
    return b"".join(np.ascontiguousarray(found[c]).view(np.uint8).reshape(len(found), SEGMENT[c].itemsize).T.tobytes()
                    for c in SEGMENT.names)


def unpack_columns(packed: pa.ChunkedArray) -> np.ndarray:
    parts = [np.zeros(0, SEGMENT)]
    for value in packed:
        raw = np.frombuffer(value.as_buffer(), np.uint8)
        part = np.zeros(len(raw) // SEGMENT.itemsize, SEGMENT)
        at = 0
        for c in SEGMENT.names:
            to = at + len(part) * SEGMENT[c].itemsize
            part[c] = np.frombuffer(raw[at:to].reshape(SEGMENT[c].itemsize, len(part)).T.tobytes(), SEGMENT[c])
            at = to
        parts.append(part)
    return np.concatenate(parts)


def _spans(found: np.ndarray, is_open: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*(pa.array(np.ascontiguousarray(found[c])) for c in (*PLACE, "strings")),
         pa.array(found["run"].astype(np.int64)), pa.array(np.full(len(found), is_open))],
        [*PLACE, "strings", "run", "open"])


def _segment_spans(documents: DataFrame, buckets: int) -> DataFrame:
    """Segments that are repeats throughout, and ``open`` ones that may match others in part."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            first, repeats = split_repeats(np.concatenate([
                segments(*flat(part.column("text")), part.column("doc_id").to_numpy(), part.column("tie").to_numpy())
                for part in chunks([batch], "text", TEXT_BYTES)]))
            dealt = [x[np.lexsort([x["doc_id"], x["run"] % buckets])] for x in (first, repeats)]
            bounds = [np.searchsorted(x["run"] % buckets, np.arange(buckets + 1)) for x in dealt]
            for k in range(buckets):
                own, known = (x[b[k]:b[k + 1]] for x, b in zip(dealt, bounds))
                if len(own) or len(known):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k]), *(pa.array([pack_columns(x)], pa.binary()) for x in (own, known))],
                        ["bucket", "own", "known"])

    def compare(table: pa.Table) -> pa.Table:
        first, repeats = split_repeats(unpack_columns(table.column("own")))
        return pa.Table.from_batches([_spans(repeats, False), _spans(unpack_columns(table.column("known")), False),
                                      _spans(first[may_match(first)], True)])

    return documents.mapInArrow(deal, "bucket long, own binary, known binary").groupBy("bucket").applyInArrow(
        compare, SPANS)


def _run_slices(run: np.ndarray, size: np.ndarray) -> list[tuple[int, int]]:
    """Slices of sorted runs with about ``TEXT_BYTES`` of text at most, each run whole: others can't match it."""
    ends = np.append(np.flatnonzero(run[1:] != run[:-1]) + 1, len(run))
    text = np.concatenate([[0], np.cumsum(size)])
    out, at = [], 0
    while at < len(run):
        fits = np.searchsorted(text[ends], text[at] + TEXT_BYTES, side="right") - 1
        to = int(ends[max(fits, np.searchsorted(ends, at, side="right"))])
        out.append((at, to))
        at = to
    return out


def _repeated_strings(data: np.ndarray, place: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Strings of these segments, in order of place within each run, that start earlier in another one."""
    to = np.cumsum(size) - size
    data = data[np.repeat(begin - to, size) + np.arange(size.sum())]
    of = np.repeat(np.arange(len(place)), size)
    at = np.arange(len(data)) - to[of]
    whole = at < place["strings"][of]  # strings that don't run on into the next segment
    position, longest = longest_previous(data, whole)
    repeated = np.sort(position[longest >= LEAST_BYTES])
    begins = np.ones(len(repeated), bool)
    begins[1:] = (np.diff(repeated) > 1) | (of[repeated][1:] != of[repeated][:-1])
    first = np.flatnonzero(begins)
    out = place[of[repeated[first]]].copy()
    out["start"] += at[repeated[first]].astype(np.int32)
    out["strings"] = np.diff(np.append(first, len(repeated)))
    return out


def _partial_repeats(documents: DataFrame, spans: DataFrame, buckets: int) -> DataFrame:
    """Single strings of open segments that start earlier in another one."""
    wanted = spans.filter("open").groupBy("doc_id", "tie").agg(
        F.collect_list(F.struct("start", "strings", "run")).alias("spans"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, offsets = flat(batch.column("text"))
            spans = batch.column("spans")
            size = np.diff(spans.offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), size)
            start, strings, run = (c.to_numpy() for c in spans.flatten().flatten())
            bucket = run % buckets
            begin = offsets[row] + start
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(bounds)):
                own = order[bounds[k]:bounds[k + 1]]
                place = np.zeros(len(own), SEGMENT)
                place["doc_id"] = batch.column("doc_id").to_numpy()[row[own]]
                place["tie"] = batch.column("tie").to_numpy()[row[own]]
                place["start"], place["strings"], place["run"] = start[own], strings[own], run[own]
                text = b"".join(data[a:b].tobytes() for a, b in zip(
                    begin[own], begin[own] + strings[own] + LEAST_BYTES - 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(k)]), pa.array([place.tobytes()], pa.binary()), pa.array([text], pa.binary())],
                    ["bucket", "places", "text"])

    def compare(table: pa.Table) -> pa.Table:
        place = np.frombuffer(b"".join(table.column("places").to_pylist()), SEGMENT)
        data = np.frombuffer(b"".join(table.column("text").to_pylist()), np.uint8)
        size = place["strings"].astype(np.int64) + LEAST_BYTES - 1
        begin = np.cumsum(size) - size
        columns = ["run", *PLACE]
        order = np.lexsort([place[c] for c in reversed(columns)])
        keep = np.ones(len(order), bool)
        keep[1:] = np.any([place[c][order][1:] != place[c][order][:-1] for c in columns], axis=0)
        order = order[keep]
        place, size, begin = place[order], size[order], begin[order]
        return pa.Table.from_batches([_spans(_repeated_strings(data, place[a:b], begin[a:b], size[a:b]), False)
                                      for a, b in _run_slices(place["run"], size)])

    texts = documents.join(wanted, ["doc_id", "tie"])
    return texts.mapInArrow(fetch, "bucket long, places binary, text binary").groupBy("bucket").applyInArrow(
        compare, SPANS)


def remove_repeats(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` without repeated passages in ``text``, with n_bytes, n_removed, n_spans and kept_sha256.

    Texts count as UTF-8 bytes in order of ``doc_id``. Every byte covered by a string of 100 bytes
    that also starts earlier goes; ``n_spans`` counts the runs of bytes removed, and the digest
    is that of the bytes kept. Where a cut splits a character, its remaining bytes are left out of the new text.

    A null text is empty and stays null. Rows of the same id and text count as one
    document, of the same id and other text in an order given by a hash; null ids come
    first. Other columns are kept; those of the four new names are replaced.
    """
    new = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    documents = documents.drop(*new)
    buckets = shuffle_partitions(spark)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID).cast("long"))
    tie = F.xxhash64("text").bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
    keyed = documents.select(F.struct(*[c for c in documents.columns if c != "text"]).alias("row"), "text",
                             key.alias("doc_id"), tie.alias("tie"))
    found = stage(spark, _segment_spans(keyed.select("doc_id", "tie", "text"), buckets), "passages")
    # Only texts that may have repeats leave their place.
    marked = possible_matches(keyed, key_bitmap(found.select("doc_id")), {"doc_id": T.LongType()})
    # Both joins below read all columns of the same rows, so that Spark moves the texts only once.
    dealt = marked.filter("_possible").drop("_possible").repartition("doc_id", "tie")
    repeats = found.filter("NOT open").unionByName(_partial_repeats(dealt, found, buckets)).groupBy("doc_id", "tie").agg(
        F.collect_list(F.struct("start", "strings")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", TEXT_BYTES):
            data, offsets = flat(batch.column("text"))
            spans = batch.column("spans")
            size = np.diff(spans.offsets.to_numpy())
            start, strings = (c.to_numpy() for c in spans.flatten().flatten())
            begin = np.repeat(offsets[:-1], size) + start
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + strings + LEAST_BYTES - 1, -1)
            gone = np.cumsum(edge)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
            removed, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            texts = [k.decode("utf-8", "ignore") if valid else None
                     for k, valid in zip(kept, batch.column("text").is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(np.diff(offsets)), pa.array(np.diff(removed)),
                 pa.array(np.diff(runs)), pa.array([hashlib.sha256(k).hexdigest() for k in kept])], ["row", "text", *new])

    schema = T.StructType([keyed.schema["row"], T.StructField("text", T.StringType())]
                          + T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string").fields)
    none = F.array().cast("array<struct<start:int,strings:int>>")
    moved = dealt.join(repeats, ["doc_id", "tie"], "left").select("row", "text", F.coalesce("spans", none).alias("spans"))
    done = moved.unionByName(marked.filter("NOT _possible").select("row", "text", none.alias("spans"))).mapInArrow(cut, schema)
    return done.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns], *new)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when passages seen before are removed."""
    done = remove_repeats(spark, scan_table(spark, folder, "documents").select("doc_id", "text"))
    return done.drop("text")
