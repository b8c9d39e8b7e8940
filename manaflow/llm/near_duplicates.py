"""Documents whose sets of word sequences overlap, joined exactly in Jaccard's metric.

1 minus the Jaccard similarity is a distance that obeys the triangle inequality,
which spares nearly all comparisons:

- Texts of equal sets are one point.
- Points that share minimum hashes gather around the smallest of them as their
  pivot. Those within the radius of their pivot form its cell; they are linked
  without being compared with one another.
- Single word sequences divide the space once more, into regions: two points
  within the radius must share one of their rarest fifth of sequences. So each cell
  is copied to the regions on that boundary, and only cells that meet in enough
  regions are looked at. Two single points meet only if their parities allow a link:
  how many hashes fall on each of 256 places, odd or even, differs in no more places than
  the sets differ in sequences.
- Of two such cells the pivots are compared. Where they are too far apart for
  a link but their cells may touch, the members in the window that the triangle
  inequality leaves are compared as well.

Which sequences are rare is counted over all documents, in a table of fixed size where
some sequences share a count; it decides how many regions are crowded, not what is linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.llm.components import components
from manaflow.llm.grams import BASE, mix, word_sequences
from manaflow.llm.staging import chunks, flat, shuffle_partitions, small_batches, stage, stage_result
from manaflow.operators.keys import key_bitmap, possible_matches
from manaflow.sources.tables import scan_table

SEQUENCE_WORDS = 5
#: Two sets are linked if 5 times what they share is at least 4 times what they have together.
MIN_HASHES = 4
PARITY_BITS = 8  # of a hash, for 256 places
#: Documents are counted for so many leading bits of a sequence's hash, and the counts summed in so many blocks.
SLOT_BITS, SLOT_BLOCKS = 23, 128
#: Bytes of a sequence's hash that name its region. If regions share a name, more is compared.
REGION_BYTES = 6
#: Cells that look for others in their regions at a time, and pairs held before they are counted.
MEETING_CELLS, MEETING_PAIRS = 1 << 16, 1 << 20
#: Text worked on at a time; its bytes need about a hundred times their size.
TEXT_BYTES = (1 << 19) - 1


def word_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct word sequences, as sorted hashes."""
    sequence, text = word_sequences(*flat(texts), SEQUENCE_WORDS)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    return [np.unique(sequence[a:b]) for a, b in zip(bounds, bounds[1:])]


def _set_id(own: np.ndarray) -> int:
    total = own.sum(keepdims=True) * np.uint64(3) + np.bitwise_xor.reduce(own, keepdims=True) + np.uint64(len(own))
    return int(mix(total).view(np.int64)[0])


def _parities(own: np.ndarray) -> bytes:
    """For each place that hashes fall on, whether an odd number does."""
    count = np.bincount((own >> np.uint64(64 - PARITY_BITS)).astype(np.int64), minlength=1 << PARITY_BITS)
    return np.packbits(count & 1).tobytes()


def _named(regions: np.ndarray) -> np.ndarray:
    """Rows of ``REGION_BYTES`` bytes for hashes, so that less is moved."""
    return regions.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - REGION_BYTES:]


def _regions(names: np.ndarray) -> np.ndarray:
    """Numbers for joined names of regions."""
    out = np.zeros((len(names) // REGION_BYTES, 8), np.uint8)
    out[:, 8 - REGION_BYTES:] = names.reshape(-1, REGION_BYTES)
    return out.reshape(-1).view("<u8")


def _slots(own: np.ndarray) -> np.ndarray:
    return (own >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _scaled(times: np.ndarray) -> np.ndarray:
    return np.minimum(8 * np.log2(times + 1.0), 255).astype(np.uint8)


def _document_counts(documents: DataFrame) -> np.ndarray:
    """For each slot of sequences (the first bits of their hashes), how often documents have one of them.

    On a scale of eight steps for each doubling, so that a byte holds it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros((SLOT_BLOCKS, (1 << SLOT_BITS) // SLOT_BLOCKS), np.uint32)
        for batch in chunks(batches, "text", TEXT_BYTES):
            np.add.at(times.reshape(-1), _slots(np.concatenate(word_sets(batch.column("text")))), np.uint32(1))
        for block, own in enumerate(times):
            held = np.flatnonzero(own)
            if len(held):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([np.packbits(own > 0).tobytes()]), pa.array([own[held].tobytes()])],
                    ["block", "held", "times"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, held, times in zip(*(batch.column(c) for c in ("block", "held", "times"))):
                own = total.setdefault(block.as_py(), np.zeros((1 << SLOT_BITS) // SLOT_BLOCKS, np.uint32))
                own[np.flatnonzero(np.unpackbits(np.frombuffer(held.as_buffer(), np.uint8)))] += np.frombuffer(
                    times.as_buffer(), np.uint32)
        for block, own in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([_scaled(own).tobytes()])], ["block", "times"])
    with small_batches(documents.sparkSession):
        rows = (documents.select("text").mapInArrow(count, "block long, held binary, times binary")
                .repartition("block").mapInArrow(add, "block long, times binary").toArrow())
    out = np.zeros((SLOT_BLOCKS, (1 << SLOT_BITS) // SLOT_BLOCKS), np.uint8)
    for block, times in zip(rows.column("block").to_pylist(), rows.column("times")):
        out[block] = np.frombuffer(times.as_buffer(), np.uint8)
    return out.reshape(-1)


def _points(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Each document's set: id, size, minimum hashes, the rarest sequences that links must share, parities."""
    counts = spark.sparkContext.broadcast(_document_counts(documents))

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = counts.value
        seeds = [np.uint64(BASE * (2 * k + 1) % (1 << 64)) for k in range(MIN_HASHES)]
        for batch in chunks(batches, "text", TEXT_BYTES):
            rows = []
            for own in word_sets(batch.column("text")):
                n = len(own)
                if not n:
                    rows.append((0, None, None, None, None))
                    continue
                rarest = own[np.argsort(often[_slots(own)], kind="stable")]
                rows.append((n, _set_id(own), [int(mix(own * s).min().view(np.int64)) for s in seeds],
                             _named(rarest[:n + (-4 * n // 5) + 1]).tobytes(), _parities(own)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary())))],
                ["doc_id", "n", "set_id", "hashes", "rarest", "parities"])
    return documents.mapInArrow(points, "doc_id long, n long, set_id long, hashes array<long>, rarest binary, parities binary")


def _distances(spark: SparkSession, documents: DataFrame, points: DataFrame, pairs: DataFrame) -> DataFrame:
    """For pairs (a, b) of sets, what both ``shared`` and the sizes ``n_a`` and ``n_b``, from the texts.

    The texts that were put aside for this are removed again.
    """
    return stage_result(spark, lambda: _compared(spark, documents, points, pairs), "distances")


def _compared(spark: SparkSession, documents: DataFrame, points: DataFrame, pairs: DataFrame) -> DataFrame:
    pairs = pairs.select("a", "b").distinct()
    one = points.select("set_id", "doc_id")
    ids = stage(spark, pairs.join(one.toDF("a", "id_a"), "a").join(one.toDF("b", "id_b"), "b"), "pair-ids")
    # Only texts of the pairs leave their place; a few others may share a bit with them.
    ends = key_bitmap(ids.select(F.col("id_a").alias("doc_id")).unionByName(ids.select(F.col("id_b").alias("doc_id"))))
    named = stage(spark, possible_matches(documents, ends, {"doc_id": T.LongType()}).filter("_possible").select(
        "doc_id", "text"), "pair-texts", "zstd")

    def with_text(rows: DataFrame, end: str) -> DataFrame:
        return named.select(F.col("doc_id").alias(f"id_{end}"), F.col("text").alias(f"text_{end}")).join(rows, f"id_{end}")

    both = with_text(with_text(ids, "a"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, held = None, None
        for batch in chunks(batches, "text_a", TEXT_BYTES):
            rows = []
            texts = batch.column("text_b")
            for own, a, b, k in zip(word_sets(batch.column("text_a")), batch.column("a").to_pylist(),
                                    batch.column("b").to_pylist(), range(batch.num_rows)):
                if b != pivot:
                    pivot, held = b, word_sets(texts.slice(k, 1))[0]
                    if _set_id(held) != b:  # another text of a repeated id
                        pivot = None
                        continue
                if _set_id(own) == a:
                    rows.append((a, b, len(np.intersect1d(own, held, assume_unique=True)), len(own), len(held)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["a", "b", "shared", "n_a", "n_b"])
    found = both.select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long, shared long, n_a long, n_b long")
    return found.withColumn("distance", 1 - F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).withColumn(
        "linked", F.expr("9 * shared >= 4 * (n_a + n_b)"))


def _counted(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Each pair once, with how often it was found."""
    a, b = (np.concatenate(end) for end in zip(*pairs))
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    return pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first]), pa.array(np.diff(first, append=len(a)))],
                                      ["a", "b", "regions"])


def _meetings(cells: DataFrame, buckets: int) -> DataFrame:
    """Pairs of cells (a, b) of different components, and how many regions they share.

    ``cells`` has for each point its cell, component, size, whether the cell has other
    points (``wide``), its parities, and the rarest sequences, which are its regions.
    """
    names = ["region", "cell", "component", "size", "parities"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "rarest"):
            data, ends = flat(batch.column("rarest"))
            region = _regions(data)
            point = np.repeat(np.arange(batch.num_rows), np.diff(ends) // REGION_BYTES)
            # Once is enough for each region and cell.
            cell = batch.column("cell").to_numpy()[point]
            size = np.where(batch.column("wide").to_numpy(zero_copy_only=False), -1, batch.column("n").to_numpy())[point]
            bucket = ((region >> np.uint64(64 - 8 * REGION_BYTES)) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((region, cell, bucket))
            keep = np.ones(len(order), bool)
            keep[1:] = (region[order][1:] != region[order][:-1]) | (cell[order][1:] != cell[order][:-1])
            order = order[keep]
            parities = flat(batch.column("parities"))[0].view(np.int64).reshape(batch.num_rows, -1)
            # Most cells are components of their own, for which the difference compresses to nothing.
            component = batch.column("component").to_numpy()[point] ^ cell
            columns = [_named(region), cell, component, size.astype(np.int32), parities[point]]
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [pa.array(full), *(pa.array([c[order[bounds[k]:bounds[k + 1]]].tobytes() for k in full], pa.binary())
                                   for c in columns)], ["bucket", *names])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received: dict[str, list[bytes]] = {name: [] for name in names}
        for batch in batches:
            for name in names:
                received[name] += batch.column(name).to_pylist()

        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(received.pop(name)), kind)

        parities = joined("parities", np.int64).reshape(-1, (1 << PARITY_BITS) // 64)
        region, cell = _regions(joined("region", np.uint8)), joined("cell", np.int64)
        component, size = joined("component", np.int64) ^ cell, joined("size", np.int32)
        entry = np.lexsort((cell, region))
        region, cell = region[entry], cell[entry]
        keep = np.ones(len(entry), bool)
        keep[1:] = (region[1:] != region[:-1]) | (cell[1:] != cell[:-1])
        region, cell, entry = region[keep], cell[keep], entry[keep]
        waiting, held = [], 0
        # Each cell looks at those after it in its region, a block of cells at a time.
        for first in range(0, len(region), MEETING_CELLS):
            left, step = np.arange(first, min(first + MEETING_CELLS, len(region))), 1
            while len(left := left[left + step < len(region)]):
                left = left[region[left] == region[left + step]]
                one, other = entry[left], entry[left + step]
                small, large = (f(size[one], size[other]).astype(np.int64) for f in (np.minimum, np.maximum))
                near = (component[one] != component[other]) & ((small < 0) | (5 * small >= 4 * large))
                single = np.flatnonzero(near & (small > 0))
                differ = np.bitwise_count(parities[one[single]] ^ parities[other[single]]).sum(axis=1, dtype=np.int64)
                near[single] = 9 * differ <= small[single] + large[single]
                if near.any():
                    waiting.append((cell[left[near]], cell[left[near] + step]))
                    held += len(waiting[-1][0])
                if held > MEETING_PAIRS:
                    yield _counted(waiting)
                    waiting, held = [], 0
                step += 1
        if waiting:
            yield _counted(waiting)

    dealt = cells.select("rarest", "cell", "component", "n", "wide", "parities").mapInArrow(
        deal, "bucket long, " + ", ".join(f"{c} binary" for c in names))
    return dealt.groupBy("bucket").applyInArrow(meet, "a long, b long, regions long").groupBy("a", "b").agg(
        F.sum("regions").alias("regions"))


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id, set_id.

    A set holds a text's distinct runs of five words (A-Z lower-cased, split by ASCII white
    space); fewer words count as one run. Two sets are linked at a similarity of at least 0.8,
    and ``component_id`` is the smallest doc_id that links lead to. A text without
    words, or null, is linked with nothing: n_shingles 0, its own id, null set_id. Rows may
    repeat; null ids take part and get the smallest other id, if any.
    """
    lowest = F.lit(-(1 << 63)).cast("long")
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc_id"), "text")
    every = stage(spark, _points(spark, documents), "word-sets")
    points = stage(spark, every.filter("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("hashes").alias("hashes"),
        F.count("*").alias("rows")), "points")

    # Cells: points around the first document that shares a minimum hash with them.
    keys = points.select("set_id", "doc_id", F.posexplode("hashes").alias("k", "hash"))
    pivots = stage(spark, keys.groupBy("k", "hash").agg(
        F.min(F.struct("doc_id", "set_id")).alias("pivot"), F.count("*").alias("size")).filter("size > 1"), "pivots")
    around = keys.join(pivots, ["k", "hash"]).select(F.col("set_id").alias("a"), F.col("pivot.set_id").alias("b"))
    often = around.filter("a != b").groupBy("a", "b").agg(F.count("*").alias("hashes")).filter("hashes > 1")
    near = _distances(spark, documents, points, often).filter("linked")
    inner = near.select(F.col("a").alias("b")).distinct()  # a pivot that has a pivot isn't one for others
    members = near.join(inner, "b", "left_anti").groupBy("a").agg(
        F.min(F.struct("distance", "b")).alias("best")).select("a", "best.b", "best.distance")
    members = stage(spark, members, "cell-members")
    cells = stage(spark, points.select("set_id", "doc_id", "n", "rows").join(
        members.withColumnRenamed("a", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", "n", "rows", F.coalesce("b", "set_id").alias("cell"),
        F.coalesce("distance", F.lit(0.0)).alias("distance")), "cells")
    cell_of = cells.select("set_id", "cell")

    def between_cells(links: DataFrame) -> DataFrame:
        """Links of points as links of their cells; those within a cell are known."""
        return links.join(cell_of.toDF("a", "cell_a"), "a").join(cell_of.toDF("b", "cell_b"), "b").filter(
            "cell_a != cell_b").select(F.col("cell_a").alias("a"), F.col("cell_b").alias("b")).distinct()

    known = stage(spark, between_cells(near.join(members.select("a", "b"), ["a", "b"], "left_anti").select("a", "b")),
                  "cell-links")
    groups = components(spark, known).withColumnRenamed("node", "cell")
    own = stage(spark, cells.groupBy("cell").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("distance").alias("radius")).join(
        groups, "cell", "left").withColumn("component", F.coalesce("component", "cell")), "cell-sizes")

    # Regions: cells that could still be linked with a cell of another component.
    # Most sets are of one document and a cell and component of their own; only sequences of the others move to learn theirs.
    placed = stage(spark, cells.select("set_id", "doc_id", "n", "rows", "cell").join(
        own.select("cell", "component", (F.col("radius") > 0).alias("wide")), "cell"), "placed-points")
    others = key_bitmap(placed.filter("rows > 1 OR wide OR cell != set_id OR component != set_id").select("set_id"))
    sets = possible_matches(every.filter("n > 0").select("set_id", "doc_id", "n", "rarest", "parities"), others,
                            {"set_id": T.LongType()})
    sets = sets.filter("_possible").drop("_possible", "n").join(placed.drop("rows"), ["set_id", "doc_id"]).unionByName(
        sets.filter("NOT _possible").drop("_possible").withColumns(
            {"cell": F.col("set_id"), "component": F.col("set_id"), "wide": F.lit(False)}))
    met = _meetings(sets, shuffle_partitions(spark))
    size = own.select("cell", "least", "most", "radius")
    met = met.join(size.toDF("a", "least_a", "most_a", "radius_a"), "a").join(
        size.toDF("b", "least_b", "most_b", "radius_b"), "b").withColumns(
        {"least": F.least("least_a", "least_b"), "most": F.greatest("most_a", "most_b")})
    # A link needs this many common sequences; at most so many of them are outside the rarest fifth.
    # That is no more for a multiple of 5 than for one less, so a cell's second largest size can need fewer regions.
    enough = F.expr("9 * (regions + (4 * most + 4) div 5 - 1) >= "
                    "4 * (least + most - IF(most % 5 = 0 AND radius_a + radius_b > 0, 1, 0))")
    met = stage(spark, met.filter(enough), "meetings")
    apart = _distances(spark, documents, points, met)
    touching = met.join(apart.filter("NOT linked").select("a", "b", "distance"), ["a", "b"]).filter(
        "distance <= 0.2000001 + radius_a + radius_b AND radius_a + radius_b > 0")
    member = cells.select("cell", "set_id", "distance")
    window = touching.join(member.toDF("a", "x", "to_a"), "a").filter(
        "to_a + radius_b + 0.2000001 >= distance").join(member.toDF("b", "y", "to_b"), "b").filter(
        "to_a + to_b + 0.2000001 >= distance AND (x != a OR y != b)")
    border = _distances(spark, documents, points, window.select(F.col("x").alias("a"), F.col("y").alias("b")))

    links = known.unionByName(apart.filter("linked").select("a", "b")).unionByName(
        between_cells(border.filter("linked").select("a", "b")))
    groups = components(spark, links).withColumnRenamed("node", "cell")
    grouped = every.select("doc_id", "n", "set_id").join(cell_of, "set_id", "left").join(groups, "cell", "left").withColumn(
        "component", F.coalesce("component", "cell"))
    least = stage(spark, grouped.filter("n > 0").groupBy("component").agg(
        F.min(F.when(F.col("doc_id") != lowest, F.col("doc_id"))).alias("least")), "component-ids")
    shown = F.when(F.col("doc_id") != lowest, F.col("doc_id"))
    return grouped.join(least, "component", "left").select(
        shown.alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(shown).alias("component_id"), "set_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(spark, scan_table(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with only the smallest doc_id of each group of near duplicates.

    Texts without words are in no group and stay. Of rows that repeat an id and its text one
    stays; rows of one id and different texts stay or go together.
    """
    first = stage_result(spark, lambda: near_duplicates(spark, documents.select("doc_id", "text")).groupBy("doc_id").agg(
        F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("stays"), F.count("*").alias("rows")),
        "first-of-groups")
    # Only documents that may go or repeat leave their place. Their columns are kept apart, as they may have any names.
    marked = possible_matches(documents.select("doc_id", F.struct("*").alias("document")), key_bitmap(
        first.filter("NOT stays OR rows > 1").select("doc_id")), {"doc_id": T.LongType()})
    gone = first.filter("NOT stays").select(F.col("doc_id").alias("gone_id"))
    once = marked.filter("_possible").join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")), "left_anti").groupBy(
        "doc_id", "document.text").agg(F.first("document").alias("document"))
    return marked.filter("NOT _possible").select("document.*").unionByName(once.select("document.*"))
