"""The trie of conversations: which of them start with the same turns.

Conversations are sorted by their turns, so that all with the same beginning
stand together, and cut into pieces of bounded size. In each piece the trie is
peeled from its deepest level: the conversations that end there join the nodes
that are left from the level below, the last turn is stripped, and what is
then equal becomes one node of the next level, with its counts summed on the way.

Only nodes at a piece's edges can go on in the next piece. They are few, and
their sums are added up afterwards. Nothing else is grouped over the corpus, so a
beginning or a conversation that very many have in common is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manaflow.llm.grams import mix
from manaflow.llm.staging import chunks, flat, shuffle_partitions, stage
from manaflow.session import checkpoint_root

#: Bytes of a turn's hash.
TURN = 16
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = pa.schema([
    *((c, pa.int64()) for c in ("piece", "depth", "conv_id", "parent_conv_id", *SUMS)),
    ("open", pa.bool_()), ("parent_open", pa.bool_()), ("key", pa.binary()), ("parent", pa.binary()),
    ("ends_sha256", pa.string()), ("ends", pa.string())])
NODE_DDL = ", ".join(f"{f.name} {({pa.int64(): 'long', pa.bool_(): 'boolean'}).get(f.type, f.type)}" for f in NODE)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (its turns' hashes in order) and ``sizes`` (bytes of each text)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.struct("turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("hash"),
                    F.octet_length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    in_order = F.array_sort(F.collect_list("said")).alias("said")
    return rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(in_order).select(
        F.unhex(F.array_join("said.hash", "")).alias("path"), "conv_id", F.col("said.size").alias("sizes"))


def _keys(turns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each turn of each path, a 128-bit key of the path up to there."""
    place = np.arange(len(turns)) - np.repeat(first[:-1], np.diff(first))
    total = np.zeros((len(turns) + 1, 2), np.uint64)
    np.cumsum(mix(turns + mix(place.astype(np.uint64) + np.uint64(1))[:, None]), axis=0, out=total[1:])
    return total[1:] - np.repeat(total[first[:-1]], np.diff(first), axis=0)


def peel(batch: pa.RecordBatch, before: bytes | None, after: bytes | None, piece: int) -> pa.RecordBatch:
    """The nodes of some sorted paths; ``before`` and ``after`` are the paths next to them.

    A node is open if it has paths beyond these. Its sums are then shares of the whole ones.
    """
    data, ends = flat(batch.column("path"))
    beside = [np.frombuffer(p or b"", np.uint8) for p in (before, after)]
    turns = np.concatenate([beside[0], data, beside[1]]).view("<u8").reshape(-1, 2)
    length = np.concatenate([[len(beside[0])], np.diff(ends), [len(beside[1])]]) // TURN
    first = np.concatenate([[0], np.cumsum(length)])
    keys = _keys(turns, first)

    # How many turns each path has in common with the one before it; -1 where there is none.
    most = np.minimum(length[1:], length[:-1])
    pair = np.repeat(np.arange(len(most)), most)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(most) - most, most)
    equal = (keys[first[pair] + place] == keys[first[pair + 1] + place]).all(1)
    common = np.bincount(pair[equal], minlength=len(most))
    common[[0, -1]] = np.where([before is None, after is None], -1, common[[0, -1]])
    same = (common == length[1:]) & (common == length[:-1])

    # Equal paths stand together, in order of their ids. From here on they are one path.
    start = np.unique(np.append(0, np.flatnonzero(~same[:-1])))
    ids = batch.column("conv_id")
    bounds = np.append(start, len(batch))
    copies, least = np.diff(bounds), ids.to_numpy()[start]
    shared, ahead = common[start], common[bounds[1:]]
    length, first_key, first_size = length[1:-1][start], first[1:-2][start], ends[:-1][start] // TURN
    sizes = batch.column("sizes").flatten().to_numpy().astype(np.int64)
    leaf = (ahead < length).astype(np.int64)

    levels, left = [], {c: np.zeros(0, np.int64) for c in ("at", "to", "conv_id", "n_convs", "new", "n_leaves", "saved_tokens")}
    for depth in range(int(length.max()), -1, -1):
        end = np.flatnonzero(length == depth)
        none = np.zeros(len(end), np.int64)
        joining = dict(at=end, to=end, conv_id=least[end], n_convs=copies[end], new=none, n_leaves=leaf[end], saved_tokens=none)
        order = np.argsort(np.concatenate([left["at"], end]), kind="stable")
        rows = {c: np.concatenate([left[c], x])[order] for c, x in joining.items()}
        # A path begins another node where it leaves the path before it above this depth.
        begins = (rows["at"] == 0) | (shared[rows["at"]] < depth)
        group = np.flatnonzero(begins)
        at, to = rows["at"][group], np.maximum.reduceat(rows["to"], group)
        node = {c: np.add.reduceat(rows[c], group) for c in ("n_convs", "new", "n_leaves", "saved_tokens")}
        new = ((at > 0) | (shared[at] < depth)).astype(np.int64)
        if depth:
            node["saved_tokens"] += (node["n_convs"] - new) * sizes[first_size[at] + depth - 1]
        node |= dict(at=at, depth=np.full(len(at), depth), conv_id=np.minimum.reduceat(rows["conv_id"], group),
                     n_children=node["new"], open=(at == 0) & (shared[0] >= depth) | (to == len(length) - 1) & (ahead[-1] >= depth))
        if levels:
            parent = (np.cumsum(begins) - 1)[np.argsort(order)[:len(left["at"])]]
            levels[-1] |= dict(parent_conv_id=node["conv_id"][parent], parent_open=node["open"][parent])
        levels.append(node)
        left = node | dict(to=to, new=new)
    levels[-1] |= dict(parent_conv_id=np.zeros(1, np.int64), parent_open=np.zeros(1, bool))
    node = {c: np.concatenate([level[c] for level in levels]) for c in levels[0]}
    at, depth = node["at"], node["depth"]

    def key(depth: np.ndarray) -> pa.Array:
        held = np.concatenate([np.zeros((1, 2), np.uint64), keys])[np.where(depth > 0, first_key[at] + depth, 0)]
        return pa.Array.from_buffers(pa.binary(TURN), len(at), [None, pa.py_buffer(held.astype("<u8").tobytes())]).cast(pa.binary())

    # Ids of the conversations that end in a node; where more may follow they are hashed later.
    listed = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids.cast(pa.string())), ",").to_pylist()
    unsure = set(np.flatnonzero([same[0], same[-1]]) * (len(length) - 1))
    hashes, pending = [], []
    for k, ended, is_open in zip(at.tolist(), (length[at] == depth).tolist(), node["open"].tolist()):
        wait = ended and k in unsure
        pending.append(listed[k] if wait else None)
        hashes.append(None if wait or is_open and not ended else
                      hashlib.sha256(listed[k].encode() if ended else b"").hexdigest())
    root = depth == 0
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(at), piece)), pa.array(depth), pa.array(node["conv_id"]),
        pa.array(node["parent_conv_id"], mask=root), *(pa.array(node[c]) for c in SUMS),
        pa.array(node["open"]), pa.array(node["parent_open"]), key(depth), key(depth - 1),
        pa.array(hashes, pa.string()), pa.array(pending, pa.string())], schema=NODE)


def _streamed_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each key of rows sorted by key, over all its texts joined by commas."""
    last, digest = None, None
    for batch in batches:
        done = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if key == last:
                digest.update(f",{text}".encode())
                continue
            if digest:
                done.append((last, digest.hexdigest()))
            last, digest = key, hashlib.sha256(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.binary(), pa.string()))],
                                             ["key", "streamed"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], ["key", "streamed"])


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each different beginning of the conversations, from the empty one (depth 0).

    A beginning (node) is the first ``depth`` turns by role and text. ``conv_id`` is the
    smallest id that has it, ``parent_conv_id`` that of the node one turn shorter,
    ``n_convs`` how many have it, ``n_children`` how many different turns follow,
    ``n_leaves`` how many nodes without followers lie at or below it, ``saved_tokens``
    what storing each shared turn once saves there in UTF-8 bytes. ``ends_sha256`` is of
    the ids, in order and joined by commas, of the conversations that end with the node.

    Turns are taken by ``turn``, nulls first and equal ones in a fixed order; repeated
    rows are turns of their own. Null roles and texts are empty. Rows without an id
    are left out, as are other columns. ``conversations`` names ids that count even
    if they have no turns. No conversations give no rows. A conversation's hashes, 16
    bytes a turn, are held by one task.
    """
    order = ["path", "conv_id"]
    paths = conversation_paths(turns, conversations).repartitionByRange(
        shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    checkpoint_root(spark)
    paths = paths.checkpoint()  # keeps rows in their partitions, which the neighbours are looked up by
    ranges = paths.groupBy(F.spark_partition_id().alias("part")).agg(F.min("path"), F.max("path")).collect()
    ranges = sorted((r[0], bytes(r[1]), bytes(r[2])) for r in ranges)  # two paths for each partition
    beside = {part: (ranges[k - 1][2] if k else None, ranges[k + 1][1] if k + 1 < len(ranges) else None)
              for k, (part, _, _) in enumerate(ranges)}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, piece = TaskContext.get().partitionId(), None, 0
        for batch in chunks(batches, "path"):
            if held is None:
                before = beside[part][0]
            else:
                yield peel(held, before, batch.column("path")[0].as_py(), (part << 32) + piece)
                before, piece = held.column("path")[-1].as_py(), piece + 1
            held = batch
        if held is not None:
            yield peel(held, before, beside[part][1], (part << 32) + piece)

    found = stage(spark, paths.mapInArrow(nodes, NODE_DDL), "trie-nodes")
    shares = found.filter("open")
    # Ids of one ending that many share come in sorted lists, which are hashed one after the other.
    streamed = shares.filter("ends IS NOT NULL").select("key", "conv_id", "piece", "ends").repartition("key") \
        .sortWithinPartitions("key", "piece").select("key", "ends").mapInArrow(_streamed_hashes, "key binary, streamed string")
    whole = stage(spark, shares.groupBy("depth", "key").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS),
        F.max("ends_sha256").alias("ends_sha256")).join(streamed, "key", "left"), "shared-nodes")
    least = whole.select(F.col("key").alias("parent"), F.col("conv_id").alias("least"), (F.col("depth") + 1).alias("depth"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    top = whole.join(least, ["depth", "parent"], "left").withColumn("parent_conv_id", F.col("least")).withColumn(
        "ends_sha256", F.coalesce("streamed", "ends_sha256", F.sha2(F.lit(""), 256)))
    # Each piece gets the ids of its own open nodes, so that no node's children meet in one task.
    own = shares.select("piece", "key").join(whole.select("key", F.col("conv_id").alias("least")), "key") \
        .withColumnRenamed("key", "parent")
    under = found.filter("NOT open AND parent_open").join(own, ["piece", "parent"]).withColumn("parent_conv_id", F.col("least"))
    return top.select(columns).unionByName(under.select(columns)).unionByName(
        found.filter("NOT open AND NOT parent_open").select(columns))
