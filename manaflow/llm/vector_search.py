"""Exact nearest vectors by inner product, with a threshold that spares most sums.

A score is a sum over slices of the components, each slice being a score list of
its own. In a first pass, the best entries of each list are scored in full,
and the k-th best of all these scores is a cutoff that no result can be below.
In the second pass, a vector can only reach the cutoff if one of its m slices
has at least 1/m of it; only such entries are summed up, exactly.

Queries and candidates meet in blocks: matrices of some thousand vectors, so
that few rows hold very many pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manaflow.llm.staging import stage
from manaflow.sources.tables import scan_table

QUERY_BLOCK, CANDIDATE_BLOCK, SLICES = 1024, 4096, 4
SCALE = 1024


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """``vectors`` as matrices of up to ``rows`` rows of one width each, in 64-bit floats."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            values = [np.floor(np.asarray(v, float) * SCALE) for v in batch.column("embedding").to_pylist()]
            widths = np.array([len(v) for v in values])
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                for k in range(0, len(at), rows):
                    own = at[k:k + rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(width)], pa.int32()), pa.array([ids[own].tobytes()], pa.binary()),
                         pa.array([np.array([values[i] for i in own]).tobytes()], pa.binary())],
                        [f"{name}_width", f"{name}_ids", f"{name}_matrix"])
    return vectors.mapInArrow(pack, f"{name}_width int, {name}_ids binary, {name}_matrix binary")


def _matrix(row: dict, name: str) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{name}_ids"], np.int64)
    return ids, np.frombuffer(row[f"{name}_matrix"]).reshape(len(ids), row[f"{name}_width"])


def _scores(k: int, slices: int):
    """For each pair of blocks: the best k entries of each query that either pass may need."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            if row["query_width"] != row["candidate_width"]:
                continue
            (query_ids, queries), (ids, candidates) = _matrix(row, "query"), _matrix(row, "candidate")
            parts = np.array_split(np.arange(row["query_width"]), slices)
            lists = np.stack([queries[:, p] @ candidates[:, p].T for p in parts])
            lists[:, query_ids[:, None] == ids[None, :]] = -np.inf
            if row["cutoffs"] is None:
                entries = np.zeros(lists.shape[1:], bool)
                best = np.argpartition(-lists, min(k, len(ids)) - 1, axis=2)[:, :, :k]
                for one in best:
                    np.put_along_axis(entries, one, True, axis=1)
            else:
                cutoff = np.full(len(query_ids), -np.inf)
                for c in row["cutoffs"]:
                    cutoff[c["position"]] = c["cutoff"]
                entries = (lists >= cutoff[:, None] / slices).any(axis=0)
            position, at = np.nonzero(entries)
            total = lists[:, position, at].sum(axis=0)
            order = np.lexsort((ids[at], -total, position))
            position, at, total = position[order], at[order], total[order]
            rank = np.arange(len(position)) - np.searchsorted(position, position)
            keep = (rank < k) & np.isfinite(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(keep.sum(), row["block"])), pa.array(position[keep]),
                 pa.array(query_ids[position[keep]]), pa.array(ids[at[keep]]),
                 pa.array(total[keep].astype(np.int64))],
                ["block", "position", "query_id", "vec_id", "score"])
    return score


def top_inner_products(spark: SparkSession, queries: DataFrame, vectors: DataFrame, k: int = 10,
                       slices: int = SLICES) -> DataFrame:
    """The ``k`` highest scores of each query among ``vectors``: query_id, rank from 1, vec_id, score.

    Both tables have vec_id and embedding. A component x counts as floor(1024 x), and scores
    are exact below 2**53. Equal scores go to the smaller vec_id; rows with the
    query's own id are left out. Vectors that are null or hold a null, infinite or
    NaN component, and rows without an id, take no part; repeated rows count once.
    Vectors of different length aren't compared. Queries without any partner give no rows.
    """
    def sound(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
            F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).distinct()

    # Of equal vectors only the k + 1 smallest ids can be among the best k of any query.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = sound(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    candidates = stage(spark, _blocks(candidates.select("vec_id", "embedding"), CANDIDATE_BLOCK, "candidate"),
                       "candidate-blocks")
    blocks = stage(spark, _blocks(sound(queries), QUERY_BLOCK, "query").withColumn(
        "block", F.monotonically_increasing_id()), "query-blocks")

    result = "block long, position long, query_id long, vec_id long, score long"
    cutoff_list = "array<struct<position:long,cutoff:long>>"
    first = blocks.withColumn("cutoffs", F.lit(None).cast(cutoff_list)).crossJoin(candidates).mapInArrow(_scores(k, slices), result)
    ranked = Window.partitionBy("block", "position").orderBy(F.desc("score"), "vec_id")
    cutoffs = (first.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
               .groupBy("block", "position").agg(F.count("*").alias("n"), F.min("score").alias("cutoff"))
               .filter(F.col("n") == k).groupBy("block")
               .agg(F.collect_list(F.struct("position", "cutoff")).alias("cutoffs")))
    second = blocks.join(cutoffs, "block", "left").withColumn(
        "cutoffs", F.coalesce("cutoffs", F.array().cast(cutoff_list)))
    return (second.crossJoin(candidates).mapInArrow(_scores(k, slices), result)
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = scan_table(spark, folder, "embeddings")
    return top_inner_products(spark, vectors.filter("vec_id % 100 = 0"), vectors)
