"""Key handling: new rows by natural key, id lookups, fresh surrogate ids, diffs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manaflow.session import checkpoint_root, written

#: Bits of the key hashes that a bitmap covers.
KEY_BITS = 27


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    return reduce(lambda a, b: a & b, [left[l].eqNullSafe(right[r]) for l, r in pairs])


def _key_hash(rows: DataFrame, columns: dict[str, T.DataType]) -> F.Column:
    return F.pmod(F.xxhash64(*(rows[c].cast(t) for c, t in columns.items())), F.lit(1 << KEY_BITS))


def key_bitmap(keys: DataFrame) -> DataFrame:
    """Which hashes the rows of ``keys`` have, as a bitmap of 16 MB at most, whatever their number.

    Each of its rows (``slot``, ``bits``) covers 32,768 hashes.
    """
    hashed = keys.select(_key_hash(keys, {f.name: f.dataType for f in keys.schema}).alias("_hash"))
    return written(hashed.groupBy(F.bitmap_bucket_number("_hash").alias("slot")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_hash")).alias("bits")), "key-bitmap")


def possible_matches(rows: DataFrame, bitmap: DataFrame, columns: dict[str, T.DataType]) -> DataFrame:
    """``rows`` with ``_possible``: false where no key of the bitmap equals ``columns``, true where one may.

    ``columns`` gives the type that each column has among the keys.
    """
    place = F.bitmap_bit_position("_hash")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, int(_place % 8)) & 1 = 1")
    return (rows.withColumn("_hash", _key_hash(rows, columns))
            .join(F.broadcast(bitmap), F.bitmap_bucket_number("_hash") == F.col("slot"), "left")
            .withColumns({"_place": place, "_byte": byte})
            .select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias("_possible")))


def new_rows(incoming: DataFrame, stored: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Incoming rows whose key matches no stored row, NULLs comparing equal.

    A bitmap of the stored keys settles most new rows; only those that may match are joined.
    """
    keys = stored.select(*[F.col(r).alias(f"_k{i}") for i, (_, r) in enumerate(pairs)])
    types = {l: stored.schema[r].dataType for l, r in pairs}
    marked = written(possible_matches(incoming, key_bitmap(keys), types), "marked-rows")
    return marked.filter("NOT _possible").unionByName(
        stored_matches_removed(marked.filter("_possible"), keys.distinct(), pairs)).drop("_possible")


def stored_matches_removed(rows: DataFrame, keys: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``rows`` without those whose key is among ``keys`` (columns _k0, _k1, ...)."""
    return rows.join(keys, null_safe_on(rows, keys, [(l, f"_k{i}") for i, (l, _) in enumerate(pairs)]), "left_anti")


def least_id_by(tables: list[DataFrame], key: str, id_col: str = "id",
                key_alias: str | None = None, id_alias: str | None = None) -> DataFrame:
    """The least id per key value over the union of ``tables`` (NULL keys dropped)."""
    union = reduce(DataFrame.unionByName, [t.select(key, id_col) for t in tables])
    return (union.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(id_col).alias(id_alias or id_col))
            .withColumnRenamed(key, key_alias or key))


def max_id(table: DataFrame, id_col: str = "id") -> int:
    """The largest stored id, 0 when the table is empty."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_sequential_ids(rows: DataFrame, order_by: list[str], start_after: int,
                          id_col: str = "id") -> DataFrame:
    """Give each row the id ``start_after + rank`` in ascending ``order_by`` order.

    ``order_by`` must be unique per row. Rows are range-partitioned on the
    order, numbered inside each partition, and shifted by the sizes of the
    partitions before them, so no single task sees all rows. The numbered rows
    are checkpointed before the sizes are counted: range bounds come from a
    sample, and rows arriving from a shuffle in another order could otherwise
    be sampled, and so numbered, differently by a second evaluation or a
    retried task. Only the per-partition sizes (one row per partition) are
    broadcast.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = rows.columns
    ranged = (rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.col("_part").cast("long") * F.lit(1 << 33)))
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, F.lit(start_after).cast("long") + F.col("_off") + F.col("_pos") + 1)
    return numbered.select(id_col, *[c for c in cols if c != id_col])


def rows_digest(rows: DataFrame) -> tuple:
    """The number of rows and sums of two 64-bit hashes of each; equal for tables that hold the same rows as often.

    The order of the rows doesn't matter, NULLs are equal, and no rows are moved to find out. Different tables agree
    with a chance of about one in 2**128.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *rows.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(rows.agg(F.count(F.lit(1)), *sums).first())


def unmatched_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows occurring exactly once across both inputs, NULLs equal.

    A row repeated on one side, or present once on each side, is dropped. This
    is not ``exceptAll``: it is a count over the union, aggregated map-side.
    """
    cols = a.columns
    return (a.unionByName(b).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") == 1).select(*cols))
